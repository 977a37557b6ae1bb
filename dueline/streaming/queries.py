"""Named queries that run the streaming jobs over a directory of tracker tables.

Each query replays a stored table through its job in several micro-batches and returns the final
result. Job state is written to a new subdirectory of the session's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from dueline.streaming.alerts import BreachAlerts
from dueline.streaming.boards import ComplianceBoard, DailyResolutions, OpenQueues
from dueline.streaming.feed_health import FeedHealth
from dueline.streaming.layers import ExportSilver, LiveGold
from dueline.tracker import Tracker
from dueline.workspace import scratch_folder


def stream_export_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update Silver as export files of any layout arrive or are redelivered."""
    tracker = Tracker(spark, data_dir)
    return ExportSilver(spark, _new_stream_root(spark), tracker.clock).replay(
        tracker.export_files
    )


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into Gold, starting from the snapshot."""
    tracker = Tracker(spark, data_dir)
    job = LiveGold(spark, _new_stream_root(spark), tracker.clock)
    job.seed(tracker.issues)
    return job.replay(tracker.issue_updates)


def stream_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track SLA compliance as issues are reprioritised, reopened and deleted."""
    tracker = Tracker(spark, data_dir)
    return ComplianceBoard(spark, _new_stream_root(spark), tracker.clock).replay(
        tracker.issue_updates
    )


def stream_daily_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct resolutions and SLA targets met per resolution date."""
    tracker = Tracker(spark, data_dir)
    return DailyResolutions(spark, _new_stream_root(spark), tracker.clock).replay(
        tracker.issue_updates
    )


def stream_open_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each analyst's unresolved issues and next deadline."""
    tracker = Tracker(spark, data_dir)
    job = OpenQueues(spark, _new_stream_root(spark), tracker.clock)
    job.seed(tracker.issues)
    return job.replay(tracker.issue_updates)


def stream_breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert when an unresolved issue passes its deadline, even if it is not updated."""
    tracker = Tracker(spark, data_dir)
    return BreachAlerts(spark, _new_stream_root(spark), tracker.clock).replay(
        tracker.issue_updates
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly change feed volume, lateness and records that are invalid for Silver."""
    return FeedHealth(spark, _new_stream_root(spark)).replay(
        Tracker(spark, data_dir).issue_updates
    )


def _new_stream_root(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream")
