"""The incremental jobs as named queries over a directory of tracker tables.

Each query runs its job from scratch in a new directory under the session's shared directory, and
returns the job's stored output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dueline.incremental import editions, rescore
from dueline.incremental.arrivals import load_new_files
from dueline.incremental.current import CurrentIssues, ScoredIssues, union_changes
from dueline.incremental.history import IssueHistory
from dueline.incremental.star import StarSchema
from dueline.operators.scoring import silver_rows
from dueline.tracker import Tracker
from dueline.workspace import scratch_folder


def issues_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the snapshot, with inserts, updates and deletes."""
    tracker = Tracker(spark, data_dir)
    job = CurrentIssues(spark, scratch_folder(spark, "issues"))
    job.seed(tracker.issues)
    load_new_files(spark, job, tracker.feed_path)
    return job.read().selectExpr(
        "id",
        "record_no",
        "update_id",
        "project",
        "issue_type",
        "status",
        "priority",
        "array_size(assignee) AS assignee_count",
        "array_size(timestamps) AS pair_count",
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into Silver, rescoring only the issues that changed."""
    tracker = Tracker(spark, data_dir)
    score = partial(silver_rows, clock=tracker.clock)
    job = ScoredIssues(spark, scratch_folder(spark, "silver"), score)
    job.seed(tracker.issues)
    load_new_files(spark, job, tracker.feed_path)
    return job.read()


def issue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each issue's status, priority and lead assignee."""
    tracker = Tracker(spark, data_dir)
    job = IssueHistory(spark, scratch_folder(spark, "history"))
    load_new_files(spark, job, tracker.feed_path)
    return job.read()


def report_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the issue-type report as of the end of each day on which updates arrived."""
    tracker = Tracker(spark, data_dir)
    path = scratch_folder(spark, "editions")
    editions.store(
        editions.compute(tracker.issues, tracker.issue_updates, tracker.clock), path
    )
    return editions.read(spark, path)


def holiday_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore Silver after a holiday refresh, and return the changed scores and SLA outcomes."""
    return rescore.run(Tracker(spark, data_dir), scratch_folder(spark, "silver"))


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Gold fact and dimension tables from the snapshot, then apply the change feed."""
    tracker = Tracker(spark, data_dir)
    star = StarSchema(spark, scratch_folder(spark, "star"))
    star.load(tracker.issues, tracker.clock)
    star.load(union_changes(tracker.issues, tracker.issue_updates), tracker.clock)
    return star.read()
