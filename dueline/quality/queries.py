"""Data quality checks as named queries over a directory of tracker tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from dueline.quality import deliveries, issues, quarantine
from dueline.sources import exports
from dueline.sources.tables import write_table
from dueline.tracker import Tracker
from dueline.workspace import scratch_folder

log = logging.getLogger(__name__)


def export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's layout, record count and validation result."""
    return deliveries.validate_deliveries(Tracker(spark, data_dir).export_files)


def export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues that each redelivered file added, removed or changed."""
    return deliveries.changes(Tracker(spark, data_dir).export_files)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-project row counts through unnesting and filtering, from records to reports."""
    return issues.reconcile_layers(Tracker(spark, data_dir).issues)


def repeated_issue_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate issue ids, distinguishing exact duplicates from conflicting versions."""
    return issues.find_duplicate_ids(Tracker(spark, data_dir).issues)


def suspect_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how invalid timestamps and unknown priorities distort SLA compliance per project."""
    return issues.measure_score_distortion(Tracker(spark, data_dir).gold)


def holiday_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years that scored issues span, flagging any missing from the holiday calendar."""
    tracker = Tracker(spark, data_dir)
    return issues.check_calendar_coverage(tracker.silver, tracker.holidays)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 50 Gold rows per priority and SLA outcome."""
    return issues.stratified_sample(Tracker(spark, data_dir).gold)


def _read_flattened_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.with_flat_fields(
        exports.parse_raw_records(Tracker(spark, data_dir).current_exports)
    )
