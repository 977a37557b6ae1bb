"""The layer jobs as named queries over a directory of tracker tables.

A query that writes tables runs its jobs in a new lake under the session's shared directory and
returns their output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dueline.operators.ordered import with_global_row_number
from dueline.operators.profile import profile_table
from dueline.operators.rows import union_all
from dueline.operators.scoring import is_closed
from dueline.operators.unnest import unnest
from dueline.sources import exports
from dueline.sources.schemas import (
    EXPORT_ROW_KEY,
    FLAT_ISSUE,
    ISSUE_FIELDS,
    ROW_KEY,
    SCORED_ISSUE,
)
from dueline.tracker import Tracker


def issue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all issues, including unresolved and unassigned ones, with times parsed to UTC."""
    return unnest(Tracker(spark, data_dir).issues).select(
        *ROW_KEY, "project", *FLAT_ISSUE
    )


def export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw exports, keeping the valid fields of records with type mismatches."""
    records_df = exports.parse_raw_records(Tracker(spark, data_dir).current_exports)
    return unnest(exports.with_issue_fields(records_df)).select(
        *EXPORT_ROW_KEY, *FLAT_ISSUE
    )


def layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, column types and non-null counts for Silver and Gold."""
    silver_df = Tracker(spark, data_dir).silver.select(*SCORED_ISSUE)
    return profile_table(silver_df, "layer", silver=F.lit(True), gold=is_closed())
