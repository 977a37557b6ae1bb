"""Daily snapshots of the issue-type report, so that past figures can be reproduced.

Each one reflects the initial issue snapshot and the updates received up to the end of that day.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dueline.functions.arithmetic import mean_hours
from dueline.functions.business_clock import BusinessClock
from dueline.incremental.current import RECORD_VERSION, to_change_records
from dueline.operators.rows import union_all, ensure_min_parallelism
from dueline.operators.scoring import with_gold_totals
from dueline.policy import STANDARD_POLICY, SlaPolicy
from dueline.sources.filesystem import exists
from dueline.sources.tables import empty_table, read_parquet

REPORT_SNAPSHOT_SCHEMA = {
    "report_date": "date",
    "issue_type": "string",
    "issues_quantity": "bigint",
    "avg_sla_hours": "double",
}


def compute(
    issues: DataFrame,
    updates: DataFrame,
    clock: BusinessClock,
    policy: SlaPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute a report snapshot for every day on which updates were received.

    Each record is scored once. Its additions and retractions are recorded as deltas on its arrival
    date, and running totals produce all snapshots for the cost of one.
    """
    report_dates = updates.select(
        F.to_date("received_at").alias("report_date")
    ).distinct()
    first_day, last_day = report_dates.agg(
        F.min("report_date"), F.max("report_date")
    ).first()

    day_window = Window.partitionBy("issue_type").orderBy("day")
    running_totals = _compute_daily_deltas(issues, updates, clock, policy).select(
        "issue_type",
        F.sum("rows").over(day_window).alias("issues_quantity"),
        F.sum("total").over(day_window).alias("total"),
        F.coalesce("day", F.lit(first_day)).alias("since"),
        F.coalesce(
            F.date_sub(F.lead("day").over(day_window), 1), F.lit(last_day)
        ).alias("until"),
    )
    return (
        running_totals.filter("issues_quantity > 0 AND since <= until")
        .withColumn("report_date", F.explode(F.sequence("since", "until")))
        .join(report_dates, "report_date", "left_semi")
        .withColumn(
            "avg_sla_hours", mean_hours(F.col("total"), F.col("issues_quantity"))
        )
        .select(*REPORT_SNAPSHOT_SCHEMA)
    )


def _compute_daily_deltas(
    issues: DataFrame, updates: DataFrame, clock: BusinessClock, policy: SlaPolicy
) -> DataFrame:
    """Compute net rows and hours per issue type and arrival day (null for the initial snapshot)."""
    sources = (
        to_change_records(ensure_min_parallelism(source))
        for source in (issues, updates)
    )
    changes = union_all(*sources).filter("id IS NOT NULL")
    entry = F.struct(
        *RECORD_VERSION,
        "issue_type",
        F.expr("if(is_deleted, 0, row_count) AS rows"),
        F.expr("if(is_deleted, 0, total_hundredths) AS total"),
    )
    # Keep one entry per issue and day, so the number of days bounds each window partition below.
    daily_entries = (
        with_gold_totals(changes, clock, policy)
        .groupBy("id", F.to_date("received_at").alias("day"))
        .agg(F.max(entry).alias("new"))
    )
    preceding_window = (
        Window.partitionBy("id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_entries.withColumn("old", F.max("new").over(preceding_window))
        .filter("old IS NULL OR new > old")
        .selectExpr(
            "day",
            """stack(2, new.issue_type, new.rows, new.total,
                        old.issue_type, -old.rows, -old.total) AS (issue_type, rows, total)""",
        )
        .filter("rows != 0")
        .groupBy("issue_type", "day")
        .agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
    )


def store(snapshots: DataFrame, path: str) -> None:
    """Write snapshots partitioned by date, overwriting only the partitions present in the input."""
    (
        snapshots.repartition(
            snapshots.sparkSession.sparkContext.defaultParallelism, "report_date"
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_date")
        .parquet(path)
    )


def overwrite_daily_snapshot(snapshots: DataFrame, path: str, day: date) -> None:
    """Overwrite one day's partition, even if its snapshot is now empty."""
    snapshot = snapshots.filter(F.col("report_date") == day).drop("report_date")
    snapshot.write.mode("overwrite").parquet(f"{path}/report_date={day.isoformat()}")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read all stored report snapshots."""
    if not exists(spark, path):
        return empty_table(spark, REPORT_SNAPSHOT_SCHEMA)
    return read_parquet(spark, path, REPORT_SNAPSHOT_SCHEMA).select(
        *REPORT_SNAPSHOT_SCHEMA
    )
