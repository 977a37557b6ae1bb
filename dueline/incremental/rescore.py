"""Rescoring of a stored Silver table after the holiday calendar has changed."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dueline.functions.business_clock import BusinessClock
from dueline.incremental.arrivals import SNAPSHOT_BATCH
from dueline.operators.calendars import load_clock
from dueline.operators.scoring import score, silver_rows
from dueline.plans.holidays import refreshed
from dueline.policy import STANDARD_POLICY, SlaPolicy
from dueline.sources.batched import BatchedTable, KeyedTable
from dueline.sources.schemas import ROW_KEY, SCORED_ISSUE
from dueline.tracker import Tracker
from dueline.workspace import checkpoint


def run(tracker: Tracker, root: str) -> DataFrame:
    """Rescore the Silver table under ``root`` against the holiday feed and return the changes.

    If the table does not exist yet, it is first built with the stored holidays.
    """
    silver = CorrectableSilver(tracker.spark, root, tracker.policy)
    silver.seed(tracker.issues, tracker.clock)
    holidays = refreshed(tracker.holidays, tracker.holiday_feed)
    return silver.correct(load_clock(holidays, tracker.policy))


class CorrectableSilver:
    """A Silver table keyed by each row's position in the export, to allow row-level updates.

    Each batch's holidays are written just before its rows, so the table always records which
    calendar its scores are based on.
    """

    def __init__(
        self, spark: SparkSession, root: str, policy: SlaPolicy = STANDARD_POLICY
    ):
        self.spark, self.policy = spark, policy
        self.holidays = BatchedTable(spark, f"{root}/holidays", {"day": "date"})
        self.rows = KeyedTable(
            spark, f"{root}/scored", {**ROW_KEY, **SCORED_ISSUE}, [*ROW_KEY]
        )

    def seed(self, issues: DataFrame, clock: BusinessClock) -> None:
        """Score and load the initial snapshot, unless it is already loaded."""
        if not self.rows.has(SNAPSHOT_BATCH):
            self._store(silver_rows(issues, clock, self.policy), clock)

    def correct(self, clock: BusinessClock) -> DataFrame:
        """Update rows whose hours change with the clock's holidays; return old and new scores.

        This is idempotent: a rerun with the same holidays corrects no rows.
        """
        candidates = (
            self.read()
            .filter(self._is_near_a_change(clock))
            .selectExpr("*", "resolution_hours AS old_hours", "sla_met AS old_sla_met")
        )
        rescored = score(candidates, clock, self.policy)
        corrected = checkpoint(rescored.filter("resolution_hours != old_hours"))
        self._store(corrected, clock)
        return corrected.selectExpr(
            *ROW_KEY,
            "id",
            "old_hours",
            "resolution_hours AS new_hours",
            "old_sla_met",
            "sla_met AS new_sla_met",
        )

    def read(self) -> DataFrame:
        """Return the scored rows with their export positions."""
        return self.rows.read()

    def _store(self, df: DataFrame, clock: BusinessClock) -> None:
        batch_id = self.holidays.last_batch + 1
        holiday_table = pa.table({"day": pa.array(sorted(clock.holidays), pa.date32())})
        self.holidays.publish(batch_id, self.spark.createDataFrame(holiday_table))
        self.rows.replace(batch_id, df)

    def _is_near_a_change(self, clock: BusinessClock) -> Column:
        """Build a pushdown predicate that skips rows outside the date range of changed holidays."""
        applied_holidays = self.holidays.read(before=self.rows.last_batch + 1)
        changed_days = clock.holidays ^ {row.day for row in applied_holidays.collect()}
        if not changed_days:
            return F.lit(False)
        # A one-day margin on either side covers any time zone.
        start = F.date_sub(F.lit(min(changed_days)), 1)
        end = F.date_add(F.lit(max(changed_days)), 2)
        return (F.col("resolved_at") > start) & (F.col("created_at") < end)
