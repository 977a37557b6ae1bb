"""SLA breach alerts for issues that remain unresolved past their deadline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dueline.functions.business_clock import BusinessClock
from dueline.operators.ordered import Lead, has_skewed_group, with_window_measures
from dueline.operators.scoring import with_deadline
from dueline.operators.timeline import UPDATE_ORDER
from dueline.operators.unnest import pending_starts
from dueline.policy import STANDARD_POLICY, SlaPolicy
from dueline.sources.batched import BatchedTable, KeyedTable
from dueline.streaming.job import StreamJob

_UPDATES_SCHEMA = {
    "id": "string",
    "updated_at": "timestamp",
    "update_id": "bigint",
    "priority": "string",
    "pending": "array<timestamp>",
}
ALERTS_SCHEMA = {
    "id": "string",
    "created_at": "timestamp",
    "priority": "string",
    "due_at": "timestamp",
    "alert_at": "timestamp",
}


class BreachAlerts(StreamJob):
    """Raise one alert per ``(id, created_at)`` that is ever seen unresolved past its deadline.

    The job runs on event time: the feed's latest ``updated_at``. An alert is stored as soon as it
    can be scheduled, and raised by the batch that advances event time past it, even if that batch
    does not update the issue. Each new update recomputes the issue's alerts from its full history,
    so late-arriving updates correct or retract them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        clock: BusinessClock,
        policy: SlaPolicy = STANDARD_POLICY,
    ):
        super().__init__(spark, root)
        self.clock, self.policy = clock, policy
        self.updates = BatchedTable(spark, f"{root}/updates", _UPDATES_SCHEMA, ["id"])
        self.time = BatchedTable(spark, f"{root}/time", {"updated_at": "timestamp"})
        self.alerts = KeyedTable(
            spark, f"{root}/alerts", {**ALERTS_SCHEMA, "is_raised": "boolean"}, ["id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        can_breach = ~F.col("is_deleted") & F.col("priority").isin(
            self.policy.priorities
        )
        return stream_df.withColumn(
            "pending", F.when(can_breach, pending_starts())
        ).select(*_UPDATES_SCHEMA)

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        self.updates.append(batch_id, batch_df)
        event_times_df = self.time.read(before=batch_id).union(
            batch_df.select("updated_at")
        )
        self.time.publish(
            batch_id, event_times_df.agg(F.max("updated_at").alias("updated_at"))
        )
        max_event_micros = (
            self.time.read().select(F.unix_micros("updated_at")).first()[0]
        )
        is_due = F.col("alert_at") < F.timestamp_micros(
            F.lit(max_event_micros).cast("long")
        )

        due_df = self.alerts.read(before=batch_id).filter(~F.col("is_raised") & is_due)
        affected_ids_df = (
            batch_df.select("id").union(due_df.select("id")).dropna().distinct()
        )
        alerts_df = self._first_firings(self.updates.lookup(affected_ids_df))
        self.alerts.replace(
            batch_id, alerts_df.withColumn("is_raised", is_due), cleared=affected_ids_df
        )

    def read(self) -> DataFrame:
        return self.alerts.read().filter("is_raised").select(*ALERTS_SCHEMA)

    def _first_firings(self, updates_df: DataFrame) -> DataFrame:
        """Return the earliest alert per ``(id, created_at)``, assuming no further updates."""
        intervals_df = with_window_measures(
            updates_df.distinct(),
            ["id"],
            UPDATE_ORDER,
            sliced=has_skewed_group(updates_df, ["id"]),
            replaced_at=Lead(F.col("updated_at")),
        )
        pending_df = intervals_df.withColumn("created_at", F.explode("pending"))
        return (
            with_deadline(pending_df, self.clock, self.policy)
            .withColumn("alert_at", F.greatest("due_at", "updated_at"))
            .filter("replaced_at IS NULL OR alert_at < replaced_at")
            .groupBy("id", "created_at")
            .agg(F.min(F.struct("alert_at", "priority", "due_at")).alias("first"))
            .select("id", "created_at", "first.*")
        )
