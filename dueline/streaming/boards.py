"""Streaming aggregates of the change feed that stay correct under updates and late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dueline.functions.arithmetic import hundredths
from dueline.functions.business_clock import BusinessClock
from dueline.incremental.arrivals import SNAPSHOT_BATCH
from dueline.incremental.current import RECORD_VERSION, to_change_records
from dueline.operators.scoring import (
    resolved_pairs,
    score,
    with_deadline,
    with_gold_totals,
)
from dueline.operators.timeline import UPDATE_ORDER
from dueline.operators.unnest import assignee_ids, pending_starts
from dueline.plans.summaries import with_compliance_pct
from dueline.policy import STANDARD_POLICY, SlaPolicy
from dueline.sources.batched import KeyedTable, TotalsTable, VersionedTable
from dueline.streaming.job import StreamJob

URGENT_PRIORITY = "High"

_UPDATE_SCHEMA = {
    "id": "string",
    "updated_at": "timestamp",
    "update_id": "bigint",
    "priority": "string",
}
_PENDING_SCHEMA = {
    **dict.fromkeys(["assignee_id", "id", "priority"], "string"),
    "created_at": "timestamp",
}


class ComplianceBoard(StreamJob):
    """Gold SLA compliance by priority, based on each issue's latest update.

    Each issue's contribution to the totals is stored so that a newer update can retract it.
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
        counts_schema = {"row_count": "bigint", "met_count": "bigint"}
        self.issues = VersionedTable(
            spark,
            f"{root}/issues",
            {**_UPDATE_SCHEMA, **counts_schema},
            ["id"],
            UPDATE_ORDER,
        )
        self.board = TotalsTable(
            spark, f"{root}/board", {"priority": "string"}, [*counts_schema]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        active_timestamps = F.when(~F.col("is_deleted"), F.col("timestamps"))
        valid_updates = stream.filter("id IS NOT NULL").withColumn(
            "timestamps", active_timestamps
        )
        return with_gold_totals(valid_updates, self.clock, self.policy).select(
            *self.issues.schema
        )

    def apply(self, batch_id: int, batch: DataFrame) -> None:
        changed, replaced = self.issues.exchange(batch_id, batch)
        self.board.adjust(batch_id, added=changed, withdrawn=replaced)

    def read(self) -> DataFrame:
        counts = self.board.read().filter("priority IS NOT NULL")
        return with_compliance_pct(
            counts.selectExpr(
                "priority",
                "row_count AS total_issues",
                "met_count AS met_sla",
                "row_count - met_count AS failed_sla",
            )
        )


class DailyResolutions(StreamJob):
    """Deduplicated resolution counts, SLA targets met and total hours per day and priority.

    A resolution takes its priority from the earliest update that contains it. If an earlier
    update arrives late, the resolution is reassigned to that update's priority.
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
        self.resolutions = VersionedTable(
            spark,
            f"{root}/resolutions",
            {**_UPDATE_SCHEMA, "created_at": "timestamp", "resolved_at": "timestamp"},
            keys=["id", "created_at", "resolved_at"],
            # Bitwise NOT reverses the version order, so the earliest update is kept.
            version=[
                F.bitwise_not(F.unix_micros("updated_at")),
                F.bitwise_not("update_id"),
            ],
        )
        self.days = TotalsTable(
            spark,
            f"{root}/days",
            keys={"resolved_date": "date", "priority": "string"},
            sums=["resolution_count", "met_count", "total_hundredths"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        pairs = resolved_pairs(stream.filter("id IS NOT NULL AND NOT is_deleted"))
        return pairs.select(*self.resolutions.schema)

    def apply(self, batch_id: int, batch: DataFrame) -> None:
        changed, replaced = self.resolutions.exchange(batch_id, batch)
        self.days.adjust(
            batch_id, added=self._tally(changed), withdrawn=self._tally(replaced)
        )

    def read(self) -> DataFrame:
        return self.days.read().selectExpr(
            "* EXCEPT (total_hundredths)", "total_hundredths / 100 AS total_hours"
        )

    def _tally(self, resolutions: DataFrame) -> DataFrame:
        return score(resolutions, self.clock, self.policy).select(
            F.to_date("resolved_at").alias("resolved_date"),
            "priority",
            F.lit(1).alias("resolution_count"),
            F.col("sla_met").cast("int").alias("met_count"),
            hundredths(F.col("resolution_hours")).alias("total_hundredths"),
        )


class OpenQueues(StreamJob):
    """Unresolved issues and next deadline per analyst, with unassigned issues under a null key."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        clock: BusinessClock,
        policy: SlaPolicy = STANDARD_POLICY,
    ):
        super().__init__(spark, root)
        self.clock, self.policy = clock, policy
        issue_schema = {
            **_UPDATE_SCHEMA,
            **RECORD_VERSION,
            "holders": "array<string>",
            "created_at": "timestamp",
        }
        queue_schema = {
            "assignee_id": "string",
            "open_count": "bigint",
            "high_count": "bigint",
            "oldest_created_at": "timestamp",
            "first_due_at": "timestamp",
        }
        self.issues = VersionedTable(
            spark, f"{root}/issues", issue_schema, ["id"], [*RECORD_VERSION]
        )
        self.pending = KeyedTable(
            spark, f"{root}/pending", _PENDING_SCHEMA, ["assignee_id", "id"]
        )
        self.queues = KeyedTable(spark, f"{root}/queues", queue_schema, ["assignee_id"])

    def seed(self, issues: DataFrame) -> None:
        """Load the initial snapshot, unless it is already loaded."""
        self.apply(SNAPSHOT_BATCH, self.prepare(issues))

    def prepare(self, stream: DataFrame) -> DataFrame:
        # The oldest pending pair also has the earliest deadline. Null if no pair is pending.
        oldest_pending = F.when(~F.col("is_deleted"), F.array_min(pending_starts()))
        return (
            to_change_records(stream)
            .filter("id IS NOT NULL")
            .withColumn("created_at", oldest_pending)
            .withColumn("holders", F.when(F.isnotnull("created_at"), assignee_ids()))
            .select(*self.issues.schema)
        )

    def apply(self, batch_id: int, batch: DataFrame) -> None:
        if self.queues.has(batch_id):
            return
        added, removed = (
            issues.dropna(subset="created_at").withColumn(
                "assignee_id", F.explode_outer("holders")
            )
            for issues in self.issues.exchange(batch_id, batch)
        )
        self.pending.replace(batch_id, added, cleared=removed)
        # A min aggregate does not support retraction, so recompute the affected queues.
        affected_assignees = added.union(removed).select("assignee_id").distinct()
        queues = (
            with_deadline(
                self.pending.lookup(affected_assignees), self.clock, self.policy
            )
            .groupBy("assignee_id")
            .agg(
                F.count("*").alias("open_count"),
                F.count_if(F.col("priority") == URGENT_PRIORITY).alias("high_count"),
                F.min("created_at").alias("oldest_created_at"),
                F.min("due_at").alias("first_due_at"),
            )
        )
        self.queues.replace(batch_id, queues, cleared=affected_assignees)

    def read(self) -> DataFrame:
        return self.queues.read()
