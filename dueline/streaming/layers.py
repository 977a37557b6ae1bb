"""Streaming jobs that incrementally maintain the Silver and Gold tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dueline.functions.business_clock import BusinessClock
from dueline.incremental.current import ScoredIssues
from dueline.operators.rows import latest_per_key, ensure_min_parallelism
from dueline.operators.scoring import gold_rows, silver_rows
from dueline.operators.timeline import UPDATE_ORDER
from dueline.policy import STANDARD_POLICY, SlaPolicy
from dueline.sources import exports
from dueline.sources.batched import BatchedTable, KeyedTable, VersionedTable
from dueline.sources.filesystem import exists
from dueline.sources.raw_files import list_files, with_text
from dueline.sources.schemas import (
    DELIVERY,
    EXPORT_FILES,
    EXPORT_ROW_KEY,
    SCORED_ISSUE,
    SCORED_RECORD,
)
from dueline.sources.tables import empty_table, read_parquet
from dueline.streaming.job import DEFAULT_FILES_PER_BATCH, StreamJob
from dueline.workspace import checkpoint, checkpoint_and_measure

_FILE_VERSION_SCHEMA = {
    "uri": "string",
    "modified_at": "timestamp",
    "byte_count": "bigint",
}


class ExportSilver(StreamJob):
    """Maintain Silver from export deliveries. A newer delivery replaces all rows of its file.

    This applies even to empty or rejected deliveries. The latter are recorded in ``rejected``.
    """

    input_schema = EXPORT_FILES

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        clock: BusinessClock,
        policy: SlaPolicy = STANDARD_POLICY,
    ):
        super().__init__(spark, root)
        self.score = partial(silver_rows, clock=clock, policy=policy)
        self.rejected = BatchedTable(
            spark, f"{root}/rejected", {**DELIVERY, "bad_line_count": "int"}
        )
        self.deliveries = VersionedTable(
            spark,
            f"{root}/deliveries",
            DELIVERY,
            ["file_name"],
            exports.DELIVERY_VERSION,
        )
        self.rows = KeyedTable(
            spark, f"{root}/scored", {**EXPORT_ROW_KEY, **SCORED_ISSUE}, ["file_name"]
        )

    def follow_folder(
        self,
        source_dir: str,
        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
        every: str | None = None,
    ) -> None:
        """Ingest the JSON files under a directory, once or at an interval such as "1 minute".

        Spark's file source reads each path only once and skips empty files, so each new file
        version is first appended to a delivery log, which serves as the streaming source.
        """
        log_path = f"{self.root}/delivered"
        self._log_deliveries(source_dir, log_path)
        query = self.start(self.watch(log_path, files_per_batch), every)
        poll_seconds = (
            every
            and self.spark.sql(f"SELECT INTERVAL {every}").first()[0].total_seconds()
        )
        while poll_seconds and not query.awaitTermination(poll_seconds):
            self._log_deliveries(source_dir, log_path)
        query.awaitTermination()

    def _log_deliveries(self, source_dir: str, log_path: str) -> None:
        """Append new and changed files to the delivery log.

        Overwriting a file or reusing its name in another subdirectory counts as a redelivery.
        """
        logged = empty_table(self.spark, {**_FILE_VERSION_SCHEMA, **DELIVERY})
        if exists(self.spark, log_path):
            logged = read_parquet(
                self.spark, log_path, {**_FILE_VERSION_SCHEMA, **DELIVERY}
            )
        latest = latest_per_key(logged, ["uri"], ["exported_at"])
        changed = list_files(self.spark, source_dir).join(
            latest, [*_FILE_VERSION_SCHEMA], "left_anti"
        )
        # An overwrite must sort after the previous version, regardless of its modification time.
        timestamped = changed.join(
            latest.select("uri", "exported_at"), "uri", "left"
        ).withColumn(
            "exported_at",
            F.expr("greatest(modified_at, exported_at + INTERVAL 1 MICROSECOND)"),
        )
        deliveries, metrics = checkpoint_and_measure(
            timestamped.selectExpr(
                "*",
                "xxhash64(uri, exported_at) AS file_id",
                "url_decode(substring_index(uri, '/', -1)) AS file_name",
            ),
            rows=F.count("*"),
        )
        if metrics["rows"] or not exists(self.spark, log_path):
            with_text(deliveries, "body").write.mode("append").parquet(log_path)

    def apply(self, batch_id: int, batch: DataFrame) -> None:
        parsed = exports.parse_records_with_status(
            ensure_min_parallelism(batch, "file_id")
        )
        records = checkpoint(exports.with_issue_fields(parsed).drop("record"))
        self.rejected.append(batch_id, records.filter("bad_line_count > 0"))
        new_deliveries = self.deliveries.merge(
            batch_id, records.filter("coalesce(record_pos, 1) = 1")
        )
        current_records = records.join(
            new_deliveries.select("file_id"), "file_id", "left_semi"
        )
        self.rows.replace(batch_id, self.score(current_records), cleared=new_deliveries)

    def read(self) -> DataFrame:
        return self.rows.read()


class LiveGold(StreamJob):
    """Maintain Gold from the change feed, removing the rows of deleted or reopened issues."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        clock: BusinessClock,
        policy: SlaPolicy = STANDARD_POLICY,
    ):
        super().__init__(spark, root)
        self.gold = ScoredIssues(
            spark, root, partial(gold_rows, clock=clock, policy=policy)
        )

    def seed(self, issues: DataFrame) -> None:
        """Load the initial snapshot, unless it is already loaded."""
        self.gold.seed(issues)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*UPDATE_ORDER, "is_deleted", *SCORED_RECORD)

    def apply(self, batch_id: int, batch: DataFrame) -> None:
        self.gold.apply(batch_id, batch)

    def read(self) -> DataFrame:
        return self.gold.read()
