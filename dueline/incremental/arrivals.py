"""Incremental ingestion of the change feed in batches.

Progress is tracked by processed file, so an update is picked up regardless of its ``received_at``.
A rewritten file is processed again, which is idempotent.
"""

from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dueline.sources.batched import BatchedTable
from dueline.sources.schemas import ISSUE_UPDATES, to_ddl
from dueline.sources.tables import empty_table
from dueline.workspace import checkpoint

DEFAULT_BATCH_COUNT = 3
SNAPSHOT_BATCH = 0

_FILE_SCHEMA = {"path": "string", "length": "bigint", "modificationTime": "timestamp"}
# One row per file in a load. ``edges`` holds the arrival-time boundaries of the load's batches.
_LOAD_LOG_SCHEMA = {**_FILE_SCHEMA, "edges": "array<bigint>"}


class BatchJob(Protocol):
    """A job that applies numbered batches of updates to its tables under ``root``."""

    root: str
    tables: list[BatchedTable]

    def apply(self, batch_id: int, updates: DataFrame) -> object:
        """Apply one batch, skipping tables that have already committed it."""


def load_new_files(
    spark: SparkSession,
    job: BatchJob,
    feed_path: str,
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> None:
    """Apply the updates in unprocessed Parquet files to ``job``, batched by arrival time.

    Each load is logged under its last batch ID before its first batch runs. An interrupted load
    is therefore resumed first, with the same batch boundaries.
    """
    load_log = BatchedTable(spark, f"{job.root}/loads", _LOAD_LOG_SCHEMA)
    files = (
        spark.read.format("binaryFile")
        .load(feed_path, recursiveFileLookup=True)
        .select(*_FILE_SCHEMA)
    )
    if min(table.last_batch for table in job.tables) < load_log.last_batch:
        interrupted_load = load_log.added_by(load_log.last_batch)
        pending_files = files.join(interrupted_load, "path", "left_semi")
        _apply_pending_batches(
            job,
            _read(spark, pending_files),
            interrupted_load.first().edges,
            load_log.last_batch,
        )

    new_files = checkpoint(files.join(load_log.read(), [*_FILE_SCHEMA], "left_anti"))
    updates = _read(spark, new_files)
    received_micros = F.unix_micros("received_at")
    min_ts, max_ts = updates.agg(F.min(received_micros), F.max(received_micros)).first()
    if min_ts is None:
        return
    boundaries = sorted(
        {
            min_ts + (max_ts + 1 - min_ts) * n // batch_count
            for n in range(batch_count + 1)
        }
    )
    last_committed = max(SNAPSHOT_BATCH, *(table.last_batch for table in job.tables))
    log_entries = new_files.withColumn(
        "edges", F.lit(boundaries).cast(_LOAD_LOG_SCHEMA["edges"])
    )
    load_log.append(last_committed + len(boundaries) - 1, log_entries)
    _apply_pending_batches(job, updates, boundaries, load_log.last_batch)


def _read(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Read the updates in the listed files. Only the paths reach the driver, as in any scan."""
    paths = [row.path for row in files.select("path").collect()]
    if not paths:
        return empty_table(spark, ISSUE_UPDATES)
    return spark.read.schema(to_ddl(ISSUE_UPDATES)).parquet(*paths)


def _apply_pending_batches(
    job: BatchJob, updates: DataFrame, boundaries: list[int], last_batch: int
) -> None:
    last_completed = min(table.last_batch for table in job.tables)
    intervals = list(
        pairwise(F.timestamp_micros(F.lit(boundary)) for boundary in boundaries)
    )
    for batch_id, (start, end) in enumerate(intervals, last_batch - len(intervals) + 1):
        if batch_id > last_completed:
            received_at = F.col("received_at")
            job.apply(
                batch_id, updates.filter((received_at >= start) & (received_at < end))
            )
