"""Base class for streaming jobs: file source, checkpointing and table replay."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dueline.incremental.arrivals import DEFAULT_BATCH_COUNT, SNAPSHOT_BATCH
from dueline.operators.rows import ensure_min_parallelism
from dueline.session import configure
from dueline.sources.filesystem import is_committed
from dueline.sources.schemas import ISSUE_UPDATES, Schema, to_ddl
from dueline.sources.tables import read_table

DEFAULT_FILES_PER_BATCH = 1000


class StreamJob(ABC):
    """A streaming job that merges micro-batches into tables stored under ``root``.

    Spark checkpoints under the same root and, on restart, reruns the incomplete batch with the
    same batch ID. Table writes are idempotent per batch, so nothing is lost or double-counted.
    No job sets a watermark, so late data is never dropped.
    """

    input_schema: Schema = ISSUE_UPDATES

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch_id: int, batch: DataFrame) -> None:
        """Merge one micro-batch of prepared rows into the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of its last completed batch."""

    def watch(
        self, source_dir: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
    ) -> DataFrame:
        """Read the Parquet files arriving in a directory as a stream with ``input_schema``."""
        reader = self.spark.readStream.schema(to_ddl(self.input_schema))
        # By default Spark skips a file that is a week older than the newest one it has seen.
        reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
        return reader.parquet(source_dir)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger at an interval such as "1 minute"."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.trigger(**trigger)
            .foreachBatch(self._process)
        )
        return writer.start(checkpointLocation=f"{self.root}/progress")

    def replay(
        self, df: DataFrame, batch_count: int = DEFAULT_BATCH_COUNT
    ) -> DataFrame:
        """Replay a stored feed in about ``batch_count`` micro-batches, e.g. for a backfill."""
        staging_dir = f"{self.root}/replayed"
        if not is_committed(self.spark, staging_dir):
            # Each task writes one file per batch, so every batch can use the whole cluster.
            task_count = max(
                df.rdd.getNumPartitions(), self.spark.sparkContext.defaultParallelism
            )
            rows_per_file = math.ceil(df.count() / (task_count * batch_count)) + 1
            writer = ensure_min_parallelism(df).write.option(
                "maxRecordsPerFile", rows_per_file
            )
            writer.mode("overwrite").parquet(staging_dir)
        file_count = len(
            read_table(self.spark, staging_dir, self.input_schema).inputFiles()
        )
        self.start(
            self.watch(staging_dir, math.ceil(file_count / batch_count))
        ).awaitTermination()
        return self.read()

    def _process(self, batch: DataFrame, epoch_id: int) -> None:
        # Jobs read a batch several times, so cache it. Lost partitions are reread from the source.
        batch.persist()
        try:
            self.apply(SNAPSHOT_BATCH + 1 + epoch_id, batch)
        finally:
            batch.unpersist()
