"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each load aggregates a batch to one row
per digest, finds new digests with a sort-merge anti-join and appends them. Only the incoming batch
is shuffled; the index is read without a shuffle, regardless of its size.

Texts are compared byte for byte, and null is treated as an empty string. The first batch containing
a text determines which document is retained: the one with the largest ``doc_id``, nulls lowest.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dueline.sources.filesystem import list_child_names
from dueline.workspace import scratch_folder, store

_LAYOUT_PREFIX = "buckets-"


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded ``text`` column."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def digests(documents: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``digest`` of every row."""
    return documents.select(F.col("doc_id").cast("long"), text_digest().alias("digest"))


class DigestIndex:
    """Persistent index mapping each loaded text's digest to the id of the retained document.

    Loads must not run concurrently. They are idempotent, so an interrupted load is safe to retry.

    Args:
        spark: The Spark session.
        path: The index directory. An existing index at this path is reused.
        buckets: The bucket count for a new index. Defaults to the number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        # The catalog may not outlive the session, so the directory name records the bucket count.
        layout_dirs = [
            name
            for name in list_child_names(spark, path)
            if name.startswith(_LAYOUT_PREFIX)
        ]
        if layout_dirs:
            buckets = int(layout_dirs[0].removeprefix(_LAYOUT_PREFIX))
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        location = f"{path.rstrip('/')}/{_LAYOUT_PREFIX}{self.buckets}"
        self.table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id long) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{escaped_location}'"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "DigestIndex":
        """Create an empty index in the shared scratch directory."""
        return cls(spark, scratch_folder(spark, "digests"))

    @property
    def entries(self) -> DataFrame:
        """The index table, with one ``digest`` and ``keep_id`` row per distinct text."""
        return self.spark.table(self.table)

    def unknown(self, batch: DataFrame) -> DataFrame:
        """Return the new index entries for a batch of ``doc_id`` and ``digest`` rows."""
        # Materialize to avoid skew: Spark may join first, sending all copies of a text to one task.
        deduplicated = store(
            batch.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        )
        return deduplicated.join(self.entries.hint("merge"), "digest", "left_anti")

    def add(self, batch: DataFrame) -> None:
        """Append the batch's new digests to the index, writing one file per bucket."""
        self.unknown(batch).repartition(self.buckets, "digest").write.insertInto(
            self.table
        )


def deduplicate_documents(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Load ``documents`` into the index and return the retained rows with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    index.add(digests(documents))
    # Include the id in the join key to spread duplicates of a text across tasks.
    keyed = documents.select(
        _row_key(text_digest(), "doc_id"), F.struct("*").alias("row")
    )
    retained_keys = index.entries.select(_row_key(F.col("digest"), "keep_id"))
    return (
        keyed.join(retained_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _row_key(digest: Column, id_col: str) -> Column:
    id_bytes = F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")
    return F.concat(digest, id_bytes).alias("key")
