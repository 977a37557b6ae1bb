"""Parquet tables that are updated incrementally by batch, without full rewrites.

Each batch is a regular Spark write to its own numbered folder. It becomes visible only once that
write is committed, and writing an already committed batch is a no-op. Batches are therefore atomic
and idempotent: a job that is interrupted at any point can safely replay its last batch.

A table supports one writer at a time. An instance sees the batches that existed when it was first
used, plus those it wrote itself. It deletes superseded folders only if it wrote them.

A table with keys is clustered and sorted by a hash *bucket* of its first key, so that Parquet
dictionaries and statistics let a lookup of a few keys skip nearly all of the data.
"""

import math
import re
from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dueline.operators.rows import (
    join_null_safe,
    latest_per_key,
    measure_side,
    union_all,
)
from dueline.sources.filesystem import (
    byte_count,
    list_child_names,
    is_committed,
    remove_scratch_folder,
)
from dueline.sources.schemas import Schema, to_ddl
from dueline.sources.tables import empty_table
from dueline.workspace import checkpoint

NO_BATCH = -1
# Recent folders are compacted into one when a read would scan more folders than this.
MAX_LIVE_FOLDERS = 16

_BATCH = "_batch"
_TOMBSTONE = "_removed"
_BUCKET = "_bucket"
_BUCKET_COUNT = 2**16
_ANY_BUCKET = "-1"
# A lookup of more keys than this touches most pages, so a bucket filter would not help.
_MAX_NAMED_BUCKETS = 2**10
# The initial batch is repartitioned so that each task can sort its partition in memory.
_ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 10_000
# A bucket that exceeds the average by this many rows is assumed to contain a hot key.
_HOT_KEY_ROWS = 10_000


class _BatchRangeFolder(NamedTuple):
    """The net changes of a range of batches. A range starting at batch 0 is a full snapshot."""

    first: int
    last: int


class BatchedTable:
    """A table in which each batch either appends rows or overwrites all of them."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, keys: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._written: set[_BatchRangeFolder] = set()

    @property
    def last_batch(self) -> int:
        """The ID of the latest committed batch, or ``NO_BATCH``."""
        return max((folder.last for folder in self._folders), default=NO_BATCH)

    def has(self, batch_id: int) -> bool:
        """Return whether this batch, or a later one, has been committed."""
        return batch_id <= self.last_batch

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch."""
        folders = self._live_folders(before)
        return self._visible(self._combine(self._scan(folders), folders))

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Read the rows matching ``keys``, which must hold distinct leading key column values."""
        folders = self._live_folders(before)
        return self._visible(self._combine(self._matching(folders, keys), folders))

    def added_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by ``batch_id``, which must be the latest batch."""
        return self._visible(
            self._scan(list(self._folders & {_BatchRangeFolder(batch_id, batch_id)}))
        )

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._commit(_BatchRangeFolder(batch_id, batch_id), rows.select(*self.schema))

    def publish(self, batch_id: int, rows: DataFrame) -> None:
        """Overwrite all rows in the table."""
        self._commit(_BatchRangeFolder(0, batch_id), rows.select(*self.schema))

    def superseded_folders(self) -> list[str]:
        """List folders no longer needed for reads or restarts, for a retention job to delete."""
        return [self._path_of(folder) for folder in sorted(self._superseded())]

    def _superseded(self) -> set[_BatchRangeFolder]:
        last = self.last_batch
        retained = {
            *self._live_folders(),
            *self._live_folders(before=last),
            _BatchRangeFolder(last, last),
        }
        return self._folders - retained

    def _combine(
        self, stored_df: DataFrame, folders: list[_BatchRangeFolder]
    ) -> DataFrame:
        """Merge the rows of consecutive folders. By default, all rows are kept."""
        return stored_df

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter(F.isnull(_TOMBSTONE)).select(*self.schema)

    def _commit(
        self, folder: _BatchRangeFolder, rows: DataFrame, is_clustered: bool = False
    ) -> None:
        if self.has(folder.last):
            return
        self._write(folder, rows, is_clustered)
        if len(live_folders := self._live_folders()) > MAX_LIVE_FOLDERS:
            self._fold(live_folders)
        for superseded in self._superseded() & self._written:
            remove_scratch_folder(self.spark, self._path_of(superseded))
            self._folders.remove(superseded)

    def _fold(self, live_folders: list[_BatchRangeFolder]) -> None:
        # Compact from the first folder that is smaller than all later ones combined, so that large
        # folders are rarely rewritten.
        sizes = [
            byte_count(self.spark, self._path_of(folder)) for folder in live_folders
        ]
        start_indices = (
            i for i, size in enumerate(sizes) if size < sum(sizes[i + 1 :])
        )
        to_compact = live_folders[next(start_indices, len(live_folders) - 2) :]
        rows = (
            self._combine(self._scan(to_compact), to_compact)
            if to_compact != live_folders
            else self.read()
        )
        self._write(_BatchRangeFolder(to_compact[0].first, to_compact[-1].last), rows)

    def _write(
        self, folder: _BatchRangeFolder, rows: DataFrame, is_clustered: bool = False
    ) -> None:
        rows = rows.withColumn(_BATCH, F.lit(folder.last).cast("long"))
        if self.keys:
            rows = rows.withColumn(_BUCKET, self._bucket())
            if not is_clustered:
                rows = rows.hint("rebalance", _BUCKET).sortWithinPartitions(_BUCKET)
        rows.write.mode("overwrite").parquet(self._path_of(folder))
        self._folders.add(folder)
        self._written.add(folder)

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.keys[0]), _BUCKET_COUNT)

    def _scan(self, folders: list[_BatchRangeFolder]) -> DataFrame:
        schema = {
            **self.schema,
            _BATCH: "bigint",
            _TOMBSTONE: "boolean",
            _BUCKET: "int",
        }
        if not folders:
            return empty_table(self.spark, schema)
        # Rows written without a bucket column default to a wildcard that every lookup matches.
        read_schema = StructType.fromDDL(to_ddl(schema))
        read_schema[_BUCKET].metadata = {"EXISTS_DEFAULT": _ANY_BUCKET}
        return self.spark.read.schema(read_schema).parquet(*map(self._path_of, folders))

    def _matching(self, folders: list[_BatchRangeFolder], keys: DataFrame) -> DataFrame:
        """Return all rows in ``folders`` that match ``keys``, including superseded rows."""
        stored_df = self._scan(folders)
        if not folders:
            return stored_df
        lookup_keys = measure_side(keys)
        if lookup_keys.row_count <= _MAX_NAMED_BUCKETS:
            buckets = {
                str(bucket)
                for (bucket,) in lookup_keys.rows.select(self._bucket()).collect()
            }
            stored_df = stored_df.filter(
                f"{_BUCKET} IN ({', '.join([_ANY_BUCKET, *buckets])})"
            )
        elif not lookup_keys.is_small:
            stored_df, _ = lookup_keys.sift(stored_df, keys.columns)
        return join_null_safe(
            stored_df, lookup_keys.hint(lookup_keys.rows), keys.columns, "left_semi"
        )

    def _live_folders(self, before: int | None = None) -> list[_BatchRangeFolder]:
        """Return the minimal set of folders needed to read the table, oldest first."""
        live_folders = []
        for folder in sorted(self._folders, key=lambda f: (-f.last, f.first)):
            if before is None or folder.last < before:
                live_folders.insert(0, folder)
                before = folder.first
        return live_folders

    def _path_of(self, folder: _BatchRangeFolder) -> str:
        return f"{self.path}/batches-{folder.first}-{folder.last}"

    @cached_property
    def _folders(self) -> set[_BatchRangeFolder]:
        names = list_child_names(self.spark, self.path)
        matches = filter(
            None, (re.fullmatch(r"batches-(\d+)-(\d+)", name) for name in names)
        )
        folders = (_BatchRangeFolder(int(match[1]), int(match[2])) for match in matches)
        return {
            folder
            for folder in folders
            if is_committed(self.spark, self._path_of(folder))
        }


class KeyedTable(BatchedTable):
    """A table in which a batch replaces all rows for its keys and leaves other keys unchanged."""

    def replace(
        self,
        batch_id: int,
        rows: DataFrame,
        cleared: DataFrame | None = None,
        is_clustered: bool = False,
    ) -> None:
        """Replace all rows for the keys in ``rows``, and delete any other keys in ``cleared``.

        If ``is_clustered`` is set, the input is written without repartitioning or sorting. Use it
        for data derived, without a shuffle, from a table with the same first key. It affects only
        lookup performance.
        """
        rows = rows.select(*self.schema)
        if cleared is not None and self._folders:
            rows = union_all(
                rows, cleared.select(*self.keys, F.lit(True).alias(_TOMBSTONE))
            )
        self._commit(_BatchRangeFolder(batch_id, batch_id), rows, is_clustered)

    def _combine(
        self, stored_df: DataFrame, folders: list[_BatchRangeFolder]
    ) -> DataFrame:
        if len(folders) < 2:
            return stored_df
        # The first folder is the large base and supersedes nothing, so aggregate only the deltas.
        deltas_df = stored_df.filter(F.col(_BATCH) > folders[0].last)
        latest = measure_side(
            deltas_df.groupBy(*self.keys).agg(F.max(_BATCH).alias("_latest"))
        )
        is_superseded = F.col(_BATCH) < F.col("_latest")

        def drop_superseded(rows: DataFrame) -> DataFrame:
            return join_null_safe(
                rows, latest.hint(latest.rows), self.keys, "left_anti", is_superseded
            )

        if latest.is_small:
            return drop_superseded(stored_df)
        # This join shuffles, so bypass it for rows that no later batch can have superseded.
        candidates_df, unchanged_df = latest.sift(stored_df, self.keys)
        return union_all(drop_superseded(candidates_df), unchanged_df)


class VersionedTable(KeyedTable):
    """A table that keeps the highest-version row for each key, regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        version: Sequence[Column | str],
    ):
        super().__init__(spark, path, schema, keys)
        self.version = version

    def merge(self, batch_id: int, updates_df: DataFrame) -> DataFrame:
        """Upsert and return the rows that are newer than any stored version of their key.

        Only the keys and versions of the stored rows are read.
        """
        if not self._folders:
            self.replace(
                batch_id, self._clustered_winners(updates_df), is_clustered=True
            )
        elif not self.has(batch_id):
            versions_df = self._contenders(batch_id, updates_df, self.keys)
            latest_df = latest_per_key(versions_df, self.keys, ["_version", _BATCH])
            self.replace(batch_id, latest_df.filter(F.isnull(_BATCH)))
        return self.added_by(batch_id)

    def exchange(
        self, batch_id: int, updates_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Upsert like :meth:`merge`, returning the upserted and replaced rows from one scan."""
        versions_df = self._contenders(batch_id, updates_df, self.schema)
        row = F.struct(*self.schema)
        per_key_df = versions_df.groupBy(*self.keys).agg(
            F.max(F.struct("_version", _BATCH, row.alias("row"))).alias("winner"),
            F.max_by(row, _BATCH).alias("holder"),
        )
        changes_df = checkpoint(per_key_df.filter(F.isnull(f"winner.{_BATCH}")))
        upserts_df = changes_df.select("winner.row.*")
        self.replace(batch_id, upserts_df)
        return upserts_df, changes_df.filter("holder IS NOT NULL").select("holder.*")

    def _clustered_winners(self, updates_df: DataFrame) -> DataFrame:
        """Return the latest row for each key, deduplicating and clustering in the same shuffle.

        Most keys in a snapshot are unique, so deduplicating up front would add a needless full sort
        and shuffle. Only skewed buckets are deduplicated first, so that a hot key does not overload
        a single task.
        """
        rows = updates_df.select(*self.schema).withColumn(_BUCKET, self._bucket())
        bucket_sizes_df = rows.groupBy(_BUCKET).count()
        size = F.col("count")
        bucket_if_large = F.when(size > _HOT_KEY_ROWS, F.struct(_BUCKET, size))
        total_rows, large_buckets = bucket_sizes_df.agg(
            F.zeroifnull(F.sum(size)), F.collect_list(bucket_if_large)
        ).first()
        skew_threshold = total_rows / _BUCKET_COUNT + _HOT_KEY_ROWS
        keys = [_BUCKET, *self.keys]
        if skewed_buckets := [
            str(bucket) for bucket, count in large_buckets if count > skew_threshold
        ]:
            is_skewed = F.expr(f"{_BUCKET} IN ({', '.join(skewed_buckets)})")
            deduplicated_df = latest_per_key(rows.filter(is_skewed), keys, self.version)
            rows = union_all(rows.filter(~is_skewed), deduplicated_df)
        min_partitions = min(
            self.spark.sparkContext.defaultParallelism,
            total_rows // _MIN_ROWS_PER_TASK + 1,
        )
        clustered_df = rows.repartition(
            max(min_partitions, math.ceil(total_rows / _ROWS_PER_TASK)), _BUCKET
        )
        return latest_per_key(clustered_df, keys, self.version).sortWithinPartitions(
            _BUCKET
        )

    def _contenders(
        self, batch_id: int, updates_df: DataFrame, kept: Iterable[str]
    ) -> DataFrame:
        """Union the updates with the ``kept`` columns of earlier rows that have the same keys."""
        version = F.struct(*self.version).alias("_version")
        keys = updates_df.select(*self.keys)
        stored_df = self._matching(self._live_folders(before=batch_id), keys.distinct())
        # Only stored rows have a batch ID, so they win ties and a duplicate update is a no-op.
        return union_all(
            updates_df.select(*self.schema, version),
            stored_df.select(*kept, version, _BATCH),
        )


class TotalsTable(BatchedTable):
    """Sums by group, maintained incrementally from each batch's additions and retractions.

    The first column after the keys is the group's row count. A group is dropped when it is zero.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Schema, sums: Sequence[str]
    ):
        super().__init__(spark, path, {**keys, **dict.fromkeys(sums, "bigint")})
        self.groups = list(keys)
        self.sums = list(sums)

    def adjust(self, batch_id: int, added: DataFrame, withdrawn: DataFrame) -> None:
        """Apply a batch's additions and retractions, and publish the updated totals."""
        negated_df = withdrawn.selectExpr(
            *self.groups, *(f"-{name} AS {name}" for name in self.sums)
        )
        totals_df = (
            union_all(
                self.read(before=batch_id), added.select(*self.schema), negated_df
            )
            .groupBy(*self.groups)
            .agg(*(F.sum(name).alias(name) for name in self.sums))
        )
        self.publish(batch_id, totals_df.filter(F.col(self.sums[0]) != 0))
