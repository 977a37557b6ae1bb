"""General DataFrame helpers for projections, joins, deduplication and partitioning."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dueline.workspace import checkpoint_and_measure

# Maximum estimated size of a materialized DataFrame that may be broadcast.
MAX_BROADCAST_BYTES_SETTING = "spark.dueline.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_VALUE = 32
_TASKS_PER_GROUP = 1000
# Bloom filter sizing: each key sets a few bits of one 64-bit word.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4


def compute_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It does not inline the output of a generator.
    """
    computed_df = rows.withColumns(
        {f"_{name}": column for name, column in columns.items()}
    )
    fields_sql = ", ".join(f"_{name} AS {name}" for name in columns)
    temp_cols_sql = ", ".join(f"_{name}" for name in columns)
    return computed_df.drop(*columns).selectExpr(
        f"* EXCEPT ({temp_cols_sql})", f"inline(array(struct({fields_sql})))"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if it fits the limit.

    All columns must be scalar. Broadcasting avoids shuffling the other side; on its own, Spark
    would learn the size only after shuffling both. Above the limit the join shuffles, and Spark
    can split a skewed key because this side is now a table scan rather than an aggregation.
    """
    measured_side = measure_side(df)
    return measured_side.hint(measured_side.rows)


class MeasuredSide(NamedTuple):
    """A materialized join side, its row count, and whether it is small enough to broadcast."""

    rows: DataFrame
    row_count: int
    is_small: bool

    def hint(self, rows: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame of this side's size, if that size fits the limit."""
        return F.broadcast(rows) if self.is_small else rows

    def sift(self, rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches for this side's join keys.

        A Bloom filter of the keys is broadcast, so ``rows`` is not shuffled. The filter is capped
        at the broadcast limit; beyond that, more keys only raise the false positive rate.
        """
        max_words = _get_broadcast_limit(rows) // (2 * _BYTES_PER_VALUE)
        word_count = max(1, min(self.row_count // _KEYS_PER_WORD, max_words))
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
        )
        word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), word_count)
        bit_positions = (
            F.shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.expr("1L"), pos.cast("int"))
            for pos in bit_positions
        )
        mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
        words_df = self.rows.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        may_match = (word_index == F.col("_word")) & F.col("_bits").bitwiseAND(
            mask
        ).eqNullSafe(mask)
        bloom_df = F.broadcast(words_df)
        return rows.join(bloom_df, may_match, "left_semi"), rows.join(
            bloom_df, may_match, "left_anti"
        )


def measure_side(df: DataFrame) -> MeasuredSide:
    """Checkpoint a DataFrame of scalar columns, counting rows and estimating size in one pass."""
    string_sizes = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_bytes_sql = " + ".join([str(_BYTES_PER_VALUE * len(df.columns)), *string_sizes])
    checkpointed_df, metrics = checkpoint_and_measure(
        df, rows=F.count("*"), size=F.expr(f"coalesce(sum({row_bytes_sql}), 0)")
    )
    return MeasuredSide(
        checkpointed_df, metrics["rows"], metrics["size"] <= _get_broadcast_limit(df)
    )


def _get_broadcast_limit(rows: DataFrame) -> int:
    limit = rows.sparkSession.conf.get(MAX_BROADCAST_BYTES_SETTING, None)
    return int(limit or DEFAULT_MAX_BROADCAST_BYTES)


def explode_computed(
    rows: DataFrame, array_col: str, pos_col: str, element_col: str
) -> DataFrame:
    """Explode an expensive array column into one row per element, with 1-based positions.

    For a plain ``explode`` Catalyst adds a filter on the array's size, which evaluates the array a
    second time. The outer variant has no such filter.
    """
    exploded_df = rows.select(
        "*", F.posexplode_outer(array_col).alias(pos_col, element_col)
    ).drop(array_col)
    return exploded_df.filter(F.col(pos_col).isNotNull()).withColumn(
        pos_col, F.col(pos_col) + 1
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``version``; nulls sort lowest.

    This is an aggregation, so each task shuffles one row per key however often the key repeats.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*version))
    return (
        rows.groupBy(*keys).agg(latest_row.alias("_winner")).select(*keys, "_winner.*")
    )


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from the left side."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    joined_df = left.join(right.withColumnsRenamed(right_keys), join_conditions, how)
    return joined_df.drop(*right_keys.values())


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def ensure_min_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism if the input has fewer partitions than that."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *keys)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def task_group_key() -> Column:
    """Return a salt shared by 1,000 tasks, for two-stage aggregation of large partial results.

    With a single stage, every task would send its sketch for a hot key to the same reducer.
    """
    return F.floor(F.spark_partition_id() / _TASKS_PER_GROUP)
