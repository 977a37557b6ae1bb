"""Skew-tolerant window functions.

A Spark window sorts each group in a single task. When a group is too large for that, the rows are
range-partitioned into consecutive *slices*. The window is evaluated within each slice, and the
partial result is merged with an aggregate of the group's other slices, the *carry*.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from dueline.operators.rows import join_null_safe
from dueline.workspace import checkpoint

# Maximum number of rows per group to sort in a single task.
MAX_GROUP_ROWS_SETTING = "spark.dueline.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

_SLICE = "_slice"
# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROWS_PER_PARTITION = 2**33


class WindowMeasure(ABC):
    """A window calculation that can be evaluated per slice and then merged."""

    @abstractmethod
    def within(self, row_window: WindowSpec) -> Column:
        """Return the partial result over the rows in ``row_window``."""

    @abstractmethod
    def carry(self, slice_window: WindowSpec, sort_key: Column) -> Column:
        """Return the other slices' contribution, as a window function over per-slice aggregates."""

    def complete(self, partial: Column, carry: Column) -> Column:
        """Merge the partial result with the carry, which is null if no other slice contributes."""
        return partial + F.coalesce(carry, F.lit(0))


@dataclass(frozen=True, eq=False)
class RunningSum(WindowMeasure):
    """Cumulative sum of a non-null value, including the current row."""

    value: Column | str

    def within(self, row_window: WindowSpec) -> Column:
        return F.sum(self.value).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def carry(self, slice_window: WindowSpec, sort_key: Column) -> Column:
        return F.sum(F.sum(self.value)).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )


@dataclass(frozen=True, eq=False)
class GroupSum(WindowMeasure):
    """Sum of a non-null value over the whole group."""

    value: Column | str

    def within(self, row_window: WindowSpec) -> Column:
        return F.sum(self.value).over(_unbounded_frame(row_window))

    def carry(self, slice_window: WindowSpec, sort_key: Column) -> Column:
        return F.sum(F.sum(self.value)).over(_unbounded_frame(slice_window)) - F.sum(
            self.value
        )


class Rank(WindowMeasure):
    """1-based rank within the group, with gaps after ties."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.rank().over(row_window).cast("long")

    def carry(self, slice_window: WindowSpec, sort_key: Column) -> Column:
        return RunningSum(F.lit(1)).carry(slice_window, sort_key)


@dataclass(frozen=True, eq=False)
class _OffsetMeasure(WindowMeasure):
    value: Column

    @property
    def _boxed(self) -> Column:
        """The value wrapped in a struct, to distinguish a null value from a missing row."""
        return F.struct(self.value.alias("value"))

    def complete(self, partial: Column, carry: Column) -> Column:
        return F.coalesce(partial, carry)["value"]


class Lag(_OffsetMeasure):
    """Value from the previous row; null for the group's first row."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.lag(self._boxed).over(row_window)

    def carry(self, slice_window: WindowSpec, sort_key: Column) -> Column:
        return F.lag(F.max_by(self._boxed, sort_key)).over(slice_window)


class Lead(_OffsetMeasure):
    """Value from the next row; null for the group's last row."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.lead(self._boxed).over(row_window)

    def carry(self, slice_window: WindowSpec, sort_key: Column) -> Column:
        return F.lead(F.min_by(self._boxed, sort_key)).over(slice_window)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows that one task should hold or sort as a unit."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def has_skewed_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group exceeds the row limit. Only the key columns are read."""
    max_rows = get_max_group_rows(df.sparkSession)
    return not df.groupBy(*keys).count().filter(F.col("count") > max_rows).isEmpty()


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sliced: bool | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over each group in ascending ``order_by`` order.

    Args:
        df: The input DataFrame.
        keys: Grouping columns. Null is treated as a regular key value.
        order_by: Sort columns. They must be unique within a group, except for ``Rank`` and
            ``GroupSum``.
        sliced: Whether to split groups across tasks. By default this is decided from the group
            sizes, which costs an extra scan of ``df``.
        measures: The measures to add, keyed by output column name.
    """
    if sliced is None:
        sliced = has_skewed_group(df, keys)
    if not sliced:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {
                name: m.complete(m.within(window), F.lit(None))
                for name, m in measures.items()
            }
        )

    # Range boundaries are sampled, so checkpoint to give both consumers the same slices.
    sliced_df = df.repartitionByRange(*keys, *order_by).withColumn(
        _SLICE, F.spark_partition_id()
    )
    sliced_df = checkpoint(sliced_df)
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE)
    carry_df = sliced_df.groupBy(*keys, _SLICE).agg(
        F.count(_SLICE).over(_unbounded_frame(slice_window)).alias("_slice_count"),
        *(
            m.carry(slice_window, F.struct(*order_by)).alias(name)
            for name, m in measures.items()
        ),
    )
    # Only a slice's first and last groups can span slices, so at most two rows each are broadcast.
    carry_df = F.broadcast(carry_df.filter("_slice_count > 1").drop("_slice_count"))
    window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
    repartitioned_df = sliced_df.repartitionById(
        max(sliced_df.rdd.getNumPartitions(), 1), _SLICE
    )
    return join_null_safe(repartitioned_df, carry_df, [*keys, _SLICE], "left").select(
        *df.columns,
        *(
            m.complete(m.within(window), F.col(name)).alias(name)
            for name, m in measures.items()
        ),
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number without moving all rows to a single partition.

    The rows are globally sorted by ``order_by``, and each partition is offset by the sizes of the
    preceding ones. Only the partition sizes are collected to the driver. The result stays sorted.
    """
    indexed_df = df.orderBy(*order_by).withColumns(
        {
            _SLICE: F.spark_partition_id(),
            output_col: F.monotonically_increasing_id() % _ROWS_PER_PARTITION,
        }
    )
    indexed_df = checkpoint(indexed_df)
    sizes = dict(indexed_df.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<long>")[
        F.col(_SLICE)
    ]
    return indexed_df.withColumn(output_col, offset + F.col(output_col)).drop(_SLICE)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``output_col``.

    Spark applies limits of up to 1,000 in every task before the shuffle, so a large group shuffles
    no more rows than a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)
