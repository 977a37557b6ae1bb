"""Mix sources to target weights using deterministic hash-based sampling.

Each source reaches its target size through full passes over its documents, plus a sample of the
documents whose hash is below a threshold. The threshold is found by histogram refinement: sizes
are aggregated by hash prefix, and only the bucket where the cumulative size crosses the target is
subdivided. Documents are never sorted or shuffled, and the same ids always produce the same mix.

All budgets use the same hashes, so the mix for a smaller budget is a subset of any larger one.

A null source is treated as a separate source, and null text has size 0. Rows with the same
``doc_id``, including null, share a hash and are sampled together.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dueline.operators.ordered import with_global_row_number
from dueline.operators.rows import broadcast_if_small, join_null_safe, union_all
from dueline.workspace import store, store_and_measure

type Weigher = Callable[[DataFrame], DataFrame]

_BITS_PER_LEVEL = 12
_HASH_BITS = 60


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    num_words = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    )
    return num_words.cast("long")


def weight_by_name(weights: dict[str | None, float], default: float = 0.0) -> Weigher:
    """Return a weigher that looks up each source's weight by name."""
    weight = F.lit(default)
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), value).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def weight_round_robin(weights: Sequence[float]) -> Weigher:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_global_row_number(sources, [F.asc_nulls_last("source")], "place")
        weight = F.lit([float(value) for value in weights])[
            (F.col("place") - 1) % len(weights)
        ]
        return ranked.withColumn("weight", weight).drop("place")

    return add_weights


class Mix:
    """The number of times each document is sampled, for one or more budgets.

    Args:
        documents: Rows with ``doc_id``, ``source`` and any columns that ``size`` references.
        weigher: Adds a non-negative ``weight`` to a DataFrame of ``source`` and ``source_size``.
        budgets: The size of each mix, as a fraction of the total corpus size.
        max_passes: Caps a source's target at this multiple of its size. The excess is redistributed
            to the other sources by weight, and stays unallocated once all sources are capped.
        size: Expression for the size of a document. Defaults to the word count.
        seed: Seed for the sampling hash.

    Attributes:
        sizes: The ``doc_id``, ``source`` and ``size`` of every document.
    """

    def __init__(
        self,
        documents: DataFrame,
        weigher: Weigher,
        budgets: Sequence[float] = (1.0,),
        max_passes: int = 3,
        size: Column | None = None,
        seed: int = 0,
    ):
        self._seed = seed
        size = word_count() if size is None else F.coalesce(size.cast("long"), F.lit(0))
        self.sizes = store(documents.select("doc_id", "source", size.alias("size")))
        sources = store(
            self.sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = store(weigher(sources))
        targets = union_all(
            *(_allocate_budget(sources, budget, max_passes) for budget in set(budgets))
        )
        self._thresholds = broadcast_if_small(self._find_thresholds(targets))

    def copies(self) -> DataFrame:
        """Return ``size``, ``copies`` and source statistics per document and ``budget``."""
        return join_null_safe(self.sizes, self._thresholds, ["source"]).select(
            *self.sizes.columns,
            "budget",
            "source_size",
            "target",
            self._copies().alias("copies"),
        )

    def apply(self, documents: DataFrame, budget: float = 1.0) -> DataFrame:
        """Repeat each document row by its copy count for one of the configured budgets."""
        keyed = documents.select("doc_id", "source", F.struct("*").alias("row"))
        thresholds = self._thresholds.filter(F.col("budget") == budget)
        repeated = F.array_repeat("row", self._copies().cast("int"))
        return join_null_safe(keyed, thresholds, ["source"]).select(F.inline(repeated))

    def _hash(self) -> Column:
        hashed = F.xxhash64(F.lit(self._seed), F.col("doc_id"))
        return F.shiftrightunsigned(hashed, 64 - _HASH_BITS)

    def _copies(self) -> Column:
        return F.col("passes") + (self._hash() < F.col("threshold")).cast("long")

    def _find_thresholds(self, targets: DataFrame) -> DataFrame:
        """Add each target's full ``passes`` and the ``threshold`` that best fits the remainder."""
        passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        pending = targets.withColumn("passes", passes).withColumns(
            {
                "wanted": F.expr("target - passes * source_size"),
                "prefix": F.lit(0).cast("long"),
            }
        )
        resolved = [pending.filter("wanted <= 0").withColumn("threshold", F.lit(0))]
        pending = pending.filter("wanted > 0")
        for shift in range(_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
            boundaries, metrics = store_and_measure(
                self._boundary_buckets(pending, shift), open=F.count_if("divisible")
            )
            include_bucket = F.expr("2 * wanted >= bucket_size").cast("long")
            threshold = F.shiftleft(F.col("prefix") + include_bucket, shift)
            resolved.append(
                boundaries.filter("NOT divisible").withColumn("threshold", threshold)
            )
            if not metrics["open"]:
                break
            pending = boundaries.filter("divisible").select(*pending.columns)
        return union_all(*resolved).select(*targets.columns, "passes", "threshold")

    def _boundary_buckets(self, pending: DataFrame, shift: int) -> DataFrame:
        """Split each ``prefix`` and keep the bucket where cumulative size reaches ``wanted``."""
        hashed = self.sizes.filter("size > 0").withColumn("hash", self._hash())
        in_bucket = F.shiftright("hash", shift + _BITS_PER_LEVEL) == F.col("prefix")
        histogram = (
            join_null_safe(
                hashed, broadcast_if_small(pending), ["source"], condition=in_bucket
            )
            .withColumn("prefix", F.shiftright("hash", shift))
            .groupBy(*pending.columns)
            .agg(
                F.sum("size").alias("bucket_size"),
                (F.min("hash") < F.max("hash")).alias("divisible"),
            )
        )
        # Each window partition covers one level, so it holds at most 4,096 buckets.
        window = Window.partitionBy("source", "budget").orderBy("prefix")
        preceding_size = F.sum("bucket_size").over(window) - F.col("bucket_size")
        remaining = histogram.withColumn("wanted", F.col("wanted") - preceding_size)
        return remaining.filter("wanted > 0 AND wanted <= bucket_size")


def _allocate_budget(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Allocate a budget by weight, redistributing the excess until no source exceeds its cap."""
    cap = F.col("source_size") * max_passes
    size_per_weight, capped_count = 0.0, -1
    while True:
        is_capped = cap <= F.col("weight") * size_per_weight
        totals = sources.agg(
            F.count_if(is_capped).alias("full_count"),
            F.sum("source_size").alias("size"),
            F.sum(F.when(is_capped, cap).otherwise(0)).alias("spent"),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(28, 12)"))).alias(
                "weight"
            ),
        ).first()
        if totals.full_count <= capped_count or not totals.weight:
            break
        capped_count = totals.full_count
        size_per_weight = (budget * totals.size - totals.spent) / float(totals.weight)
    target = F.least(cap, F.col("weight") * size_per_weight).cast("double")
    return sources.select(
        "source",
        "source_size",
        F.lit(float(budget)).alias("budget"),
        target.alias("target"),
    )
