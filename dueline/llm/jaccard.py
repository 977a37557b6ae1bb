"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

The global shingle order is split into *fragments*, and each document into one *segment* per
fragment. A pair's overlap is counted per fragment and then summed, following Rong et
al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017).

Candidate pairs are pruned by filters that never discard a pair meeting the threshold:

- Deduplication: documents with identical sets are represented by the one with the smallest id.
- Prefix and position: two sets must share a rare shingle, with enough remaining to qualify.
- Signature: the Hamming distance of parity signatures must not exceed the allowed set difference.

Documents without words match nothing. Rows with the same id are treated as one document, with the
union of their shingles. A row with a null id matches nothing and has no shingle set.
"""

import math
from fractions import Fraction
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dueline.llm.shingles import SIGNATURE_WORDS, build_ranked_sets
from dueline.llm.tasks import repartition_small_input, select_texts
from dueline.operators.components import connected_components
from dueline.workspace import store, store_and_measure

_MAX_RANK = 2**63 - 1

# A rank group holds the sets at one rank that are already known to be connected.
_RANK_GROUP_KEYS = ["rank", "group"]
# A rank with more groups than this is hot. Hub sampling merges its groups before pair generation.
_MAX_PARTIES = 128
_HUBS_PER_SAMPLE = 8
# Keep resampling hubs while each round eliminates at least this fraction of the hot ranks' pairs.
_MIN_SAVING = 0.25


class JaccardJoin:
    """Find documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Args:
        documents: A DataFrame with ``doc_id`` and ``text`` columns.
        words: The number of words per shingle.
        threshold: The minimum similarity, in (0, 1]. It is compared as an exact decimal value.
        num_fragments: The number of fragments to split the global shingle order into.
        postings_per_task: The number of shingle occurrences counted per task.
    """

    def __init__(
        self,
        documents: DataFrame,
        words: int = 5,
        threshold: float = 0.8,
        num_fragments: int = 4,
        postings_per_task: int = 2**20,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self._documents = documents
        self._shared, self._union = (
            Fraction(threshold).limit_denominator().as_integer_ratio()
        )
        corpus = select_texts(repartition_small_input(documents)).filter(
            "doc_id IS NOT NULL"
        )
        self._sets = store(
            build_ranked_sets(corpus, words, threshold, postings_per_task)
        )

        first_aggs = (
            F.first(name).alias(name) for name in ("size", "ranks", "signature")
        )
        candidate_sets = self._sets.filter("ranks IS NOT NULL")
        sampled_rank = F.col("ranks")[F.pmod(F.hash("doc_id"), F.array_size("ranks"))]
        self._distinct, metrics = store_and_measure(
            candidate_sets.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), *first_aggs
            ),
            cuts=F.percentile_approx(
                sampled_rank, [i / num_fragments for i in range(num_fragments)]
            ),
        )
        self._cuts = sorted({0, *(metrics["cuts"] or [0])[1:], _MAX_RANK})
        self._meetings = store(self._find_meetings())

    def members(self) -> DataFrame:
        """Map each ``doc_id`` that has words to the ``representative_id`` of its shingle set."""
        representatives = self._distinct.select(
            "digest", F.col("doc_id").alias("first_id")
        )
        return self._sets.join(representatives, "digest", "left").select(
            "doc_id", F.coalesce("first_id", "doc_id").alias("representative_id")
        )

    def links(self) -> DataFrame:
        """Return all similar representative pairs: ``left_id`` < ``right_id`` and ``similarity``.

        A group of n near-duplicates has up to n(n - 1)/2 pairs; ``groups`` avoids enumerating them.
        """
        entries = store(self._entries_that_meet(self._distinct, self._meetings))
        pairs = (
            _select_join_side(entries, "x")
            .join(_select_join_side(entries, "y"), "rank")
            .filter("x.doc_id < y.doc_id")
        )
        return self._similar(pairs)

    def groups(self) -> DataFrame:
        """Return each row's ``n_shingles`` and ``component_id``, the smallest id connected to it.

        Each set is first compared with a few hubs at each of its shared ranks. This connects large
        groups of near-duplicates using a linear number of pairs. Remaining pairs are compared only
        if they would merge different groups, so the choice of hubs never changes the result.
        """
        components = self._components()
        set_components = store(
            self._distinct.join(
                components, F.col("doc_id") == F.col("node"), "left"
            ).select("digest", F.coalesce("component", "doc_id").alias("component"))
        )
        doc_components = self._sets.select("doc_id", "size", "digest").join(
            set_components, "digest", "left"
        )
        return (
            select_texts(self._documents)
            .join(doc_components, "doc_id", "left")
            .select(
                "doc_id",
                F.coalesce("size", F.lit(0)).alias("n_shingles"),
                F.coalesce("component", "doc_id").alias("component_id"),
            )
        )

    def one_per_group(self) -> DataFrame:
        """Deduplicate to one row per group, keeping the smallest id and all columns."""
        retained_ids = self.groups().filter("doc_id = component_id").select("doc_id")
        keyed = self._documents.select("doc_id", F.struct("*").alias("row"))
        deduplicated = keyed.join(retained_ids, "doc_id", "left_semi").dropDuplicates(
            ["doc_id"]
        )
        return deduplicated.union(keyed.filter("doc_id IS NULL")).select("row.*")

    def _entries(self, sets: DataFrame) -> DataFrame:
        """Explode each set's prefix: every ``rank`` that could be the first shared with a match.

        The ``entry`` struct describes the set. ``reach`` is the largest set size it can match using
        the shingles from this rank onward, and ``slack`` is its contribution to the maximum
        signature distance allowed for a similar pair.
        """
        numerator, denominator = self._shared, self._union
        min_overlap = f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
        prefix = f"slice(ranks, 1, CAST(greatest(0, array_size(ranks) - {min_overlap} + 1) AS int))"
        return sets.selectExpr(
            "* EXCEPT (ranks)",
            "array_size(ranks) AS listed",
            f"posexplode({prefix}) AS (at, rank)",
        ).withColumn(
            "entry",
            F.expr(
                "struct(doc_id, size, signature, "
                f"size * {denominator - numerator} - (size - listed) * {denominator + numerator} AS slack, "
                f"(listed - at) * {numerator + denominator}L DIV {numerator} - size AS reach)"
            ),
        )

    def _find_meetings(self) -> DataFrame:
        """Find ranks shared by multiple prefixes, with size bounds and the most central ``hub``."""
        entries_by_rank = self._entries(self._distinct).groupBy("rank")
        return entries_by_rank.agg(
            F.count("*").alias("entries"),
            F.min("size").alias("least_size"),
            F.max("entry.reach").alias("most_reach"),
            _most_central_entry().alias("hub"),
        ).filter("entries > 1 AND least_size <= most_reach")

    def _entries_that_meet(self, sets: DataFrame, shared_ranks: DataFrame) -> DataFrame:
        entries = self._entries(sets).join(shared_ranks, "rank")
        return entries.filter("entry.reach >= least_size AND entry.size <= most_reach")

    def _components(self) -> DataFrame:
        """Map each distinct set to its smallest connected id, omitting sets with no smaller one."""

        def find_edges(pairs: DataFrame) -> DataFrame:
            return self._similar(pairs.filter("x.doc_id != y.doc_id")).drop(
                "similarity"
            )

        initial_entries = self._entries_that_meet(self._distinct, self._meetings)
        components = connected_components(
            find_edges(initial_entries.selectExpr("entry AS x", "hub AS y"))
        )
        sets = _with_group(self._distinct, "doc_id", components)
        entries = self._entries_that_meet(sets, self._meetings)

        # Sample more hubs: a rank's most central set may not match the others (e.g. an excerpt).
        prev_pair_count = math.inf
        for iteration in count():
            entries = _filter_multi_group_ranks(entries)
            rank_groups = _aggregate_rank_groups(entries)
            hot_ranks, pair_count = _find_hot_ranks(rank_groups)
            if not 0 < pair_count <= (1 - _MIN_SAVING) * prev_pair_count:
                break
            components = connected_components(
                components.union(
                    find_edges(_sample_hub_pairs(rank_groups, hot_ranks, iteration))
                )
            )
            entries = _with_group(entries, "entry.doc_id", components)
            prev_pair_count = pair_count
        return connected_components(
            components.union(find_edges(self._pairs_across(entries, rank_groups)))
        )

    def _pairs_across(self, entries: DataFrame, rank_groups: DataFrame) -> DataFrame:
        """Pair entries from different rank groups whose summaries pass the candidate filters.

        Two large groups that are sufficiently dissimilar are pruned with a single comparison.
        """
        summaries = self._outlines(entries, rank_groups)
        small, large = (
            summaries.withColumnRenamed("outline", name) for name in ("small", "large")
        )
        group_pairs = small.join(large, "rank").filter("small.order < large.order")
        group_pairs = group_pairs.filter(self._may_link("small", "large"))

        def join_members(df: DataFrame, summary_col: str, entry_col: str) -> DataFrame:
            df = df.withColumn("group", F.col(f"{summary_col}.order.group"))
            return df.join(
                entries.withColumnRenamed("entry", entry_col), _RANK_GROUP_KEYS
            )

        candidates = join_members(group_pairs, "small", "x").filter(
            self._may_link("x", "large")
        )
        return join_members(candidates, "large", "y")

    def _outlines(self, entries: DataFrame, rank_groups: DataFrame) -> DataFrame:
        """Summarize each rank group as one entry that passes a filter whenever any member does.

        The summary uses the central entry's signature. By the triangle inequality, it is enough to
        add each member's distance from that signature to the member's slack.
        """
        # Spark splits a skewed group's rows only when joining two plain tables.
        members = store(
            entries.join(rank_groups, _RANK_GROUP_KEYS).select(
                *_RANK_GROUP_KEYS,
                "entry.size",
                "entry.reach",
                (F.col("entry.slack") + self._distance("entry", "centre")).alias(
                    "slack"
                ),
            )
        )
        bounds = members.groupBy(*_RANK_GROUP_KEYS).agg(
            F.min("size").alias("size"),
            *(F.max(name).alias(name) for name in ("reach", "slack")),
        )
        sort_key = F.struct("members", "group").alias("order")
        summary = F.struct(sort_key, "centre.signature", "size", "reach", "slack")
        return store(
            rank_groups.join(bounds, _RANK_GROUP_KEYS).select(
                "rank", summary.alias("outline")
            )
        )

    def _distance(self, x: str, y: str) -> Column:
        """Return the Hamming distance between two entries' signatures, in ``slack`` units."""
        word_indices = range(SIGNATURE_WORDS)
        hamming_sql = " + ".join(
            f"bit_count({x}.signature[{i}] ^ {y}.signature[{i}])" for i in word_indices
        )
        return F.expr(hamming_sql).cast("long") * (self._union + self._shared)

    def _may_link(self, x: str, y: str) -> Column:
        """Check whether two entries at the same rank pass the position and signature filters."""
        position_filter = F.expr(f"{x}.size <= {y}.reach AND {y}.size <= {x}.reach")
        return position_filter & (
            self._distance(x, y) <= F.expr(f"{x}.slack + {y}.slack")
        )

    def _similar(self, pairs: DataFrame) -> DataFrame:
        """Return the ``x``, ``y`` pairs whose overlap across all fragments meets the threshold."""
        numerator, denominator = self._shared, self._union
        candidates = (
            pairs.filter(self._may_link("x", "y"))
            .selectExpr(
                "least(x.doc_id, y.doc_id) AS left_id",
                "greatest(x.doc_id, y.doc_id) AS right_id",
                "x.size + y.size AS sizes",
            )
            .distinct()
        )
        partial_overlap = F.array_size(
            F.array_intersect("left_segment", "right_segment")
        )
        overlaps = (
            candidates.join(self._segments("left"), "left_id")
            .join(self._segments("right"), ["right_id", "fragment"])
            .groupBy("left_id", "right_id", "sizes")
            .agg(F.sum(partial_overlap).alias("overlap"))
        )
        return overlaps.filter(
            f"overlap * {denominator} >= (sizes - overlap) * {numerator}"
        ).selectExpr("left_id", "right_id", "overlap / (sizes - overlap) AS similarity")

    def _segments(self, side: str) -> DataFrame:
        """Split each distinct set into one segment per fragment."""
        segments = ", ".join(
            f"filter(ranks, rank -> rank >= {low}L AND rank < {high}L)"
            for low, high in pairwise(self._cuts)
        )
        return self._distinct.selectExpr(
            f"doc_id AS {side}_id",
            f"posexplode(array({segments})) AS (fragment, {side}_segment)",
        )


def _select_join_side(entries: DataFrame, alias: str) -> DataFrame:
    return entries.select("rank", F.col("entry").alias(alias))


def _most_central_entry() -> Column:
    """Select the entry with the largest fraction of its shingles remaining."""
    return F.max_by(
        "entry", F.struct(F.expr("entry.reach / entry.size"), "entry.doc_id")
    )


def _with_group(df: DataFrame, id_col: str, components: DataFrame) -> DataFrame:
    """Set each row's ``group`` to the smallest id known to be connected to its document."""
    joined = df.join(components, F.col(id_col) == F.col("node"), "left")
    return joined.withColumn("group", F.coalesce("component", id_col)).drop(
        "node", "component"
    )


def _filter_multi_group_ranks(entries: DataFrame) -> DataFrame:
    """Keep only the entries at ranks shared by more than one group."""
    entries = store(entries.select(*_RANK_GROUP_KEYS, "entry"))
    ranks = entries.groupBy("rank").agg(
        (F.min("group") < F.max("group")).alias("is_contested")
    )
    return store(entries.join(store(ranks.filter("is_contested")), "rank", "left_semi"))


def _aggregate_rank_groups(entries: DataFrame) -> DataFrame:
    """Compute each rank group's size (``members``) and most central entry (``centre``)."""
    member_count = F.count("*").alias("members")
    central_entry = _most_central_entry().alias("centre")
    return store(entries.groupBy(*_RANK_GROUP_KEYS).agg(member_count, central_entry))


def _find_hot_ranks(rank_groups: DataFrame) -> tuple[DataFrame, float]:
    """Return the ranks with too many groups and their approximate total number of group pairs."""
    hot_ranks = (
        rank_groups.groupBy("rank").count().filter(F.col("count") > _MAX_PARTIES)
    )
    hot_ranks, metrics = store_and_measure(
        hot_ranks, pairs=F.sum(F.pow("count", 2) / 2)
    )
    return hot_ranks, metrics["pairs"] or 0


def _sample_hub_pairs(
    rank_groups: DataFrame, hot_ranks: DataFrame, seed: int
) -> DataFrame:
    """Pair each group's central entry at a hot rank with a few sampled hubs, weighted by size.

    A group has the same sampling hash at every rank, so most of its pairs are duplicates.
    """
    hot_groups = store(rank_groups.join(hot_ranks, "rank", "left_semi"))
    sample_hash = F.pmod(F.xxhash64(F.lit(seed), "group"), 2**40) + 1
    hubs = hot_groups.groupBy("rank", sample_hash % _HUBS_PER_SAMPLE).agg(
        F.max_by("centre", F.col("members") / sample_hash).alias("y")
    )
    return hot_groups.selectExpr("rank", "centre AS x").join(
        store(hubs.select("rank", "y")), "rank"
    )
