"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

Candidates are hash-partitioned into shards and queries into blocks, both of a fixed size. Each task
builds an inverted index for one shard and runs one query block against it. The per-shard top-k
results are then merged.

Within a shard, candidates are scanned in windows of ascending id. Terms whose combined score upper
bounds cannot exceed the current k-th score are *non-essential*: only the posting lists of the
remaining, *essential* terms are traversed, and a candidate is looked up in the non-essential ones
only while it can still reach the top k.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dueline.llm.tasks import find_run_starts
from dueline.operators.ordered import top_per_group

_INITIAL_WINDOW_SIZE = 512
_WINDOW_GROWTH = 8


def quantize_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, scale: int
) -> DataFrame:
    """Convert dense vectors to search rows: one term per dimension, weighted ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """

    def is_finite(x: Column) -> Column:
        return F.coalesce(F.abs(x) < math.inf, F.lit(False))

    return vectors.filter(F.forall(vector_col, is_finite)).select(
        F.col(id_col).alias("id"),
        F.transform(vector_col, lambda _, dimension: dimension).alias("terms"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias(
            "weights"
        ),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    exclude_own_id: bool = False,
    postings_per_shard: int = 2**19,
    terms_per_block: int = 2**17,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs have an integer ``id``, an array of distinct integer ``terms`` and an array with
    their integer ``weights``, which may be negative. Scores must fit in 64 bits. A candidate that
    shares no term with the query scores 0, and ties go to the smaller id. Rows with a null in any
    of the three columns are ignored. Duplicate candidates are returned once per row, and duplicate
    queries are deduplicated.

    Args:
        queries: Query vectors.
        candidates: Candidate vectors to search.
        k: Number of results per query; fewer are returned if there are not enough candidates.
        exclude_own_id: Whether to skip candidates with the same id as the query.
        postings_per_shard: Size of the inverted index held by one task.
        terms_per_block: Total number of query terms processed by one task.
    """
    queries = _filter_valid_rows(queries)
    candidates = _filter_valid_rows(candidates)
    num_shards = _compute_partition_count(candidates, postings_per_shard)
    num_blocks = _compute_partition_count(queries, terms_per_block)
    group_keys = ["shard", "block"]
    shard_results = (
        _partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .groupBy(*group_keys)
        .cogroup(
            _partition_and_replicate(
                candidates, "shard", num_shards, "block", num_blocks
            ).groupBy(*group_keys)
        )
        .applyInArrow(
            partial(_search_shard, k=k, exclude_own_id=exclude_own_id),
            "query_id long, id long, score long",
        )
    )
    merged = top_per_group(
        shard_results, ["query_id"], [F.desc("score"), "id"], k, "rank"
    )
    return merged.select("query_id", "rank", "id", "score")


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "CAST(id AS long) AS id",
        "CAST(terms AS array<long>) AS terms",
        "CAST(weights AS array<long>) AS weights",
    )
    return typed.filter(
        "id IS NOT NULL AND array_size(terms) = array_size(weights)"
        " AND forall(concat(terms, weights), x -> x IS NOT NULL)"
    )


def _compute_partition_count(df: DataFrame, terms_per_partition: int) -> int:
    total = df.agg(F.sum(F.array_size("terms") + 1)).first()[0] or 1
    return math.ceil(total / terms_per_partition)


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition rows by id and replicate each to every partition of the other cogroup side."""
    return df.select(
        "*",
        F.pmod(F.hash("id"), num_partitions).alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
    )


@dataclass(frozen=True)
class _Term:
    """A query term and its posting list: ascending row indices in the shard and their weights."""

    weight: int
    bound: int
    rows: np.ndarray
    weights: np.ndarray


class _InvertedIndex:
    def __init__(self, candidates: pa.Table):
        candidates = candidates.sort_by("id")
        terms, weights = (
            candidates[name].combine_chunks() for name in ("terms", "weights")
        )
        flat_terms = terms.flatten().to_numpy()
        order = np.argsort(flat_terms, kind="stable")
        starts = find_run_starts(flat_terms[order])
        self.ids = candidates["id"].to_numpy()
        self.rows = np.repeat(np.arange(len(terms)), terms.value_lengths())[order]
        self.weights = weights.flatten().to_numpy()[order]
        self.terms = flat_terms[order[starts]]
        self.starts = np.append(starts, len(order))
        self.least = np.minimum.reduceat(self.weights, starts)
        self.most = np.maximum.reduceat(self.weights, starts)

    def look_up(self, terms: list[int], weights: list[int]) -> list[_Term]:
        """Return the query terms that have postings, sorted by ascending score upper bound."""
        matched_terms = []
        for term, weight, idx in zip(
            terms, weights, self.terms.searchsorted(terms), strict=True
        ):
            if weight and idx < len(self.terms) and self.terms[idx] == term:
                bound = max(
                    0, weight * int(self.least[idx]), weight * int(self.most[idx])
                )
                postings = slice(self.starts[idx], self.starts[idx + 1])
                matched_terms.append(
                    _Term(weight, bound, self.rows[postings], self.weights[postings])
                )
        return sorted(matched_terms, key=lambda term: term.bound)


def _search_shard(
    queries: pa.Table, candidates: pa.Table, *, k: int, exclude_own_id: bool
) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        index = _InvertedIndex(candidates)
        for query_id, query in {row["id"]: row for row in queries.to_pylist()}.items():
            terms = index.look_up(query["terms"], query["weights"])
            is_eligible = (index.ids != query_id) | (not exclude_own_id)
            rows, scores = _max_score_top_k(terms, is_eligible, k)
            hits.append(
                np.stack([np.full(len(rows), query_id), index.ids[rows], scores])
            )
    return pa.table(
        list(np.concatenate(hits, axis=1)), names=["query_id", "id", "score"]
    )


def _max_score_top_k(
    terms: list[_Term], is_eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the top ``k`` eligible rows in a shard."""
    top_rows = top_scores = np.empty(0, np.int64)
    start, window_size = 0, _INITIAL_WINDOW_SIZE
    while start < len(is_eligible):
        threshold = int(top_scores[-1]) if len(top_scores) == k else -math.inf
        rows, scores = _find_rows_above_threshold(
            terms, start, is_eligible[start : start + window_size], threshold
        )
        rows = np.append(top_rows, rows)
        scores = np.append(top_scores, scores)
        top_indices = np.lexsort((rows, -scores))[:k]
        top_rows = rows[top_indices]
        top_scores = scores[top_indices]
        start = start + window_size
        window_size = window_size * _WINDOW_GROWTH
    return top_rows, top_scores


def _find_rows_above_threshold(
    terms: list[_Term], start: int, is_eligible: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a window's rows scoring above ``threshold``. Ties lose because their id is larger."""
    # Cumulative score upper bounds of the first 0, 1, 2, ... terms.
    cumulative_bounds = list(accumulate((term.bound for term in terms), initial=0))
    num_non_essential = sum(bound <= threshold for bound in cumulative_bounds[1:])

    scores = np.zeros(len(is_eligible), np.int64)
    is_candidate = np.full(len(is_eligible), threshold < 0)
    for term in terms[num_non_essential:]:
        lo, hi = term.rows.searchsorted((start, start + len(is_eligible)))
        offsets = term.rows[lo:hi] - start
        scores[offsets] += term.weight * term.weights[lo:hi]
        is_candidate[offsets] = True
    offsets = np.flatnonzero(is_candidate & is_eligible)
    rows, scores = start + offsets, scores[offsets]

    for num_remaining in range(num_non_essential, -1, -1):
        is_competitive = scores > threshold - cumulative_bounds[num_remaining]
        rows = rows[is_competitive]
        scores = scores[is_competitive]
        if not num_remaining or not len(rows):
            break
        term = terms[num_remaining - 1]
        idx = np.minimum(term.rows.searchsorted(rows), len(term.rows) - 1)
        scores += term.weight * term.weights[idx] * (term.rows[idx] == rows)
    return rows, scores
