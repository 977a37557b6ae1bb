import math
import random

import numpy as np
import pyarrow as pa
import pytest

from dueline.catalog import get_reference_sql
from dueline.llm import queries
from dueline.llm.top_k import top_k
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import make_df, read_table_rows

SPARSE_SCHEMA = pa.schema(
    {"id": pa.int64(), "terms": pa.list_(pa.int64()), "weights": pa.list_(pa.int64())}
)
DENSE_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int, exclude_own: bool
) -> list[tuple]:
    results = []
    for query_id, terms, weights in query_rows:
        query_weights = dict(zip(terms, weights, strict=True))
        ranked_candidates = sorted(
            (
                -sum(
                    query_weights.get(term, 0) * weight
                    for term, weight in zip(*vector, strict=True)
                ),
                vec_id,
            )
            for vec_id, *vector in candidate_rows
            if vec_id != query_id or not exclude_own
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked_candidates[:k], 1)
        ]
    return sorted(results)


def brute_force_nearest_neighbours(vectors: list[tuple]) -> list[tuple]:
    quantized_rows = [
        (vec_id, range(len(vector)), [math.floor(1024 * x) for x in vector])
        for vec_id, vector in vectors
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    return brute_force_top_k(
        [row for row in quantized_rows if row[0] % 100 == 0],
        quantized_rows,
        10,
        exclude_own=True,
    )


@pytest.mark.parametrize("weights", [range(1, 4), range(-50, 50), range(-9, 0)])
def test_sparse_search_matches_brute_force_with_ties_and_signed_weights(spark, weights):
    rng = random.Random(7)

    def make_sparse_vector(vec_id: int, weight_range: range) -> tuple:
        terms = list({int(rng.paretovariate(0.5)) for _ in range(rng.randrange(12))})
        return vec_id, terms, rng.choices(weight_range, k=len(terms))

    candidate_rows = [
        make_sparse_vector(vec_id, weights)
        for vec_id in rng.sample(range(-9000, 9000), 6000)
    ]
    candidate_rows += candidate_rows[:50]
    query_rows = [make_sparse_vector(vec_id, range(0, 9)) for vec_id in range(40)]
    candidates_df = make_df(
        spark,
        [*candidate_rows, (None, [1], [99]), (1, None, None), (2, [1], [None])],
        SPARSE_SCHEMA,
    )
    result_df = top_k(
        make_df(spark, query_rows * 2, SPARSE_SCHEMA),
        candidates_df,
        7,
        postings_per_shard=15_000,
        terms_per_block=200,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        query_rows, candidate_rows, 7, exclude_own=False
    )


def test_dense_search_with_edge_case_vectors(spark, tmp_path):
    vectors = list(
        enumerate(np.random.default_rng(0).normal(size=(1500, 8)).astype("f").tolist())
    )
    edge_cases = [
        None,
        [],
        [1.0],
        [math.nan] * 8,
        [1.0, None],
        [math.inf, 0.0],
        [0.0] * 8,
        [9.0] * 8,
    ]
    vectors += [(2000 + 100 * i, vector) for i, vector in enumerate(edge_cases * 2)]
    make_df(spark, vectors, DENSE_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert sorted(
        queries.nearest_embeddings(spark, str(tmp_path)).collect()
    ) == brute_force_nearest_neighbours(vectors)


def test_fewer_than_k_candidates_and_empty_inputs(spark):
    rows = [(1, [0], [2]), (2, [0], [-3])]
    empty_df = make_df(spark, [], SPARSE_SCHEMA)
    input_df = make_df(spark, rows, SPARSE_SCHEMA)
    result_df = top_k(input_df, input_df, exclude_own_id=True)
    assert sorted(result_df.collect()) == [(1, 1, 2, -6), (2, 1, 1, -6)]
    assert (
        top_k(input_df, empty_df).collect() == top_k(empty_df, input_df).collect() == []
    )


def test_query_on_sample_embeddings(spark, small_dir):
    result_df = queries.nearest_embeddings(spark, small_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(result_df.collect()) == brute_force_nearest_neighbours(
        read_table_rows(small_dir, "embeddings", *DENSE_SCHEMA.names)
    )
    assert_same_rows(
        result_df, run_sql(get_reference_sql("nearest_embeddings"), small_dir)
    )
