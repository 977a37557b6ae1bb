import pyarrow.parquet as pq
import pytest

from dueline.catalog import get_reference_sql
from dueline.llm import queries
from dueline.llm.exact_dedup import DigestIndex, digests, deduplicate_documents
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import documents

LONG_TEXT = "é" * 1_000_000
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a",
    "a ",
    "é",
    "é",
    LONG_TEXT,
    LONG_TEXT + "!",
    LONG_TEXT,
    None,
]


@pytest.mark.parametrize("rows", [[], [*enumerate(EDGE_CASE_TEXTS, -3), (0, "a")]])
def test_query_matches_reference_sql_on_edge_cases(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = run_sql(get_reference_sql("exact_copies"), str(tmp_path))
    assert_same_rows(queries.exact_copies(spark, str(tmp_path)), expected)


def test_query_matches_reference_sql_on_sample_documents(spark, medium_dir):
    expected = run_sql(get_reference_sql("exact_copies"), medium_dir)
    assert_same_rows(queries.exact_copies(spark, medium_dir), expected)


def test_index_persists_after_drop_table_and_reload_is_idempotent(spark, tmp_path):
    def load_batch(rows: list[tuple], buckets: int) -> list[tuple]:
        index = DigestIndex(spark, str(tmp_path), buckets)
        deduped_rows = sorted(
            deduplicate_documents(documents(spark, rows), index)
            .select("doc_id", "text")
            .collect()
        )
        spark.sql(f"DROP TABLE {index.table}")
        return deduped_rows

    assert load_batch([(1, "a"), (2, "a"), (3, "b")], buckets=2) == [(2, "a"), (3, "b")]
    for _ in range(2):
        assert load_batch([(7, "a"), (8, "c"), (9, "c")], buckets=5) == [(9, "c")]
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, digests_per_file)) == 3
    assert all(
        file_digests == sorted(file_digests) for file_digests in digests_per_file
    )


def test_anti_join_shuffles_only_incoming_batch(spark, capsys):
    index = DigestIndex.temporary(spark)
    batch_df = digests(documents(spark, [(1, "a"), (2, "b")]))
    index.add(batch_df)
    index.unknown(batch_df).explain()
    plan = capsys.readouterr().out
    assert all(
        fragment in plan for fragment in ("SortMergeJoin", "LeftAnti", "Bucketed: true")
    )
    assert plan.count("Exchange") == 1


def test_removes_duplicate_rows_and_preserves_schema(spark):
    input_df = documents(
        spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (1, None)]
    )
    deduped_df = deduplicate_documents(input_df, DigestIndex.temporary(spark))
    assert deduped_df.dtypes == input_df.dtypes
    actual = sorted(((row.doc_id, row.text) for row in deduped_df.collect()), key=str)
    assert actual == [(1, "a"), (1, None), (None, "b")]
