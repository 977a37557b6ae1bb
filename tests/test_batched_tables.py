from collections import Counter
from pathlib import Path

import pytest

from dueline.operators.rows import MAX_BROADCAST_BYTES_SETTING
from dueline.session import temporary_settings
from dueline.sources import batched
from dueline.sources.batched import (
    BatchedTable,
    KeyedTable,
    TotalsTable,
    VersionedTable,
)
from tests.builders import collect_multiset, make_df

SCHEMA = {"key": "string", "value": "int"}


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, SCHEMA, list(pairs))


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])


@pytest.fixture
def joined_counts(spark, monkeypatch):
    """Record the stored-side row count of each join, with a broadcast limit below 1,000 keys."""
    row_counts = []
    original_join = batched.join_null_safe

    def join_spy(stored_df, *args):
        row_counts.append(stored_df.count())
        return original_join(stored_df, *args)

    monkeypatch.setattr(batched, "join_null_safe", join_spy)
    with temporary_settings(spark, {MAX_BROADCAST_BYTES_SETTING: "10000"}):
        yield row_counts


def test_replace_overwrites_all_rows_for_batch_keys_only(open_table, rows):
    initial_rows = [("a", 1), ("a", 2), ("b", 3), ("b", 3), ("c", 4), (None, 5)]
    open_table().replace(0, rows(*initial_rows))
    open_table().replace(1, rows(("a", 6), (None, 7)), cleared=rows(("a", 0), ("c", 0)))
    assert collect_multiset(open_table().read()) == Counter(
        [("a", 6), ("b", 3), ("b", 3), (None, 7)]
    )
    assert collect_multiset(open_table().read(before=1)) == Counter(initial_rows)


def test_batch_writes_are_append_only_and_idempotent(open_table, rows, tmp_path):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    open_table().replace(0, rows(("a", 1), ("b", 2)))
    initial_mtimes = get_file_mtimes()
    open_table().replace(0, rows(("a", 9)))
    assert get_file_mtimes() == initial_mtimes
    open_table().replace(1, rows(("a", 3)))
    assert initial_mtimes.items() < get_file_mtimes().items()


def test_batch_without_commit_marker_is_ignored(open_table, rows, tmp_path):
    open_table().replace(0, rows(("a", 1)))
    open_table().replace(1, rows(("a", 2), ("b", 2)))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_multiset(open_table().read()) == {("a", 1): 1}

    open_table().replace(1, rows(("a", 3)))
    assert collect_multiset(open_table().read()) == {("a", 3): 1}


@pytest.mark.parametrize(("first_rows", "is_rewritten"), [(3, True), (20_000, False)])
def test_compaction_preserves_rows_and_skips_large_first_batch(
    open_table, rows, monkeypatch, first_rows, is_rewritten
):
    monkeypatch.setattr(batched, "MAX_LIVE_FOLDERS", 2)
    initial_rows = [(f"k{i}", i) for i in range(first_rows)]
    open_table().replace(0, rows(*initial_rows))
    for batch_id in (1, 2, 3):
        deleted_df = rows((f"k{batch_id}", 0))
        open_table().replace(batch_id, rows(("k0", -batch_id)), cleared=deleted_df)

    table = open_table()
    assert collect_multiset(table.read()) == Counter([("k0", -3), *initial_rows[4:]])
    assert collect_multiset(table.read(before=3)) == Counter(
        [("k0", -2), *initial_rows[3:]]
    )
    scanned_folders = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded = {Path(folder).name for folder in table.superseded_folders()}
    assert len(scanned_folders) <= 2
    assert scanned_folders.isdisjoint(superseded)
    assert ("batches-0-0" in superseded) == is_rewritten


def test_merge_keeps_latest_version_and_returns_only_changes(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], ["value"])
    table.merge(0, rows(("a", 5), ("a", 4), ("b", 5), ("c", 5)))
    batch_df = rows(("a", 4), ("b", 5), ("c", 6), ("c", 6), ("d", None))
    for _ in range(2):
        assert collect_multiset(table.merge(1, batch_df)) == Counter(
            [("c", 6), ("d", None)]
        )
    assert collect_multiset(table.read()) == Counter(
        [("a", 5), ("b", 5), ("c", 6), ("d", None)]
    )


def test_initial_merge_deduplicates_skewed_keys_before_clustering(
    spark, tmp_path, monkeypatch
):
    key_expr = (
        "CASE WHEN id < 100 THEN string(id DIV 2) WHEN id % 2 = 0 THEN 'hot' END AS key"
    )
    skewed_df = spark.range(30_000).selectExpr(key_expr, "int(id) AS value")
    row_counts = []
    original_latest_per_key = batched.latest_per_key

    def latest_per_key_spy(df, *args):
        row_counts.append(df.count())
        return original_latest_per_key(df, *args)

    monkeypatch.setattr(batched, "latest_per_key", latest_per_key_spy)
    merged_df = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], ["value"]).merge(
        0, skewed_df
    )
    rare_key_rows = [(str(i), 2 * i + 1) for i in range(50)]
    assert collect_multiset(merged_df) == Counter(
        [*rare_key_rows, ("hot", 29_998), (None, 29_999)]
    )
    assert row_counts == [29_900, 102]


def test_exchange_returns_changed_and_replaced_rows_in_one_scan(
    spark, rows, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], ["value"])
    table.merge(0, rows(("a", 1), ("b", 5), (None, 1)))
    table.merge(1, rows(("a", 2)))
    scans, original_scan = [], table._scan
    monkeypatch.setattr(
        table, "_scan", lambda folders: scans.append(folders) or original_scan(folders)
    )
    for expected_scan_count in (1, 2):
        changed_df, replaced_df = table.exchange(
            2, rows(("a", 3), ("b", 5), ("c", 1), (None, 2))
        )
        assert collect_multiset(changed_df) == Counter([("a", 3), ("c", 1), (None, 2)])
        assert collect_multiset(replaced_df) == Counter([("a", 2), (None, 1)])
        assert len(scans) == expected_scan_count


def test_point_lookup_scans_small_fraction_of_table(spark, open_table, rows):
    large_df = spark.range(300_000).selectExpr("string(id) AS key", "1 AS value")
    small_file_settings = {
        "spark.sql.shuffle.partitions": "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, small_file_settings):
        open_table().replace(0, large_df)
    expected = [(str(i * 999), 1) for i in range(10)]
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = open_table().lookup(rows(*expected).select("key"))
        assert collect_multiset(result_df) == Counter(expected)
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 10 <= scan.metrics().apply("numOutputRows").value() < 300_000 / 8


def test_read_after_many_changes_joins_few_unchanged_rows(
    open_table, rows, joined_counts
):
    initial_rows = [(key, 0) for key in [None, *map(str, range(10_000))]]
    updated_rows = [(key, 1) for key, _ in initial_rows[:900]]
    open_table().replace(0, rows(*initial_rows))
    open_table().replace(1, rows(*updated_rows), cleared=rows(*initial_rows[900:1000]))
    assert collect_multiset(open_table().read()) == Counter(
        [*updated_rows, *initial_rows[1000:]]
    )
    assert 2000 <= sum(joined_counts) < 2500


def test_large_merge_prefilters_stored_rows_before_join(
    spark, rows, tmp_path, joined_counts
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], ["value"])
    keys = [None, *map(str, range(10_000))]
    table.merge(0, rows(*((key, 1) for key in keys)))
    newer = [(key, 2) for key in keys[600:1200]]
    older = [(key, 0) for key in keys[:600]]
    assert collect_multiset(table.merge(1, rows(*newer, *older))) == Counter(newer)
    assert 1200 <= sum(joined_counts) < 1800


def test_lookup_finds_unbucketed_rows(spark, open_table, rows, tmp_path):
    BatchedTable(spark, str(tmp_path), SCHEMA).append(0, rows(("a", 1), ("b", 2)))
    assert collect_multiset(open_table().lookup(rows(("a", 0)).select("key"))) == {
        ("a", 1): 1
    }


def test_writer_deletes_only_its_own_superseded_folders(spark, rows, tmp_path):
    BatchedTable(spark, str(tmp_path), SCHEMA).publish(0, rows(("a", 0)))
    table = BatchedTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(1, 5):
        table.publish(batch_id, rows(("a", batch_id)))
    assert sorted(path.name[-1] for path in tmp_path.iterdir()) == ["0", "3", "4"]
    assert table.superseded_folders() == [f"{tmp_path}/batches-0-0"]


def test_totals_reflect_additions_and_retractions(spark, rows, tmp_path):
    totals = TotalsTable(spark, str(tmp_path), {"key": "string"}, ["value"])
    totals.adjust(0, added=rows(("a", 2), ("a", 1), (None, 1)), withdrawn=rows())
    for _ in range(2):
        totals.adjust(1, added=rows((None, 4)), withdrawn=rows(("a", 3)))
    assert collect_multiset(totals.read()) == {(None, 5): 1}
