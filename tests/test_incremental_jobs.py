from collections import Counter
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from dueline import BusinessClock
from dueline.catalog import get_reference_sql
from dueline.incremental import editions, rescore
from dueline.incremental.arrivals import load_new_files
from dueline.incremental.current import CurrentIssues, ScoredIssues
from dueline.incremental.history import IssueHistory
from dueline.incremental.star import StarSchema
from dueline.operators.scoring import silver_rows
from dueline.sources.schemas import ISSUE_UPDATES, ISSUES
from dueline.tracker import Tracker
from tests.builders import (
    make_arrow_table,
    collect_multiset,
    make_df,
    number_records,
    person,
    record,
    collect_tuples,
    update,
)
from tests.comparison import assert_same_rows, run_sql

CLOCK = BusinessClock()


def feed(spark, *updates):
    return make_df(spark, ISSUE_UPDATES, list(updates))


def write_feed_file(directory, file_name, *updates):
    """Write updates to a single Parquet file and return the feed directory path."""
    directory = directory / "feed 10%3A00"
    directory.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(ISSUE_UPDATES, list(updates)), directory / file_name
    )
    return str(directory)


def make_snapshot(spark, *records):
    return make_df(spark, ISSUES, number_records(*records))


def test_late_updates_do_not_override_newer_updates_or_deletes(spark, tmp_path):
    issues = make_snapshot(
        spark, record("kept"), record("kept", status="Latest"), record(None)
    )
    early_updates = [
        update(1, "edited", "2026-07-05", status="Newer"),
        update(2, "deleted", "2026-07-05", is_deleted=True),
        update(3, "restored", "2026-07-05", is_deleted=True),
    ]
    late_updates = [
        update(4, "edited", "2026-07-01", received="2026-07-20", status="Older"),
        update(5, "deleted", "2026-07-01", received="2026-07-20"),
        update(6, "restored", "2026-07-05", received="2026-07-20", status="Back"),
        update(7, None, "2026-07-20"),
    ]
    for file_name, updates in {
        "early": early_updates,
        "late": late_updates,
        "empty": [],
    }.items():
        job = CurrentIssues(spark, str(tmp_path))
        job.seed(issues)
        load_new_files(spark, job, write_feed_file(tmp_path, file_name, *updates))

    expected = [("kept", "Latest"), ("edited", "Newer"), ("restored", "Back")]
    assert collect_multiset(job.read(), "id", "status") == Counter(expected)
    assert collect_multiset(job.without_id.read(), "record_no", "update_id") == Counter(
        [(3, None), (None, 7)]
    )


@pytest.mark.parametrize("name", ["issues_merge", "silver_upsert", "issue_history"])
def test_incremental_load_ingests_updates_regardless_of_arrival_time(
    spark, tables, tmp_path, name
):
    def load(file_name, *updates):
        job = {
            "issues_merge": CurrentIssues,
            "silver_upsert": partial(
                ScoredIssues, score=partial(silver_rows, clock=CLOCK)
            ),
            "issue_history": IssueHistory,
        }[name](spark, str(tmp_path))
        load_new_files(
            spark, job, write_feed_file(tmp_path, file_name, *updates), batch_count=1
        )
        return job.read()

    day_by_id = {"first": 5, "tied": 5, "earlier": 4, "later": 6, "rewritten": 3}
    updates = [
        update(n, issue_id, f"2026-07-0{day}")
        for n, (issue_id, day) in enumerate(day_by_id.items())
    ]
    load("a", updates[0])
    load("b", *updates[1:4])
    loaded_df = load("a", updates[0], updates[4])
    expected = run_sql(get_reference_sql(name), tables(issue_updates=updates))
    stored_columns = [
        column for column in expected.column_names if column in loaded_df.columns
    ]
    assert_same_rows(loaded_df.select(stored_columns), expected.select(stored_columns))


def test_seeding_shuffles_and_sorts_the_snapshot_once(
    spark, tmp_path, monkeypatch, capsys
):
    issues = make_snapshot(spark, record("T-1"), record("T-1"))
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    job = ScoredIssues(spark, str(tmp_path), partial(silver_rows, clock=CLOCK))
    job.seed(issues)
    plans = capsys.readouterr().out
    assert (plans.count("Exchange "), plans.count("Sort [")) == (1, 1)
    assert collect_multiset(job.read(), "id") == {("T-1",): 1}


def test_upsert_is_atomic_per_issue_and_resumes_from_failed_batch(spark, tmp_path):
    feed_path = write_feed_file(
        tmp_path,
        "all",
        update(1, "T-1", "2026-07-01", assignee=[person("bo"), person("cy")]),
        update(2, "T-1", "2026-07-09", assignee=[person("di")]),
        update(3, "T-3", "2026-07-09"),
    )
    scored_ids = []

    def flaky_score(records):
        scored_ids.append(sorted(row.id for row in records.collect()))
        if len(scored_ids) == 3:
            raise OSError("stopped on purpose")
        return silver_rows(records, CLOCK)

    def run_job():
        job = ScoredIssues(spark, str(tmp_path), flaky_score)
        job.seed(make_snapshot(spark, record("T-1"), record("T-2")))
        load_new_files(spark, job, feed_path, batch_count=2)

    def read_stored_rows():
        return sorted(
            collect_tuples(
                ScoredIssues(spark, str(tmp_path), flaky_score).read(),
                "id",
                "assignee_id",
            )
        )

    with pytest.raises(OSError, match="on purpose"):
        run_job()
    assert read_stored_rows() == [("T-1", "bo"), ("T-1", "cy"), ("T-2", "ana")]
    run_job()
    assert read_stored_rows() == [("T-1", "di"), ("T-2", "ana"), ("T-3", "ana")]
    assert scored_ids == [["T-1", "T-2"], ["T-1"], ["T-1", "T-3"], ["T-1", "T-3"]]


def test_late_update_splits_existing_history_version(spark, tmp_path):
    job = IssueHistory(spark, str(tmp_path))
    job.apply(
        1, feed(spark, update(1, "T-1", "2026-07-01"), update(2, "T-1", "2026-07-03"))
    )
    assert collect_tuples(job.read(), "version_no", "valid_to") == [(1, None)]

    for _ in range(2):
        job.apply(2, feed(spark, update(3, "T-1", "2026-07-02", status="Waiting")))
    assert sorted(collect_tuples(job.read(), "version_no", "status", "valid_to")) == [
        (1, "Done", datetime(2026, 7, 2)),
        (2, "Waiting", datetime(2026, 7, 3)),
        (3, "Done", None),
    ]


def test_rerunning_a_day_overwrites_only_that_snapshot(spark, tmp_path):
    path = str(tmp_path)
    compute_snapshots = partial(
        editions.compute, make_snapshot(spark, record("T-1")), clock=CLOCK
    )
    updates = [
        update(1, "T-2", "2026-07-01"),
        update(2, "T-2", "2026-07-04", is_deleted=True),
    ]
    editions.store(compute_snapshots(feed(spark, *updates)), path)
    first_snapshot = (date(2026, 7, 1), "Bug", 2, 2.0)
    second_snapshot = (date(2026, 7, 4), "Bug", 1, 2.0)
    assert sorted(collect_tuples(editions.read(spark, path))) == [
        first_snapshot,
        second_snapshot,
    ]

    corrected_df = compute_snapshots(
        feed(spark, *updates, update(3, "T-1", "2026-07-01", status="Open"))
    )
    editions.overwrite_daily_snapshot(corrected_df, path, date(2026, 7, 4))
    assert collect_tuples(editions.read(spark, path)) == [first_snapshot]


def test_corrected_silver_matches_full_rebuild_after_holiday_changes(
    spark, odd_dir, tmp_path
):
    tracker = Tracker(spark, odd_dir)
    updated_clock = BusinessClock(
        tracker.clock.holidays ^ {date(2026, 1, 5), date(2026, 1, 13)}
    )
    for clock, expect_changes in (
        (updated_clock, True),
        (updated_clock, False),
        (tracker.clock, True),
    ):
        silver = rescore.CorrectableSilver(spark, str(tmp_path))
        silver.seed(tracker.issues, tracker.clock)
        assert silver.correct(clock).isEmpty() != expect_changes
        assert collect_multiset(silver.read()) == collect_multiset(
            silver_rows(tracker.issues, clock), *silver.rows.schema
        )


def test_surrogate_keys_are_stable_across_fact_deletes_and_reloads(spark, tmp_path):
    def load(*analysts):
        star = StarSchema(spark, str(tmp_path))
        star.load(
            make_snapshot(spark, record("T-1", assignee=list(map(person, analysts)))),
            CLOCK,
        )
        return sorted(
            collect_tuples(star.read(), "assignee_id", "analyst_key", "analyst_is_new")
        )

    assert load("cy", "di") == [("cy", 1, False), ("di", 2, False)]
    assert load("di", "bo") == load("di", "bo") == [("bo", 3, True), ("di", 2, False)]
    assert load("di", "bo", "cy") == [
        ("bo", 3, True),
        ("cy", 1, False),
        ("di", 2, False),
    ]
