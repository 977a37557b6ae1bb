import json
import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dueline import BusinessClock
from dueline.sources.batched import BatchedTable
from dueline.streaming.alerts import BreachAlerts
from dueline.streaming.boards import ComplianceBoard, DailyResolutions, OpenQueues
from dueline.streaming.feed_health import FeedHealth
from dueline.streaming.layers import ExportSilver, LiveGold
from dueline.tracker import Tracker
from tests.builders import (
    make_arrow_table,
    pair,
    person,
    record,
    collect_tuples,
    update,
)
from tests.odd_tables import make_edge_case_tables
from tests.support import run_concurrently

JOBS = {
    "stream_export_silver": ExportSilver,
    "stream_gold_upsert": LiveGold,
    "stream_compliance": ComplianceBoard,
    "stream_daily_resolutions": DailyResolutions,
    "stream_open_queues": OpenQueues,
    "stream_breach_alerts": BreachAlerts,
    "stream_feed_health": lambda spark, root, clock: FeedHealth(spark, root),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def deliver_and_process(job, inbox, *rows):
    """Write rows to a new file in the inbox, process all pending input and return the job's output."""
    path = inbox / f"{len(list(inbox.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(job.input_schema, list(rows)), path)
    job.start(job.watch(str(inbox), files_per_batch=1)).awaitTermination()
    return job.read()


@pytest.fixture(scope="module")
def after_a_stop(request, spark, odd_dir, tmp_path_factory):
    """Fail each job's second micro-batch after one write, restart the job and return its result."""
    tracker = Tracker(spark, odd_dir)
    jobs_dir = tmp_path_factory.mktemp("jobs")
    jobs_to_fail = set()

    def write_then_fail(table, *args, original_write=BatchedTable._write):
        original_write(table, *args)
        if Path(table.path).parent.name in jobs_to_fail:
            raise OSError("stopped on purpose")

    def run_with_restart(name):
        rows = make_edge_case_tables()[
            "export_files" if name == "stream_export_silver" else "issue_updates"
        ]
        inbox = jobs_dir / f"{name}-inbox"
        inbox.mkdir()

        def create_job():
            job = JOBS[name](spark, str(jobs_dir / name), tracker.clock)
            if isinstance(job, LiveGold | OpenQueues):
                job.seed(tracker.issues)
            return job

        deliver_and_process(create_job(), inbox, *rows[::2])
        jobs_to_fail.add(name)
        with pytest.raises(StreamingQueryException, match="on purpose"):
            deliver_and_process(create_job(), inbox, *rows[1::4])
        jobs_to_fail.remove(name)
        return deliver_and_process(
            create_job(), inbox, *rows[3::4], *rows[:10:2]
        ).toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchedTable, "_write", write_then_fail)
        return run_concurrently(request, run_with_restart)


def test_alert_fires_when_deadline_passes_and_is_retracted_by_late_update(
    spark, tmp_path, inbox
):
    job = BreachAlerts(spark, str(tmp_path / "job"), BusinessClock())
    opened = update(
        1, "T-1", "2026-07-06 09:00", timestamps=[pair("2026-07-06T09:00:00Z")]
    )
    deadline = datetime(2026, 7, 8, 13)
    assert (
        collect_tuples(
            deliver_and_process(job, inbox, opened, update(2, "other", str(deadline)))
        )
        == []
    )

    heartbeat = update(3, None, "2026-07-09")
    assert collect_tuples(
        deliver_and_process(job, inbox, heartbeat), "id", "alert_at"
    ) == [("T-1", deadline)]

    resolved_in_time = update(4, "T-1", "2026-07-07", received="2026-07-20")
    assert collect_tuples(deliver_and_process(job, inbox, resolved_in_time)) == []


def test_only_non_empty_queues_are_published_after_each_batch(spark, tmp_path, inbox):
    job = OpenQueues(spark, str(tmp_path / "job"), BusinessClock())
    unresolved_pairs = [pair("2026-07-06T09:00:00Z")]
    for update_id, analyst in enumerate(["ana", "bo"]):
        assignment = update(
            update_id,
            "T-1",
            "2026-07-06",
            assignee=[person(analyst)],
            timestamps=unresolved_pairs,
        )
        assert collect_tuples(
            deliver_and_process(job, inbox, assignment), "assignee_id", "open_count"
        ) == [(analyst, 1)]


def test_newer_raw_files_supersede_older_and_malformed_files_are_quarantined(
    spark, tmp_path, inbox
):
    job = ExportSilver(spark, str(tmp_path / "job"), BusinessClock())

    def write_and_ingest(day, **contents_by_file):
        (inbox / str(day)).mkdir()
        for name, content in contents_by_file.items():
            (inbox / str(day) / name).write_text(content)
            os.utime(inbox / str(day) / name, (0, datetime(2026, 7, day).timestamp()))
        job.follow_folder(str(inbox))
        return sorted(collect_tuples(job.read(), "file_name", "id"))

    initial_rows = write_and_ingest(
        20, a=json.dumps([record("A-1")]), b=json.dumps({"issues": [record("B-1")]})
    )
    assert initial_rows == [("a", "A-1"), ("b", "B-1")]
    assert write_and_ingest(
        21, a=json.dumps([record("A-2")]), b="{cut short on purpose"
    ) == [("a", "A-2")]
    rows_after_late_files = write_and_ingest(
        1, a=json.dumps([record("A-0")]), c=json.dumps([record("C-1")])
    )
    assert rows_after_late_files == [("a", "A-2"), ("c", "C-1")]
    assert collect_tuples(job.rejected.read(), "file_name", "bad_line_count") == [
        ("b", 1)
    ]


def test_detects_overwritten_emptied_and_hidden_files(spark, tmp_path, inbox, caplog):
    def overwrite_and_ingest(**ids_by_file):
        for name, issue_id in ids_by_file.items():
            (inbox / name).write_text(
                json.dumps([record(issue_id)]) if issue_id else ""
            )
            os.utime(inbox / name, (0, 1_000_000))
        job = ExportSilver(spark, str(tmp_path / "job"), BusinessClock())
        job.follow_folder(str(inbox))
        return sorted(collect_tuples(job.read(), "file_name", "id"))

    caplog.set_level("INFO", "dueline")
    assert overwrite_and_ingest(**{".draft": "D-1"}) == []
    assert ".draft" in caplog.text
    assert overwrite_and_ingest(a="A-1", b="B-1", _c="C-1") == [
        ("_c", "C-1"),
        ("a", "A-1"),
        ("b", "B-1"),
    ]
    assert overwrite_and_ingest(a="A-22", b=None) == [("_c", "C-1"), ("a", "A-22")]


def test_running_job_keeps_polling_for_raw_files(spark, tmp_path, inbox, monkeypatch):
    job = ExportSilver(spark, str(tmp_path / "job"), BusinessClock())
    seen_bodies = []

    def overwrite_then_fail(batch_id, batch_df):
        seen_bodies.extend(row.body for row in batch_df.collect())
        if len(seen_bodies) > 1:
            raise OSError("stopped on purpose")
        (inbox / ".draft").write_text("second")
        (inbox / ".draft").replace(inbox / "a")

    monkeypatch.setattr(job, "apply", overwrite_then_fail)
    (inbox / "a").write_text("first")
    with pytest.raises(StreamingQueryException, match="on purpose"):
        job.follow_folder(str(inbox), every="1 second")
    assert seen_bodies == ["first", "second"]
