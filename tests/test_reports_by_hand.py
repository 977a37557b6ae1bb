"""Test reports on small synthetic inputs against hand-computed results. 2026-01-05 is a Monday."""

import json
from datetime import date, datetime

import pytest

from dueline.analytics import queries as analytics
from dueline.quality import queries as quality
from tests.builders import (
    make_delivery,
    holiday,
    number_records,
    pair,
    person,
    record,
    collect_tuples,
    update,
    utc,
)


def span(start: str, end: str | None = None) -> dict:
    """Build a timestamp pair in January 2026 from "DD HH:MM" strings."""
    return pair(*(time and f"2026-01-{time}:00" for time in (start, end)))


def collect_sorted(df, *columns: str) -> list[tuple]:
    return sorted(collect_tuples(df, *columns), key=str)


def test_paused_clock(spark, tables):
    resolved_pairs = [span("05 08:00", "07 18:00"), span("06 12:00", "06 15:00")]
    updates = [
        update(1, "T-1", "2026-01-05 16:00", status="Waiting"),
        update(2, "T-1", "2026-01-06 13:00", status="waiting"),
        update(
            3, "T-1", "2026-01-07 17:00", status="Waiting", timestamps=resolved_pairs
        ),
    ]
    result_df = analytics.sla_paused_clock(spark, tables(issue_updates=updates * 2))
    # Paused for 2 + 5 hours, plus an open-ended pause covering the last hour.
    assert collect_sorted(result_df) == [
        ("T-1", 1, "High", 30.0, 22.0, False, True),
        ("T-1", 2, "High", 3.0, 2.0, True, True),
    ]


def test_breach_streaks(spark, tables):
    def make_resolved_issue(day: int, is_breached: bool) -> dict:
        start = "05 08:00" if is_breached else f"{day} 08:00"
        return record(f"T-{day}", timestamps=[span(start, f"{day} 09:00")])

    records = [make_resolved_issue(day, day != 14) for day in (12, 13, 14, 15, 16, 19)]
    issue_without_sla = record(
        "T-0", priority="Critical", timestamps=[span("16 08:00", "16 08:30")]
    )
    data_dir = tables(issues=number_records(*records, records[0], issue_without_sla))
    assert collect_tuples(analytics.breach_streaks(spark, data_dir)) == [
        ("ana", 1, 3, datetime(2026, 1, 15, 9), datetime(2026, 1, 19, 9))
    ]


def test_reopen_rates(spark, tables):
    initial = span("05 08:00", "05 10:00")
    reopened = span("05 10:00", "05 13:30")
    issues = number_records(
        record("stale", timestamps=[initial, reopened]),
        record("stale"),
        record("twice", timestamps=[reopened, span("06 08:00"), initial, reopened]),
        record("overlapping", timestamps=[initial, span("05 09:00", "05 12:00")]),
        record("pending", timestamps=[span("05 08:00"), reopened]),
        record("undated", timestamps=[]),
    )
    result_df = analytics.reopen_rates(spark, tables(issues=issues))
    assert collect_tuples(result_df) == [("HELP", "Bug", 4, 1, 2, 25.0, 3.5)]


def test_daily_backlog(spark, tables):
    issues = number_records(
        record("due on Wednesday", timestamps=[span("05 08:00", "08 09:00")]),
        record("same day", timestamps=[span("06 08:00", "06 09:00")]),
        record("old", priority=None, timestamps=[pair("2020-01-01")]),
        record("reversed", timestamps=[span("07 08:00", "05 09:00")]),
    )
    result_df = analytics.daily_backlog(spark, tables(issues=issues))
    filtered_df = result_df.filter(
        "backlog_date BETWEEN '2026-01-04' AND '2026-01-08'"
    ).orderBy("backlog_date")
    assert collect_tuples(
        filtered_df, "opened_count", "resolved_count", "open_count", "overdue_count"
    ) == [
        (0, 0, 1, 0),
        (1, 0, 2, 0),
        (1, 1, 2, 0),
        (0, 0, 2, 1),
        (0, 1, 1, 0),
    ]


def test_resolution_survival(spark, tables):
    pairs = [span("05 08:00", end) for end in ("05 08:30", "05 10:00", "05 11:00")]
    pairs.append(pair("2026-06-30 16:00:00", "2026-07-02 09:00:00"))
    data_dir = tables(issues=number_records(record("T", timestamps=pairs)))
    assert collect_sorted(analytics.resolution_survival(spark, data_dir)) == [
        ("High", 1, 4, 1, 0, pytest.approx(3 / 4)),
        ("High", 2, 3, 1, 1, pytest.approx(3 / 4 * 2 / 3)),
        ("High", 3, 1, 1, 0, 0.0),
    ]


def test_effective_dated_targets(spark, tables):
    target_specs = [(1, 6, 9), (2, 6, 1), (3, 8, 2)]
    targets = [
        (target_id, "HELP", "High", date(2026, 1, day), hours)
        for target_id, day, hours in target_specs
    ]
    pairs = [span(f"0{day} 08:00", f"0{day} 10:00") for day in (5, 6, 8)] + [
        span(None, "07 09:00")
    ]
    data_dir = tables(
        issues=number_records(record("T", timestamps=pairs)), sla_targets=targets
    )
    result_df = analytics.sla_dated_targets(spark, data_dir)
    assert collect_sorted(
        result_df, "pair_pos", "target_id", "target_hours", "sla_met"
    ) == [
        (1, None, 24, True),
        (2, 2, 1, False),
        (3, 3, 2, True),
        (4, 2, 1, True),
    ]


def test_local_business_hours(spark, tables):
    pairs = [span("05 00:00", "08 03:00")]
    data_dir = tables(
        issues=number_records(
            *(record("T", project=project, timestamps=pairs) for project in "ABCD")
        ),
        work_calendars=[
            ("A", "XA", "north", "Asia/Tokyo", 10, 14),
            ("B", "XA", None, "Asia/Tokyo", 10, 14),
            ("C", "XA", None, None, 14, 10),
        ],
        holidays=[
            holiday("2026-01-06", "XA"),
            holiday("2026-01-07", "XA", counties=["south"]),
        ],
    )
    # In Tokyo time, the interval runs from Monday 09:00 to Thursday 12:00.
    result_df = analytics.business_hours_local(spark, data_dir)
    assert dict(collect_tuples(result_df, "project", "resolution_hours")) == {
        "A": 10,
        "B": 6,
        "C": 0,
        "D": 30,
    }


def test_export_diff(spark, tables):
    reformatted_pairs = [pair("2026-01-05T06:00:00-03:00", "2026-01-05 11:00:00")]
    before = [record("same"), record("gone"), record("doubled")]
    after = [
        record("doubled"),
        record("new"),
        record("same", timestamps=reformatted_pairs),
        before[2],
    ]
    files = [
        make_delivery(7, "a", json.dumps(before), "2026-02-01"),
        make_delivery(8, "a", "{cut short on purpose", "2026-02-02"),
        make_delivery(1, "a", "\n".join(map(json.dumps, after)), "2026-02-03"),
    ]
    assert collect_sorted(quality.export_diff(spark, tables(export_files=files))) == [
        (1, "doubled", "a", 7, "changed"),
        (1, "gone", "a", 7, "removed"),
        (1, "new", "a", 7, "added"),
    ]


def test_attainable_targets(spark, tables):
    pairs = [span("05 08:00", "05 09:00")] * 8 + [span("05 08:00", "05 12:10")]
    pairs += [span("05 08:00", "08 18:00"), span(None, "05 09:00")]
    data_dir = tables(issues=number_records(record("T", timestamps=pairs)))
    result_df = analytics.attainable_targets(spark, data_dir)
    assert collect_tuples(result_df) == [("HELP", "High", 24, 10, 90.0, 5)]


def test_status_transitions(spark, tables):
    status_history = [
        ("Open", "ana"),
        ("Done", "bo"),
        ("Done", "cy"),
        ("Open", "cy"),
        ("Done", "cy"),
    ]
    updates = [
        update(day, "T-1", f"2026-07-0{day}", status=status, assignee=[person(analyst)])
        for day, (status, analyst) in enumerate(status_history, 1)
    ]
    updates += [update(8, "T-2", "2026-07-01", status="Open")]
    updates += [update(9, "T-2", "2026-07-02", status="Waiting")]
    assert collect_sorted(
        analytics.status_transitions(spark, tables(issue_updates=updates))
    ) == [
        ("Done", "Open", 1, 1, 0, 100.0),
        ("Open", "Done", 2, 1, 1, pytest.approx(200 / 3)),
        ("Open", "Waiting", 1, 1, 0, pytest.approx(100 / 3)),
    ]


def test_priority_downgrades(spark, tables):
    end_times = {
        "saved": "07 18:00",
        "in time anyway": "05 18:00",
        "late anyway": "15 18:00",
    }
    updates = []
    for update_id, (issue_id, end) in enumerate(end_times.items()):
        downgrade_fields = {"priority": "Medium", "timestamps": [span("05 08:00", end)]}
        updates.append(update(update_id, issue_id, "2026-07-01"))
        updates.append(
            update(update_id + 9, issue_id, "2026-07-02", **downgrade_fields)
        )
    result_df = analytics.priority_downgrades(spark, tables(issue_updates=updates))
    assert collect_tuples(result_df) == [("saved", 1, "HELP", "Medium", 30.0, 72, 24)]


def test_first_response_times(spark, tables):
    open_fields = {"status": "Open", "timestamps": [span("05 09:00")]}
    in_progress_fields = {**open_fields, "status": "In Progress"}
    data_dir = tables(
        issues=number_records(
            record("silent", **open_fields),
            record("answered before", **in_progress_fields),
        ),
        issue_updates=[
            update(
                1, "answered", "2026-01-05 10:00", is_deleted=True, **in_progress_fields
            ),
            update(2, "answered", "2026-01-05 11:30", **in_progress_fields),
            update(3, "answered", "2026-01-05 12:00", **open_fields),
            update(4, "too late", "2026-01-08", **in_progress_fields),
        ],
    )
    result_df = analytics.first_response_times(spark, data_dir, as_of=utc("2026-01-07"))
    assert collect_sorted(result_df, "id", "responded_at", "wait_hours") == [
        ("answered", datetime(2026, 1, 5, 11, 30), 2.5),
        ("silent", None, 19.0),
        ("too late", None, 19.0),
    ]


def test_handover_attribution(spark, tables):
    resolved_pairs = [span("05 08:00", "07 18:00")]
    data_dir = tables(
        issues=number_records(record("T", timestamps=[span("05 08:00")])),
        issue_updates=[
            update(1, "T", "2026-01-05 12:00", assignee=[]),
            # Reassigned exactly at the SLA deadline.
            update(2, "T", "2026-01-07 12:00", assignee=[person("bo")]),
            update(
                3,
                "T",
                "2026-01-08 09:00",
                assignee=[person("cy")],
                timestamps=resolved_pairs,
            ),
        ],
    )
    assert collect_sorted(analytics.handover_attribution(spark, data_dir)) == [
        ("ana", 4.0, 0.0, 0),
        ("bo", 6.0, 0.0, 1),
        ("cy", 0.0, 30.0, 0),
        (None, 20.0, 0.0, 0),
    ]
