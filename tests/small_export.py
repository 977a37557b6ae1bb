"""A synthetic export with one record per edge case, and hand-calculated expected results."""

import json

from tests.builders import pair, person, record

# Brazil's holidays in 2026, two of them on Sundays.
HOLIDAYS_2026 = [
    f"2026-{day}"
    for day in (
        "01-01 02-16 02-17 04-03 04-05 04-21 05-01 06-04 07-09 09-07 10-12 11-02 11-15 11-20 12-25"
    ).split()
]
HOLIDAY_PAYLOAD = [{"date": day, "localName": "Celebração"} for day in HOLIDAYS_2026]

ONE = person("a1", "One")
TWO = person("a2", "Two")


def _issue(issue_id, issue_type, status, priority, assignee, *spans):
    def to_iso_timestamp(partial_timestamp):
        return partial_timestamp and f"2026-{partial_timestamp}:00Z"

    pairs = [
        pair(to_iso_timestamp(start), to_iso_timestamp(end)) for start, end in spans
    ] or None
    fields = {"issue_type": issue_type, "status": status, "priority": priority}
    return record(issue_id, assignee=assignee, timestamps=pairs, **fields)


RECORDS = [
    _issue("T-1", "Bug", "Done", "High", [ONE], ("01-05T08:00", "01-07T12:00"))
    | {"meta": {"team": {"name": "core"}}},
    _issue("T-2", "Bug", "Done", "High", [ONE], ("01-05T08:00", "01-08T09:00")),
    _issue(
        "T-3",
        "Task",
        "Resolved",
        "Medium",
        [ONE, TWO],
        ("01-05T09:00", "01-05T11:30"),
        ("01-09T16:00", "01-12T10:00"),
    ),
    _issue("T-4", "Story", "Done", "Low", [], ("01-05T09:00", "01-05T10:00")),
    _issue("T-5", None, "Done", "Critical", ONE, ("01-05T09:00", "01-05T12:00")),
    _issue("T-6", "Task", "Open", "Low", [TWO], ("01-05T17:00", "01-06T09:00")),
    _issue("T-7", "Task", None, "Low", [TWO], ("02-13T17:00", "02-18T09:00")),
    _issue("T-8", "Bug", "Done", None, [TWO], ("not-a-date", "01-05T12:00")),
    _issue("T-9", "Bug", "Open", "High", None, ("01-05T09:00", None)),
    _issue("T-10", "Bug", "Done", "High", [], ("01-05T09:00", "02-30T10:00")),
    _issue("T-11", "Bug", "Done", "High", []),
    _issue(
        None, "Story", "Done", "High", ["junk", TWO], ("01-06T09:00", "01-05T09:00")
    ),
]

BODIES = {
    "envelope": json.dumps({"total": len(RECORDS), "issues": RECORDS}, indent=2),
    "array": json.dumps(RECORDS),
    "lines": "\r\n\r\n".join(map(json.dumps, RECORDS)),
}

SILVER_COLUMNS = (
    "id",
    "assignee_id",
    "resolution_hours",
    "resolution_days",
    "sla_expected_hours",
    "sla_met",
)
SILVER = [
    ("T-1", "a1", 24, 3, 24, True),
    ("T-2", "a1", 31, 3.88, 24, False),
    ("T-3", "a1", 2.5, 0.31, 72, True),
    ("T-3", "a1", 4, 0.5, 72, True),
    ("T-3", "a2", 2.5, 0.31, 72, True),
    ("T-3", "a2", 4, 0.5, 72, True),
    ("T-4", None, 1, 0.12, 120, True),
    ("T-5", None, 3, 0.38, None, False),
    ("T-6", "a2", 2, 0.25, 120, True),
    ("T-7", "a2", 2, 0.25, 120, True),
    ("T-8", "a2", 0, 0, None, False),
    (None, None, 0, 0, 24, True),
    (None, "a2", 0, 0, 24, True),
]
GOLD = [row for row in SILVER if row[0] not in ("T-6", "T-7")]
SILVER_SUMMARY = [
    ("Critical", 1, 0, 0),
    ("High", 2, 3, 75),
    ("Low", 3, 3, 100),
    ("Medium", 4, 4, 100),
]
PRIORITY_COMPLIANCE = [
    ("Critical", 1, 0, 1, 0),
    ("High", 2, 3, 1, 75),
    ("Low", 1, 1, 0, 100),
    ("Medium", 4, 4, 0, 100),
]
ASSIGNEE_PERFORMANCE = [
    ("a1", 4, 61.5, 15.38, 14, 3, 75),
    ("a2", 3, 6.5, 1.62, 1.25, 3, 75),
    (None, 2, 4, 1.33, 1, 2, 66.67),
]
