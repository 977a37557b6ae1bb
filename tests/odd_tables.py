"""Edge-case tracker tables with nulls, ties, duplicates, skewed keys and malformed text.

All data is synthetic, and some of it is intentionally corrupted. Values are drawn from small
pools so that collisions are frequent.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.builders import make_delivery, make_holiday_fetch, holiday, pair, utc

PROJECTS = ["HELP", "HELP", "HELP", "OPS", "ÉDU", "NIGHT", "", None]
TYPES = ["Bug", "Bug", "Task", 'Question, "other"', "", None]
STATUSES = ["Done", "Done", "Done", "Waiting", "Waiting", "Open", "open", "", None]
PRIORITIES = ["High", "High", "High", "Medium", "Low", "Medium ", "", None]
ANALYSTS = ["a0", "a0", "a0", "a1", "a2", "Unassigned", "", "～", "\U0001f600", None]
NAMES = ["Ana", "ana", " Ana ", 'Lee, "Bo"', "Unassigned", "", None]
INVALID_TIMESTAMPS = [
    None,
    "",
    "pending",
    "10:00:00",
    "2026-02-30",
    "2026-1-5",
    "2026-01-05T24:00:00",
    "2026-01-05T10:00",
    " 2026-01-05",
    "0001-01-01T00:00:00Z",
    "9999-12-31T23:59:59Z",
]
TIMES_OF_DAY = [
    "00:00:00",
    "07:59:59",
    "08:00:00",
    "12:00:18",
    "13:30:00",
    "18:00:00",
    "23:59:59",
]
TIMESTAMP_SUFFIXES = ["Z", "Z", "", "-03:00", "+0530", ".5Z", ".000001"]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    records = [_random_record(rng) for _ in range(260)]
    records += [_make_chain_record(index) for index in rng.sample(range(24), 24)]
    records += rng.choices(records, k=30)
    record_nos = rng.sample(range(-50, 5000), len(records))
    return {
        "issues": [
            {"record_no": no, **row}
            for no, row in zip(record_nos, records, strict=True)
        ],
        "issue_updates": _random_updates(rng),
        "export_files": [_random_delivery(rng, file_id) for file_id in range(70)],
        "holidays": _HOLIDAYS,
        "holiday_feed": _HOLIDAY_FEED,
        "work_calendars": _WORK_CALENDARS,
        "sla_targets": [_random_sla_target(rng, target_id) for target_id in range(40)],
    }


def _random_timestamp_text(rng: random.Random, day: date) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([*INVALID_TIMESTAMPS, str(day), str(day)])
    return f"{day}{rng.choice('TT ')}{rng.choice(TIMES_OF_DAY)}{rng.choice(TIMESTAMP_SUFFIXES)}"


def _random_timestamp_pair(rng: random.Random) -> dict:
    start = date(2025, 12, 20) + timedelta(rng.randrange(45))
    if rng.random() < 0.06:
        start = rng.choice([date(2021, 3, 1), date(2026, 6, 29), date(2026, 7, 2)])
    end = start + timedelta(rng.choice([-1, 0, 0, 1, 3, 4, 6, 12, 25]))
    return pair(
        _random_timestamp_text(rng, start),
        _random_timestamp_text(rng, end) if rng.random() < 0.75 else None,
    )


def _some(rng: random.Random, make_element) -> list | None:
    count = rng.choice([None, 0, 1, 1, 1, 1, 1, 1, 2, 2, 4])
    if count is None:
        return None
    elements = [make_element() if rng.random() < 0.95 else None for _ in range(count)]
    return elements + elements[: rng.random() < 0.1]


def _random_record(rng: random.Random, id_count: int = 150) -> dict:
    def random_assignee() -> dict:
        email = rng.choice(["x@example.com", "y@example.com", None])
        return {"id": rng.choice(ANALYSTS), "name": rng.choice(NAMES), "email": email}

    return {
        "id": rng.choice(
            ["HOT"] * 5 + [None, ""] + [f"T-{rng.randrange(id_count)}"] * 10
        ),
        "project": rng.choice(PROJECTS),
        "issue_type": rng.choice(TYPES),
        "status": rng.choice(STATUSES),
        "priority": rng.choice(PRIORITIES),
        "summary": rng.choice(["it is slow", "não abre 🚧", "${broken} \\", "", None]),
        "assignee": _some(rng, random_assignee),
        "timestamps": _some(rng, lambda: _random_timestamp_pair(rng)),
    }


def _make_chain_record(index: int) -> dict:
    """Build a record linking two analysts; together these records form one long chain."""
    analyst_ids = (f"c{7 * position % 25}" for position in (index, index + 1))
    return {
        "id": f"C-{index}",
        "assignee": [{"id": analyst_id} for analyst_id in analyst_ids],
    }


def _random_updates(rng: random.Random) -> list[dict]:
    rows = []
    for update_id in rng.sample(range(1000), 220):
        updated_at = utc("2025-12-28") + timedelta(hours=10 * rng.randrange(80))
        lag = timedelta(hours=rng.choice([-1, 0, 0, 1, 2, 30, 400]))
        content = _random_record(rng, id_count=40)
        if rows and rng.random() < 0.4:
            overrides = rng.choice(
                [{}, {"status": content["status"]}, {"priority": "Low"}]
            )
            content = {**rng.choice(rows), **overrides}
        rows.append(
            {
                **content,
                "update_id": update_id,
                "updated_at": updated_at,
                "received_at": updated_at + lag,
                "is_deleted": rng.random() < 0.12,
            }
        )
    rows += rng.choices(rows, k=15) + [rows[0]] * 60
    rng.shuffle(rows)
    return rows


def _random_raw_record(rng: random.Random) -> object:
    if rng.random() < 0.06:
        return rng.choice([None, "withheld", 7, [], {}])
    edge_case_fields = {
        "id": rng.choice([17, True, ["T-1"]]),
        "assignee": rng.choice([{"id": "a1"}, "nobody", ["junk", {"id": 7}, [1]]]),
        "timestamps": rng.choice(
            [pair("2026-01-05", "2026-01-06"), "[]", [{"resolved_at": 2026}]]
        ),
        "ID": "not the id",
        "points": rng.choice([0, -2, 0.5, 1e3, 13, None]),
        "meta": rng.choice(
            [None, {}, {"team": {"floor": rng.choice([4, "F8"]), "on": False}}]
        ),
        "meta.team": {"floor": 1},
        "": {"a": {"b": {"c": {"d": {"e": {"f": {"g": rng.random()}}}}}}},
    }
    overrides = {
        key: value for key, value in edge_case_fields.items() if rng.random() < 0.15
    }
    return {**_random_record(random.Random(rng.randrange(25)), id_count=8), **overrides}


def _random_delivery(rng: random.Random, file_id: int) -> dict:
    records = [_random_raw_record(rng) for _ in range(rng.choice([0, 1, 3, 6, 12]))]
    lines = rng.choice(["\n", "\r\n", "\n \t\n"]).join(map(json.dumps, records))
    envelope = json.dumps({"total": 1, "issues": records}, indent=rng.choice([None, 2]))
    valid = [lines, lines + "\n", envelope, json.dumps(records, ensure_ascii=False)]
    invalid = [
        None,
        "",
        " \r\n",
        envelope[:-9],
        envelope + ",",
        lines + "\n{oops",
        '{"issues": 3}',
    ]
    body = rng.choice(valid if rng.random() < 0.75 else invalid)
    day = datetime(2026, 2, 1 + rng.randrange(6))
    return make_delivery(
        file_id, f"export {rng.choice([0, rng.randrange(40)])}.json", body, str(day)
    )


def _random_sla_target(rng: random.Random, target_id: int) -> dict:
    return {
        "target_id": target_id,
        "project": rng.choice(["HELP", "OPS", ""]),
        "priority": rng.choice(["High", "Low", ""]),
        "valid_from": date(2025, 12, 25) + timedelta(7 * rng.randrange(5)),
        "target_hours": rng.choice([0, 4, 30, 100]),
    }


_HOLIDAYS = [
    holiday("2025-12-25", local_name="Natal", holiday_types=["Public", None, "Bank"]),
    holiday("2025-12-26", counties=["BR-1"], holiday_types=[]),
    holiday("2026-01-01"),
    holiday("2026-1-1", counties=[]),
    holiday("2026-01-02", counties=[None, "BR-2"]),
    holiday("2026-01-04"),
    holiday("2026-01-05", counties=[None]),
    holiday("2026-01-20", "XA"),
    holiday("2026-01-21", "XC"),
    holiday("2026-02-31", "XC"),
    holiday("2026-01-22", ""),
]
_HOLIDAY_FEED = [
    make_holiday_fetch(1, [{"date": "2026-01-07", "localName": "Antigo"}]),
    make_holiday_fetch(
        2,
        [
            {"date": day, "localName": "Confraternização"}
            for day in ("2026-1-1", "2026-1-13")
        ],
    ),
    make_holiday_fetch(
        3, [{"date": "2026-01-14", "localName": "Bom"}, {"date": "2026-01-15"}]
    ),
    make_holiday_fetch(4, [], year=2025),
    make_holiday_fetch(5, None, "XA"),
    make_holiday_fetch(
        6, '[{"date": "2026-01-08", "localName": "Sobra"}] trailing', "XA"
    ),
    make_holiday_fetch(
        7, [{"date": "2026-01-09", "localName": None, "counties": ["X", None]}], "XC"
    ),
    make_holiday_fetch(8, "<html>Try again later</html>", "XD"),
    make_holiday_fetch(
        9,
        [{"date": "2027-01-01", "localName": "Novo", "launchYear": 1990}],
        "007",
        2027,
    ),
]
_WORK_CALENDARS = [
    ("HELP", None, "BR-1", "America/Sao_Paulo", 9, None),
    ("OPS", "XA", "XA-9", "Australia/Adelaide", 0, 23),
    ("NIGHT", "BR", None, None, 22, 6),
    ("", "XC", None, "Asia/Kolkata", None, 12),
    ("UNUSED", "XZ", None, "UTC", 8, 18),
]
