import random
from datetime import date, datetime, time, timedelta

import pytest
from pyspark.sql import functions as F

from dueline import BusinessClock
from dueline.functions.dates import MICROS_PER_HOUR, parse_timestamp
from dueline.operators.scoring import with_deadline
from tests.builders import make_df, collect_tuples
from tests.small_export import HOLIDAYS_2026

CLOCK = BusinessClock(frozenset(map(date.fromisoformat, HOLIDAYS_2026)))
MICROSECOND = timedelta(microseconds=1)

# (start, end, expected hours with the 2026 holidays, expected hours without holidays)
SPANS = {
    "inside one day": ("2026-01-05 09:00:00", "2026-01-05 11:30:00", 2.5, 2.5),
    "both ends clipped": ("2026-01-05 06:00:00", "2026-01-05 20:00:00", 10, 10),
    "night only": ("2026-01-05 19:00:00", "2026-01-06 07:00:00", 0, 0),
    "across a night": ("2026-01-05 17:00:00", "2026-01-06 09:00:00", 2, 2),
    "across a weekend": ("2026-01-09 16:00:00", "2026-01-12 10:00:00", 4, 4),
    "weekend only": ("2026-01-10 09:00:00", "2026-01-11 17:00:00", 0, 0),
    "weekend and two holidays": ("2026-02-13 17:00:00", "2026-02-18 09:00:00", 2, 22),
    "midweek holiday": ("2026-07-08 17:00:00", "2026-07-10 09:00:00", 2, 12),
    "Sunday holiday counts once": ("2026-04-02 17:00:00", "2026-04-06 09:00:00", 2, 12),
    "starts on a holiday": ("2026-04-21 10:00:00", "2026-04-22 10:00:00", 2, 10),
    "ends on a holiday": ("2026-04-20 16:00:00", "2026-04-21 12:00:00", 2, 6),
    "unlisted year is worked": ("2026-12-31 17:00:00", "2027-01-04 09:00:00", 12, 12),
    "equal": ("2026-01-05 09:00:00", "2026-01-05 09:00:00", 0, 0),
    "reversed": ("2026-01-06 09:00:00", "2026-01-05 09:00:00", 0, 0),
    "no start": (None, "2026-01-05 09:00:00", 0, 0),
    "no end": ("2026-01-05 09:00:00", None, 0, 0),
    "exactly a target": ("2026-01-05 08:00:00", "2026-01-07 12:00:00", 24, 24),
    "rounds down": ("2026-01-05 08:00:00", "2026-01-07 12:00:17", 24, 24),
    "tie rounds down to even": ("2026-01-05 08:00:00", "2026-01-07 12:00:18", 24, 24),
    "rounds up": ("2026-01-05 08:00:00", "2026-01-07 12:00:19", 24.01, 24.01),
    "tie rounds up to even": (
        "2026-01-05 08:00:00",
        "2026-01-07 12:00:54",
        24.02,
        24.02,
    ),
    "window is in UTC": (
        "2026-01-05T14:00:00-03:00",
        "2026-01-05T17:00:00-03:00",
        1,
        1,
    ),
    "whole year": ("2026-01-01", "2027-01-01", 2480, 2610),
    "across 1970": ("1969-12-31 17:00:00", "1970-01-01 09:00:00", 2, 2),
}


def walk(clock: BusinessClock, start: datetime, end: datetime) -> int:
    """Sum business microseconds day by day, as a brute-force reference implementation."""
    total = timedelta()
    for ordinal in range(start.toordinal(), end.toordinal() + 1):
        day = date.fromordinal(ordinal)
        if day.weekday() < 5 and day not in clock.holidays:
            midnight = datetime.combine(day, time())
            workday_start = midnight + timedelta(hours=clock.start_hour)
            workday_end = midnight + timedelta(hours=clock.end_hour)
            total += max(min(end, workday_end) - max(start, workday_start), timedelta())
    return total // MICROSECOND


def random_clock(rng: random.Random, window: tuple[int, int]) -> BusinessClock:
    consecutive_holidays = [
        date(2026, 3, 2) + timedelta(offset) for offset in range(17)
    ]
    random_holidays = [
        date(2026, 1, 1) + timedelta(rng.randrange(200)) for _ in range(40)
    ]
    return BusinessClock(frozenset(consecutive_holidays + random_holidays), *window)


def random_instant(rng: random.Random) -> datetime:
    micros = rng.choice([0, 0, 1, -1, rng.randrange(MICROS_PER_HOUR)])
    return datetime(2025, 11, 1) + timedelta(
        hours=rng.randrange(24 * 330), microseconds=micros
    )


def test_hours_between_matches_hand_calculated_values(spark):
    df = make_df(
        spark, {"start": "string", "end": "string"}, [s[:2] for s in SPANS.values()]
    )
    bounds = [parse_timestamp(F.col(name)) for name in df.columns]
    hours = collect_tuples(
        df.select(CLOCK.hours_between(*bounds), BusinessClock().hours_between(*bounds))
    )
    assert dict(zip(SPANS, hours, strict=True)) == {
        name: s[2:] for name, s in SPANS.items()
    }


@pytest.mark.parametrize("window", [(8, 18), (0, 24), (23, 24)])
def test_micros_between_matches_reference_implementation(spark, window):
    rng = random.Random(sum(window))
    clock = random_clock(rng, window)
    spans = [(random_instant(rng), random_instant(rng)) for _ in range(400)]
    spans.append((datetime(1678, 1, 1), datetime(2261, 12, 31, 23, 59, 59)))
    df = make_df(spark, {"start": "timestamp", "end": "timestamp"}, spans)
    actual = collect_tuples(
        df.select(clock.micros_between(F.col("start"), F.col("end")))
    )
    assert actual == [(walk(clock, *span),) for span in spans]


@pytest.mark.parametrize("window", [(8, 18), (0, 24)])
def test_deadline_and_next_opening_invert_elapsed_business_time(spark, window):
    rng = random.Random(sum(window))
    clock = random_clock(rng, window)
    issue_rows = [
        (random_instant(rng), rng.choice(["High", "Low"])) for _ in range(400)
    ]
    df = make_df(spark, {"created_at": "timestamp", "priority": "string"}, issue_rows)
    next_opening = clock.leaves(clock.reading(F.col("created_at")))
    for row in with_deadline(df, clock).withColumn("opening", next_opening).collect():
        sla_micros = row.sla_expected_hours * MICROS_PER_HOUR
        assert walk(clock, row.created_at, row.due_at) == sla_micros
        assert walk(clock, row.created_at, row.due_at - MICROSECOND) == sla_micros - 1
        assert walk(clock, row.created_at, row.opening) == 0
        assert walk(clock, row.created_at, row.opening + MICROSECOND) == 1


def test_business_days(spark):
    days = [date(2025, 12, 1) + timedelta(offset) for offset in range(430)]
    df = make_df(spark, {"day": "date"}, [(day,) for day in days])
    expected = [(day.weekday() < 5 and day not in CLOCK.holidays,) for day in days]
    assert collect_tuples(df.select(CLOCK.is_business_day(F.col("day")))) == expected


def test_business_hours_use_configured_time_zone(spark):
    clock = BusinessClock(time_zone="America/Sao_Paulo")
    span = (datetime(2026, 1, 5, 17), datetime(2026, 1, 5, 22), "High")
    schema = {"created_at": "timestamp", "end": "timestamp", "priority": "string"}
    df = make_df(spark, schema, [span])
    hours = clock.hours_between(F.col("created_at"), F.col("end"))
    assert collect_tuples(with_deadline(df, clock).select(hours, "due_at")) == [
        (4, datetime(2026, 1, 7, 21))
    ]


@pytest.mark.parametrize("window", [(18, 8), (8, 8), (-1, 5), (8, 25)])
def test_invalid_business_hours_are_rejected(window):
    with pytest.raises(ValueError, match="working day"):
        BusinessClock(frozenset(), *window)
