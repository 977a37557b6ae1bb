"""A clock that runs only during business time.

Its *reading* at an instant is the number of working microseconds since Monday 0001-01-01. A
duration is the difference of two readings, and a deadline is the instant of a later reading. Both
cost the same few integer operations for a span of a minute or a century, and need no join.
"""

import json
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from dueline.functions.arithmetic import clamp, micros_to_rounded_hours, integer_divide
from dueline.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR

# Days are numbered from 0001-01-01, a Monday, so that a day modulo 7 is its weekday.
_UNIX_EPOCH_DAY = date(1970, 1, 1).toordinal() - 1

# A week code describes one week in one integer. Its low seven bits mark the business days, Monday
# first, and the bits above count the weekday holidays in all earlier weeks.
_WEEK_BITS = 7
_WEEKDAY_MASK = 0b0011111


def encode_week[T: (int, Column)](holidays_before: T, holiday_bits: T) -> T:
    """Pack a week, given a bit for each of its weekday holidays and the count of earlier ones."""
    return holidays_before * 2**_WEEK_BITS + (_WEEKDAY_MASK - holiday_bits)


def week_number(wall_time: Column) -> Column:
    """The Monday-to-Sunday week that holds a timestamp."""
    return integer_divide(_micros_since_origin(wall_time), 7 * MICROS_PER_DAY)


def business_micros_at(
    wall_time: Column, code: Column, opens_at: Column | int, day_length: Column | int
) -> Column:
    """The reading at ``wall_time``, given its week's code and the working day in microseconds."""
    elapsed = _micros_since_origin(wall_time)
    weekday = (integer_divide(elapsed, MICROS_PER_DAY) % 7).cast("int")
    earlier_weekdays = F.call_function("shiftleft", F.lit(1), weekday) - 1
    days_before = (
        5 * week_number(wall_time)
        - F.shiftright(code, _WEEK_BITS)
        + F.bit_count(code.bitwiseAND(earlier_weekdays))
    )
    today = clamp(elapsed % MICROS_PER_DAY - opens_at, 0, day_length)
    return days_before * day_length + F.bit_get(code, weekday) * today


def _micros_since_origin(wall_time: Column) -> Column:
    return F.unix_micros(wall_time) + _UNIX_EPOCH_DAY * MICROS_PER_DAY


@dataclass(frozen=True)
class _ClampedLookupTable:
    """Integers by consecutive index. The first and last also hold for all indexes beyond them."""

    first_index: int
    values: list[int]

    def at(self, index: Column) -> Column:
        # The text is folded into one array constant when the query is planned.
        values = F.from_json(F.lit(json.dumps(self.values)), "array<int>")
        return values[
            clamp(index - self.first_index, 0, len(self.values) - 1).cast("int")
        ]


@dataclass(frozen=True)
class BusinessClock:
    """Business time: a daily window, Monday to Friday, outside the holidays.

    The window and the holidays are read on the wall clock of ``time_zone``.
    """

    holidays: frozenset[date] = frozenset()
    start_hour: int = 8
    end_hour: int = 18
    time_zone: str = "UTC"

    def __post_init__(self) -> None:
        if not 0 <= self.start_hour < self.end_hour <= 24:
            raise ValueError(
                "The working day must open before it closes, within 0 to 24 hours"
            )

    def reading(self, instant: Column) -> Column:
        """Working microseconds up to ``instant``; null for null."""
        if self.time_zone != "UTC":
            instant = F.from_utc_timestamp(instant, self.time_zone)
        code = self._week_codes.at(week_number(instant))
        return business_micros_at(instant, code, self._opens_at, self.day_length)

    def micros_between(self, start: Column, end: Column) -> Column:
        """Working microseconds in a span; 0 if it is reversed or either end is null."""
        return F.greatest(self.reading(end) - self.reading(start), F.lit(0))

    def hours_between(self, start: Column, end: Column) -> Column:
        """Business hours in a span, to two decimals; 0 if it is reversed or either end is null."""
        return micros_to_rounded_hours(self.micros_between(start, end))

    def is_business_day(self, day: Column) -> Column:
        """Whether a date is a weekday and no holiday."""
        week = integer_divide(F.unix_date(day) + _UNIX_EPOCH_DAY, 7)
        return F.bit_get(self._week_codes.at(week), F.weekday(day)) == 1

    def leaves(self, reading: Column) -> Column:
        """The instant at which the clock moves on from a reading, which is business time.

        The clock rests on one reading from closing time to the next opening: this is the opening.
        """
        return self._instant(self._wall_micros(reading))

    def reaches(self, reading: Column) -> Column:
        """The earliest instant with a reading, so closing time and not the next opening."""
        return self._instant(self._wall_micros(reading - 1) + 1)

    def date_of(self, business_day: Column) -> Column:
        """The date of a business day, given as a reading divided by ``day_length``."""
        return F.date_from_unix_date(self._unix_day(business_day).cast("int"))

    @property
    def day_length(self) -> int:
        """Microseconds in a working day."""
        return (self.end_hour - self.start_hour) * MICROS_PER_HOUR

    @property
    def _opens_at(self) -> int:
        return self.start_hour * MICROS_PER_HOUR

    def _unix_day(self, business_day: Column) -> Column:
        weekdays = business_day + self._holidays_skipped.at(business_day)
        return 7 * integer_divide(weekdays, 5) + weekdays % 5 - _UNIX_EPOCH_DAY

    def _wall_micros(self, reading: Column) -> Column:
        day = self._unix_day(integer_divide(reading, self.day_length))
        return day * MICROS_PER_DAY + self._opens_at + reading % self.day_length

    def _instant(self, wall_micros: Column) -> Column:
        wall_time = F.timestamp_micros(wall_micros)
        if self.time_zone == "UTC":
            return wall_time
        return F.to_utc_timestamp(wall_time, self.time_zone)

    @cached_property
    def _days_off(self) -> list[int]:
        """Day numbers of the holidays on weekdays. Those on weekends change nothing."""
        return sorted(
            {day.toordinal() - 1 for day in self.holidays if day.weekday() < 5}
        )

    @cached_property
    def _week_codes(self) -> _ClampedLookupTable:
        days = self._days_off
        weeks = range(days[0] // 7 - 1, days[-1] // 7 + 2) if days else range(1)
        codes = []
        for week in weeks:
            before, through = bisect_left(days, 7 * week), bisect_left(
                days, 7 * week + 7
            )
            codes.append(
                encode_week(before, sum(1 << day % 7 for day in days[before:through]))
            )
        return _ClampedLookupTable(weeks.start, codes)

    @cached_property
    def _holidays_skipped(self) -> _ClampedLookupTable:
        """For each business day, the weekday holidays that lie before it."""
        resumes = [
            5 * (day // 7) + day % 7 - earlier
            for earlier, day in enumerate(self._days_off)
        ]
        days = range(resumes[0] - 1, resumes[-1] + 1) if resumes else range(1)
        return _ClampedLookupTable(
            days.start, [bisect_right(resumes, day) for day in days]
        )
