"""Strict parsing of timestamp and date strings. Invalid input parses to null."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Valid year range for tracker timestamps. Years outside it, such as 0001 and 9999, are sentinels.
FIRST_YEAR = 1678
LAST_YEAR = 2261

_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:?\d\d)?)?\z"
)
_LARGE_OFFSET_PATTERN = r"([+-](?:1[89]|2[0-3])):?([0-5]\d)\z"
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp to UTC, assuming UTC if no offset is given.

    The format is validated first because a plain cast also accepts ``2026`` or ``10:00:00``.
    """
    in_range = (text >= str(FIRST_YEAR)) & (text < str(LAST_YEAR + 1))
    # "Z" is redundant in a UTC session, and the cast is faster without a time zone lookup.
    parsed = F.replace(text, F.lit("Z")).try_cast("timestamp")
    # The cast supports offsets up to 18 hours, so larger ones are subtracted manually.
    local_time = F.regexp_replace(text, _LARGE_OFFSET_PATTERN, "").try_cast("timestamp")
    offset = F.regexp_replace(text, f".*{_LARGE_OFFSET_PATTERN}", "$1:$2")
    offset_adjusted = local_time - offset.try_cast("interval hour to minute")
    return F.when(
        in_range & text.rlike(_TIMESTAMP_PATTERN), F.coalesce(parsed, offset_adjusted)
    )


def parse_date(text: Column) -> Column:
    """Parse a year-month-day string, with optional zero padding in the month and day."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC in any system time zone."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))
