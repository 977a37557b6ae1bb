"""Build business calendars and clocks from holiday records.

All holidays apply, including optional and regional ones. A calendar with any unparseable date
cannot be trusted, so that country is treated as having no holidays.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dueline.functions.business_clock import BusinessClock
from dueline.functions.dates import FIRST_YEAR, LAST_YEAR, parse_date
from dueline.policy import STANDARD_POLICY, SlaPolicy
from dueline.sources.tables import is_read_failure

log = logging.getLogger(__name__)


class UnreadableCalendarError(ValueError):
    """Raised when the holiday calendar has an unparseable date or an unreadable file."""


def load_clock(
    holidays: DataFrame, policy: SlaPolicy = STANDARD_POLICY, *, strict: bool = False
) -> BusinessClock:
    """Build the business clock for the policy's country, working hours and time zone.

    The collect is bounded regardless of input size: it returns only distinct dates within a year of
    the supported tracker timestamp range, which are fewer than 215,000.

    Raises:
        UnreadableCalendarError: If ``strict`` and the calendar has an unreadable date or file.
    """
    dates_df = (
        holidays.filter(F.col("country_code") == policy.country_code)
        .select(parse_date(F.col("holiday_date")).alias("day"))
        .filter(
            f"day IS NULL OR year(day) BETWEEN {FIRST_YEAR - 1} AND {LAST_YEAR + 1}"
        )
        .distinct()
    )
    try:
        holiday_dates = frozenset(row.day for row in dates_df.collect())
        error_source = "date" if None in holiday_dates else None
    except Exception as error:
        if not is_read_failure(error):
            raise
        error_source = "file"
    if error_source:
        message = f"The {policy.country_code} holiday calendar has an unreadable {error_source}"
        if strict:
            raise UnreadableCalendarError(message)
        log.warning("%s; counting every weekday as worked", message)
        holiday_dates = frozenset()
    return BusinessClock(
        holiday_dates, policy.work_start_hour, policy.work_end_hour, policy.time_zone
    )


def filter_valid_holidays(holidays: DataFrame) -> DataFrame:
    """Parse ``holiday_date`` and drop all records of countries with any unparseable date."""
    parsed = holidays.withColumn("holiday_date", parse_date(F.col("holiday_date")))
    invalid_countries = (
        parsed.filter("holiday_date IS NULL").select("country_code").distinct()
    )
    return parsed.join(invalid_countries, "country_code", "left_anti")


def distinct_holiday_dates(holidays: DataFrame) -> DataFrame:
    """Return the distinct holiday dates for each country."""
    return (
        filter_valid_holidays(holidays)
        .select("country_code", "holiday_date")
        .distinct()
    )


def build_working_day_table(
    holidays: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build one row per country and date, with the count of prior business days in the range."""
    calendar_date = F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias(
        "calendar_date"
    )
    date_spine = (
        holidays.select("country_code").distinct().select("country_code", calendar_date)
    )
    holiday_dates = distinct_holiday_dates(holidays).selectExpr(
        "country_code", "holiday_date AS calendar_date", "true AS listed"
    )
    preceding_window = (
        Window.partitionBy("country_code")
        .orderBy("calendar_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        date_spine.join(holiday_dates, ["country_code", "calendar_date"], "left")
        .selectExpr(
            "country_code",
            "calendar_date",
            "weekday(calendar_date) < 5 AS is_weekday",
            "listed IS NOT NULL AS is_holiday",
        )
        .withColumn("is_business_day", F.expr("is_weekday AND NOT is_holiday"))
        .withColumn(
            "business_days_before",
            F.count_if("is_business_day").over(preceding_window).cast("int"),
        )
    )
