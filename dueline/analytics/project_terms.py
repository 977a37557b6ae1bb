"""SLA scoring with project-specific work calendars and effective-dated targets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dueline.functions.arithmetic import clamp, micros_to_rounded_hours
from dueline.functions.business_clock import (
    business_micros_at,
    encode_week,
    week_number,
)
from dueline.functions.dates import MICROS_PER_HOUR
from dueline.operators.calendars import filter_valid_holidays
from dueline.operators.rows import join_null_safe, latest_per_key
from dueline.operators.scoring import meets_target, resolved_pairs, target_hours
from dueline.policy import STANDARD_POLICY, SlaPolicy
from dueline.sources.schemas import ROW_KEY
from dueline.sources.tables import write_table
from dueline.workspace import scratch_folder

# Projects with the same country and county share a calendar. A null county includes all holidays.
_CALENDAR_KEYS = ["country_code", "county"]


def apply_effective_dated_targets(gold: DataFrame, agreements: DataFrame) -> DataFrame:
    """Score each row against the project's target in effect on its creation date.

    For agreements with the same effective date, the latest entry takes precedence. Rows without a
    matching agreement fall back to the standard target.
    """
    keys = ["project", "priority"]
    # Each agreement is valid until the next, so periods never overlap and a row joins at most one.
    periods = latest_per_key(
        agreements, [*keys, "valid_from"], ["target_id"]
    ).withColumn(
        "valid_to",
        F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from")),
    )
    dated = gold.withColumn("day", F.to_date(F.coalesce("created_at", "resolved_at")))
    is_effective = F.expr("valid_from <= day AND (valid_to IS NULL OR day < valid_to)")
    target = F.coalesce("target_hours", "sla_expected_hours")
    return join_null_safe(
        dated, periods.dropna(subset=keys), keys, "left", is_effective
    ).select(
        *ROW_KEY,
        *keys,
        "resolution_hours",
        "target_id",
        target.alias("target_hours"),
        meets_target(F.col("resolution_hours"), target).alias("sla_met"),
    )


def compute_local_business_hours(
    issues: DataFrame,
    holidays: DataFrame,
    work_calendars: DataFrame,
    policy: SlaPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Score each resolved pair with its project's working window, time zone and holidays.

    Missing project settings default to the policy. The number of calendars is unbounded, so the
    business clock's week codes are joined from a lookup table, once for each end of the pair.
    """
    defaults = {
        "country_code": policy.country_code,
        "time_zone": policy.time_zone,
        "work_start_hour": policy.work_start_hour,
        "work_end_hour": policy.work_end_hour,
    }
    week_lookup = _build_week_lookup(holidays, work_calendars.fillna(defaults))
    week_bounds = week_lookup.groupBy(*_CALENDAR_KEYS).agg(
        F.min("week").alias("first_week"), F.max("week").alias("last_week")
    )
    pairs = (
        resolved_pairs(issues).join(work_calendars, "project", "left").fillna(defaults)
    )
    pairs = join_null_safe(pairs, week_bounds, _CALENDAR_KEYS, "left")
    pairs = _with_local_business_time(pairs, "start", "created_at", week_lookup)
    pairs = _with_local_business_time(pairs, "end", "resolved_at", week_lookup)

    hours = micros_to_rounded_hours(F.expr("greatest(end - start, 0)"))
    return pairs.select(
        "record_no",
        "pair_pos",
        "project",
        hours.alias("resolution_hours"),
        meets_target(hours, target_hours(policy)).alias("sla_met"),
    )


def _with_local_business_time(
    pairs: DataFrame, output_col: str, timestamp_col: str, week_lookup: DataFrame
) -> DataFrame:
    """Add ``output_col``: the business time at ``timestamp_col`` on each row's own calendar."""
    wall_time = F.col("wall_time")
    week = clamp(week_number(wall_time), F.col("first_week"), F.col("last_week"))
    localized = pairs.withColumn(
        "wall_time", F.from_utc_timestamp(timestamp_col, F.col("time_zone"))
    )
    joined = join_null_safe(
        localized.withColumn("week", week),
        week_lookup,
        [*_CALENDAR_KEYS, "week"],
        "left",
    )
    business_micros = business_micros_at(
        wall_time,
        F.coalesce("code", F.lit(encode_week(0, 0))),
        opens_at=F.col("work_start_hour") * MICROS_PER_HOUR,
        day_length=F.expr("greatest(work_end_hour - work_start_hour, 0)")
        * MICROS_PER_HOUR,
    )
    return joined.withColumn(output_col, business_micros).drop(
        "wall_time", "week", "code"
    )


def _build_week_lookup(holidays: DataFrame, work_calendars: DataFrame) -> DataFrame:
    """Build each calendar's week codes for its holiday range, padded by one week on each side.

    The table is materialized so Spark knows its size when deciding whether to broadcast it.
    """
    weekday_holidays = filter_valid_holidays(holidays).filter(
        "weekday(holiday_date) < 5"
    )
    counties = (
        work_calendars.filter("county IS NOT NULL").select(*_CALENDAR_KEYS).distinct()
    )
    county_holidays = weekday_holidays.join(counties, "country_code").filter(
        "counties IS NULL OR array_contains(counties, county)"
    )
    holiday_weeks = (
        county_holidays.unionByName(weekday_holidays, allowMissingColumns=True)
        .groupBy(
            *_CALENDAR_KEYS,
            week_number(F.to_timestamp("holiday_date")).alias("holiday_week"),
        )
        .agg(F.expr("bit_or(shiftleft(1, weekday(holiday_date))) AS bits"))
    )
    # Fill gaps by expanding each holiday week to cover the holiday-free weeks before the next one.
    window = Window.partitionBy(*_CALENDAR_KEYS).orderBy("holiday_week")
    holiday_week = F.col("holiday_week")
    week = F.col("week")
    bitmask = F.col("bits")
    week_ranges = holiday_weeks.withColumns(
        {
            "through": F.sum(F.bit_count(bitmask)).over(window),
            "first": F.when(
                F.row_number().over(window) == 1, holiday_week - 1
            ).otherwise(holiday_week),
            "last": F.coalesce(F.lead(holiday_week).over(window) - 1, holiday_week + 1),
        }
    )
    prior_holidays = F.col("through") - F.when(
        week <= holiday_week, F.bit_count(bitmask)
    ).otherwise(0)
    week_code = encode_week(
        prior_holidays, F.when(week == holiday_week, bitmask).otherwise(0)
    )
    weeks = week_ranges.withColumn("week", F.explode(F.sequence("first", "last")))
    week_lookup = weeks.select(*_CALENDAR_KEYS, "week", week_code.alias("code"))
    return write_table(week_lookup, scratch_folder(holidays.sparkSession, "weeks"))
