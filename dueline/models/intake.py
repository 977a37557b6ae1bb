"""Forecast the daily number of new issues per project.

The forecast is a project's recent level times the typical volume for the day type: one of the
seven days of the week, or a holiday. Weekly seasonality is pooled across all projects over a long
history, because a single project has too few holidays and arrivals to estimate it.
"""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dueline.functions.business_clock import BusinessClock
from dueline.functions.dates import parse_timestamp
from dueline.operators.rows import compute_once
from dueline.workspace import checkpoint

HORIZON_DAYS = 28

# Exponential decay half-lives, in days.
_PATTERN_HALF_LIFE = 182
_LEVEL_HALF_LIFE = 28
_HOLIDAY_DAY_TYPE = 7


def count_daily_arrivals(issues: DataFrame) -> DataFrame:
    """Count records per project and day, using each record's earliest valid creation time."""
    created_at = F.array_min(F.transform("timestamps.created_at", parse_timestamp))
    arrivals = compute_once(
        issues.filter("project IS NOT NULL"), day=F.to_date(created_at)
    )
    return arrivals.filter("day IS NOT NULL").groupBy("project", "day").count()


def forecast(
    issues: DataFrame, clock: BusinessClock, start_date: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast arrivals from ``start_date`` using earlier data, alongside the actual counts."""
    daily_counts = checkpoint(count_daily_arrivals(issues)).withColumn(
        "age", F.date_diff(F.lit(start_date), "day")
    )
    horizon = [start_date + timedelta(offset) for offset in range(days)]
    factors = _compute_day_factors(daily_counts.filter("age > 0"), clock, horizon)

    in_horizon = F.col("age").between(1 - days, 0)
    actuals = F.collect_list(F.when(in_horizon, F.struct(-F.col("age"), "count")))
    project_stats = daily_counts.groupBy("project").agg(
        F.sum(F.when(F.col("age") > 0, _decayed_count(_LEVEL_HALF_LIFE))).alias(
            "recent"
        ),
        F.map_from_entries(actuals).alias("actuals"),
    )
    return (
        project_stats.filter("recent IS NOT NULL")
        .select("*", F.posexplode(F.lit(factors)).alias("ahead", "factor"))
        .select(
            "project",
            F.date_add(F.lit(start_date), "ahead").alias("forecast_date"),
            F.expr("coalesce(actuals[ahead], 0) AS actual_count"),
            F.expr("recent * factor AS forecast_count"),
        )
    )


def _decayed_count(half_life: int) -> Column:
    return F.col("count") * F.pow(0.5, F.col("age") / half_life)


def _compute_day_factors(
    history: DataFrame, clock: BusinessClock, horizon: list[date]
) -> list[float]:
    """Return each forecast day's expected arrivals per unit of a project's decayed recent count."""
    weekday = F.weekday("day")
    is_holiday = (weekday < 5) & ~clock.is_business_day(F.col("day"))
    day_type_stats = (
        history.groupBy(
            F.when(is_holiday, _HOLIDAY_DAY_TYPE).otherwise(weekday).alias("kind")
        )
        .agg(
            F.sum(_decayed_count(_PATTERN_HALF_LIFE)).alias("arrivals"),
            F.max("age").alias("oldest"),
        )
        .collect()
    )

    def get_day_type(day: date) -> int:
        return (
            _HOLIDAY_DAY_TYPE
            if day.weekday() < 5 and day in clock.holidays
            else day.weekday()
        )

    # Days without arrivals have no row, so count the days of each type from the calendar.
    pattern_weights = Counter()
    level_weights = Counter()
    for age in range(1, max((row.oldest for row in day_type_stats), default=0) + 1):
        day_type = get_day_type(horizon[0] - timedelta(age))
        pattern_weights[day_type] += 0.5 ** (age / _PATTERN_HALF_LIFE)
        level_weights[day_type] += 0.5 ** (age / _LEVEL_HALF_LIFE)

    avg_volume = Counter(
        {row.kind: row.arrivals / pattern_weights[row.kind] for row in day_type_stats}
    )
    if _HOLIDAY_DAY_TYPE not in pattern_weights:
        avg_volume[_HOLIDAY_DAY_TYPE] = (avg_volume[5] + avg_volume[6]) / 2
    baseline = sum(
        avg_volume[day_type] * weight for day_type, weight in level_weights.items()
    )
    return [
        avg_volume[get_day_type(day)] / baseline if baseline else 0.0 for day in horizon
    ]
