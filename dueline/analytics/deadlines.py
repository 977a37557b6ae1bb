"""Business-time metrics for each created/resolved pair: deadlines, aging and daily hours."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dueline.functions.arithmetic import round2, integer_divide
from dueline.functions.business_clock import BusinessClock
from dueline.functions.dates import MICROS_PER_HOUR, timestamp_literal
from dueline.operators.scoring import target_hours, with_deadline
from dueline.operators.unnest import unnest_pairs
from dueline.policy import STANDARD_POLICY, SlaPolicy


def compute_due_times(
    issues: DataFrame, clock: BusinessClock, policy: SlaPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute the deadline of every pair that has a valid start and a priority with a target."""
    issues_with_sla = issues.filter(F.col("priority").isin(policy.priorities))
    pairs = unnest_pairs(issues_with_sla, ["created_at"]).filter(
        "created_at IS NOT NULL"
    )
    return with_deadline(pairs, clock, policy).select(
        "record_no",
        "pair_pos",
        "id",
        "priority",
        "created_at",
        "sla_expected_hours",
        "due_at",
    )


def compute_aging(
    issues: DataFrame,
    clock: BusinessClock,
    as_of: datetime,
    policy: SlaPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute the age, remaining hours and breach status of each pair unresolved at ``as_of``."""
    cutoff = timestamp_literal(as_of)
    created = F.col("created_at")
    resolved = F.col("resolved_at")
    unresolved = unnest_pairs(issues).filter(
        (created < cutoff) & (resolved.isNull() | (resolved > cutoff))
    )
    age = F.col("age_hours")
    target = target_hours(policy)
    return unresolved.withColumn(
        "age_hours", clock.hours_between(created, cutoff)
    ).select(
        "record_no",
        "pair_pos",
        "id",
        "project",
        "priority",
        "age_hours",
        round2(target - age).alias("remaining_hours"),
        (age > target).alias("is_breached"),
    )


def split_hours_by_day(issues: DataFrame, clock: BusinessClock) -> DataFrame:
    """Split each resolved pair's business hours into one row per business day.

    Days are enumerated in business time, which avoids generating and filtering non-working days.
    """
    intervals = (
        unnest_pairs(issues)
        .filter("created_at < resolved_at")
        .select(
            "record_no",
            "pair_pos",
            clock.reading(F.col("created_at")).alias("start"),
            clock.reading(F.col("resolved_at")).alias("end"),
        )
    )
    start = F.col("start")
    end = F.col("end")
    day = F.col("day")
    day_length = clock.day_length
    days = F.sequence(
        integer_divide(start, day_length), integer_divide(end - 1, day_length)
    )
    overlap_micros = F.least(end, (day + 1) * day_length) - F.greatest(
        start, day * day_length
    )
    return intervals.withColumn("day", F.explode(F.when(start < end, days))).select(
        "record_no",
        "pair_pos",
        clock.date_of(day).alias("work_date"),
        (overlap_micros / MICROS_PER_HOUR).alias("business_hours"),
    )
