"""Shuffle-free SLA scoring transformations that turn issue records into Silver and Gold rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dueline.functions.arithmetic import hundredths, round2
from dueline.functions.business_clock import BusinessClock
from dueline.functions.dates import MICROS_PER_HOUR
from dueline.operators.rows import compute_once
from dueline.operators.unnest import parsed_pairs, unnest, unnest_pairs
from dueline.policy import STANDARD_POLICY, SlaPolicy


def target_hours(policy: SlaPolicy = STANDARD_POLICY) -> Column:
    """Return the SLA target in business hours for the row's ``priority``; null if it has none."""
    targets = F.create_map(
        *(F.lit(part) for item in policy.target_hours.items() for part in item)
    )
    return F.try_element_at(targets, F.col("priority")).cast("long")


def meets_target(hours: Column, target: Column) -> Column:
    """Return whether ``hours`` is within ``target``; false if either is null."""
    return F.coalesce(hours <= target, F.lit(False))


def score(
    df: DataFrame, clock: BusinessClock, policy: SlaPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add or replace ``resolution_hours``, ``resolution_days``, the SLA target and ``sla_met``.

    A ``created_at`` that is null or after ``resolved_at`` gives 0 hours, which meets any target.
    ``sla_met`` is evaluated on the rounded hours.
    """
    hours_df = compute_once(
        df,
        resolution_hours=clock.hours_between(F.col("created_at"), F.col("resolved_at")),
    )
    hours = F.col("resolution_hours")
    target = target_hours(policy)
    return hours_df.withColumns(
        {
            "resolution_days": round2(hours / policy.hours_per_day),
            "sla_expected_hours": target,
            "sla_met": meets_target(hours, target),
        }
    )


def with_deadline(
    df: DataFrame, clock: BusinessClock, policy: SlaPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the SLA target and deadline; ``due_at`` is null without a target or ``created_at``."""
    target_micros = F.col("sla_expected_hours") * MICROS_PER_HOUR
    target_df = df.withColumn("sla_expected_hours", target_hours(policy)).withColumn(
        "_reading", clock.reading(F.col("created_at")) + target_micros
    )
    return compute_once(target_df, due_at=clock.reaches(F.col("_reading"))).drop(
        "_reading"
    )


def resolved_pairs(records: DataFrame) -> DataFrame:
    """Return one row per timestamp pair that has a valid resolution time."""
    return unnest_pairs(records).filter("resolved_at IS NOT NULL")


def silver_rows(
    records: DataFrame, clock: BusinessClock, policy: SlaPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return one scored row per resolved pair and assignee, keeping the record's other columns."""
    return unnest(
        records,
        per_pair=lambda df: score(df.filter("resolved_at IS NOT NULL"), clock, policy),
    )


def is_closed(policy: SlaPolicy = STANDARD_POLICY) -> Column:
    """Return whether ``status`` is non-null and not open (case- and whitespace-sensitive)."""
    status = F.col("status")
    return status.isNotNull() & (status != policy.open_status)


def gold_rows(
    records: DataFrame, clock: BusinessClock, policy: SlaPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the Silver rows for closed records."""
    return silver_rows(records.filter(is_closed(policy)), clock, policy)


def with_gold_totals(
    records: DataFrame, clock: BusinessClock, policy: SlaPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add aggregates of each record's Gold rows without unnesting the record.

    The columns are ``row_count``, ``met_count`` and ``total_hundredths`` (hundredths of an hour).
    Jobs that maintain totals store these three values per issue instead of its rows.
    """
    resolved = F.filter(parsed_pairs(), lambda pair: pair["resolved_at"].isNotNull())
    hours = F.transform(
        resolved, lambda p: clock.hours_between(p["created_at"], p["resolved_at"])
    )
    hours_df = records.withColumn(
        "_hours", F.coalesce(F.when(is_closed(policy), hours), F.array())
    )

    rows_per_pair = F.expr("greatest(array_size(assignee), 1L)")
    hours_within_sla = F.filter(
        "_hours", lambda value: meets_target(value, target_hours(policy))
    )
    total = F.aggregate(
        "_hours", F.expr("0L"), lambda acc, value: acc + hundredths(value)
    )
    return hours_df.withColumns(
        {
            "row_count": rows_per_pair * F.size("_hours"),
            "met_count": rows_per_pair * F.size(hours_within_sla),
            "total_hundredths": rows_per_pair * total,
        }
    ).drop("_hours")
