"""Issue-level reports: SLA results and reopen rates.

Issues are deduplicated to their latest record. Each record's pairs are aggregated within the row
before the single deduplication shuffle, so only a few scalar values are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dueline.functions.arithmetic import hundredths, percent, micros_to_rounded_hours
from dueline.functions.business_clock import BusinessClock
from dueline.operators.rows import latest_per_key, ensure_min_parallelism
from dueline.operators.scoring import is_closed, meets_target, target_hours
from dueline.operators.unnest import assignee_ids, parsed_pairs
from dueline.policy import STANDARD_POLICY, SlaPolicy


def evaluate_issue_sla(
    issues: DataFrame, clock: BusinessClock, policy: SlaPolicy = STANDARD_POLICY
) -> DataFrame:
    """Evaluate each closed issue's SLA using the business time in the union of its pairs."""
    records = _filter_non_null_ids(issues).withColumn("pairs", parsed_pairs())
    record_metrics = records.select(
        "id",
        "record_no",
        is_closed(policy).alias("is_closed"),
        "priority",
        F.size(assignee_ids()).alias("assignee_count"),
        F.array_max("pairs.resolved_at").alias("resolved_at"),
        micros_to_rounded_hours(_covered_micros(F.col("pairs"), clock)).alias(
            "resolution_hours"
        ),
    )
    return (
        latest_per_key(record_metrics, ["id"], ["record_no"])
        .filter("is_closed AND resolved_at IS NOT NULL")
        .drop("record_no", "is_closed")
        .withColumn(
            "sla_met", meets_target(F.col("resolution_hours"), target_hours(policy))
        )
    )


def _filter_non_null_ids(issues: DataFrame) -> DataFrame:
    return ensure_min_parallelism(issues, "record_no").filter("id IS NOT NULL")


def _covered_micros(pairs: Column, clock: BusinessClock) -> Column:
    """Return the business microseconds covered by the pairs, counting overlaps only once."""

    def to_business_interval(pair: Column) -> Column:
        start = clock.reading(pair["created_at"])
        end = clock.reading(pair["resolved_at"])
        return F.struct(start.alias("start"), end.alias("end"))

    def merge_interval(acc: Column, interval: Column) -> Column:
        max_end = F.greatest(acc["reach"], interval["end"])
        added_micros = max_end - F.greatest(acc["reach"], interval["start"])
        return F.struct(
            max_end.alias("reach"), (acc["total"] + added_micros).alias("total")
        )

    valid_pairs = F.filter(pairs, lambda pair: pair["created_at"] < pair["resolved_at"])
    intervals = F.sort_array(F.transform(valid_pairs, to_business_interval))
    return F.aggregate(
        intervals, F.expr("struct(0L AS reach, 0L AS total)"), merge_interval
    )["total"]


def reopenings(issues: DataFrame, clock: BusinessClock) -> DataFrame:
    """Compute reopen rates and rework hours per project and issue type.

    A reopening is a pair that starts after an earlier pair has been resolved.
    """

    def get_earliest_reopen_time(cycle: Column) -> Column:
        just_after_start = cycle["created_at"] + F.expr("INTERVAL 1 MICROSECOND")
        resolved = cycle["resolved_at"]
        return F.when(resolved.isNotNull(), F.greatest(just_after_start, resolved))

    def add_hundredths(acc: Column, cycle: Column) -> Column:
        return acc + hundredths(
            clock.hours_between(cycle["created_at"], cycle["resolved_at"])
        )

    cycles = F.array_distinct(
        F.filter(parsed_pairs(), lambda p: p["created_at"].isNotNull())
    )
    record_metrics = (
        _filter_non_null_ids(issues)
        .withColumn("cycles", cycles)
        .withColumn(
            "first_closed", F.array_min(F.transform("cycles", get_earliest_reopen_time))
        )
        .withColumn(
            "rework",
            F.filter("cycles", lambda c: c["created_at"] >= F.col("first_closed")),
        )
        .select(
            "id",
            "record_no",
            "project",
            "issue_type",
            F.array_size("cycles").alias("cycle_count"),
            F.array_size("rework").alias("reopenings"),
            F.aggregate("rework", F.lit(0).cast("long"), add_hundredths).alias(
                "hundredths"
            ),
        )
    )
    reopened_count = F.expr("count_if(reopenings > 0)")
    return (
        latest_per_key(record_metrics, ["id"], ["record_no"])
        .filter("cycle_count > 0")
        .groupBy("project", "issue_type")
        .agg(
            F.count("*").alias("issue_count"),
            reopened_count.alias("reopened_count"),
            F.sum("reopenings").alias("reopening_count"),
            percent(reopened_count, F.count("*")).alias("reopen_pct"),
            (F.sum("hundredths") / 100).alias("rework_hours"),
        )
    )
