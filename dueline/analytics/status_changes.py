"""Change feed analytics for the period between an issue's creation and its resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dueline.functions.arithmetic import (
    percent,
    micros_to_rounded_hours,
    to_wide_integer,
)
from dueline.functions.business_clock import BusinessClock
from dueline.functions.dates import MICROS_PER_HOUR
from dueline.operators import timeline
from dueline.operators.rows import latest_per_key
from dueline.operators.scoring import meets_target, resolved_pairs, score, target_hours
from dueline.policy import STANDARD_POLICY, SlaPolicy
from dueline.workspace import checkpoint

PAUSED_STATUS = "Waiting"


def aggregate_hours_by_status(updates: DataFrame, clock: BusinessClock) -> DataFrame:
    """Aggregate business hours by status and priority, up to the feed's latest update."""
    feed_end = updates.agg(F.max("updated_at")).scalar()
    intervals = (
        timeline.with_adjacent_updates(timeline.select_tracked_values(updates))
        .filter("NOT is_deleted")
        .withColumn("until", F.coalesce("next_update_at", feed_end))
        .withColumn("micros", clock.micros_between(F.col("updated_at"), F.col("until")))
    )
    per_issue = intervals.groupBy("id", "status", "priority").agg(
        F.count_if(timeline.is_version_start()).alias("versions"),
        F.sum("micros").alias("micros"),
    )
    total_micros = F.sum(to_wide_integer(F.col("micros"))).cast("double")
    return (
        per_issue.groupBy("status", "priority")
        .agg(
            F.sum("versions").alias("version_count"),
            F.count("*").alias("issue_count"),
            (total_micros / MICROS_PER_HOUR).alias("business_hours"),
        )
        .withColumn("hours_per_issue", F.expr("business_hours / issue_count"))
    )


def count_transitions(updates: DataFrame) -> DataFrame:
    """Count transitions between each pair of statuses, and how many change the lead assignee."""
    transitions = timeline.with_adjacent_updates(
        timeline.select_tracked_values(updates)
    ).filter("NOT (is_deleted OR before.is_deleted OR before.status <=> status)")
    group_cols = [
        F.col("before.status").alias("from_status"),
        F.col("status").alias("to_status"),
    ]
    transition_counts = transitions.groupBy(*group_cols).agg(
        F.count("*").alias("move_count"),
        F.count_distinct("id").alias("issue_count"),
        F.expr(
            "count_if(NOT before.lead_assignee_id <=> lead_assignee_id) AS handover_count"
        ),
    )
    outgoing_total = F.sum("move_count").over(Window.partitionBy("from_status"))
    return transition_counts.withColumn(
        "share_pct", percent(F.col("move_count"), outgoing_total)
    )


def find_sla_met_by_downgrade(
    updates: DataFrame, clock: BusinessClock, policy: SlaPolicy = STANDARD_POLICY
) -> DataFrame:
    """Find resolutions that met their SLA only because the issue's priority was downgraded.

    Reports use an issue's latest priority, so a late downgrade can hide a breach.
    """
    issue_state = F.struct("is_deleted", "project", "priority", "timestamps")
    issues = (
        updates.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.max_by(issue_state, F.struct(*timeline.UPDATE_ORDER)).alias("latest"),
            F.min(target_hours(policy)).alias("tightest_target_hours"),
        )
        .select("id", "tightest_target_hours", "latest.*")
    )
    downgraded_issues = issues.filter(
        ~F.col("is_deleted") & (F.col("tightest_target_hours") < target_hours(policy))
    )
    return (
        score(resolved_pairs(downgraded_issues), clock, policy)
        .filter("sla_met AND resolution_hours > tightest_target_hours")
        .select(
            "id",
            "pair_pos",
            "project",
            "priority",
            "resolution_hours",
            "sla_expected_hours",
            "tightest_target_hours",
        )
    )


def score_excluding_pauses(
    updates: DataFrame,
    clock: BusinessClock,
    policy: SlaPolicy = STANDARD_POLICY,
    paused_status: str = PAUSED_STATUS,
) -> DataFrame:
    """Compute hours and SLA results for each issue's latest update, with and without pauses."""
    keyed_updates = updates.filter("id IS NOT NULL").select(
        "id", *timeline.UPDATE_ORDER, "is_deleted", "priority", "timestamps"
    )
    latest = latest_per_key(keyed_updates, ["id"], timeline.UPDATE_ORDER).filter(
        "NOT is_deleted"
    )
    resolution_intervals = resolved_pairs(latest).select(
        F.struct("id", "pair_pos").alias("pair"),
        "priority",
        clock.reading(F.col("created_at")).alias("start"),
        clock.reading(F.col("resolved_at")).alias("end"),
    )
    resolution_intervals = checkpoint(resolution_intervals)
    # An issue's pauses are disjoint, so their overlaps with a resolution interval can be summed.
    pause_intervals = (
        timeline.with_adjacent_updates(timeline.select_tracked_values(updates))
        .filter(F.col("status") == paused_status)
        .select(
            F.col("id").alias("paused_id"),
            clock.reading(F.col("updated_at")).alias("paused"),
            clock.reading(F.col("next_update_at")).alias("resumed"),
        )
    )
    overlap = F.expr("least(end, resumed) - greatest(start, paused)")
    # Spark can split skewed pause partitions in an inner join with a table, but not in a left join.
    pause_totals = (
        resolution_intervals.join(
            pause_intervals, F.expr("pair.id = paused_id") & (overlap > 0)
        )
        .groupBy("pair")
        .agg(F.sum(overlap).alias("paused"))
    )
    gross_micros = F.expr("end - start")
    target = target_hours(policy)
    net_micros = gross_micros - F.coalesce("paused", F.lit(0))
    return (
        resolution_intervals.join(pause_totals, "pair", "left")
        .select(
            "pair.*",
            "priority",
            micros_to_rounded_hours(F.greatest(gross_micros, F.lit(0))).alias(
                "resolution_hours"
            ),
            micros_to_rounded_hours(F.greatest(net_micros, F.lit(0))).alias(
                "net_hours"
            ),
        )
        .withColumn("sla_met", meets_target(F.col("resolution_hours"), target))
        .withColumn("net_sla_met", meets_target(F.col("net_hours"), target))
    )
