"""SLA breach reports: largest overruns, hotspots and streaks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dueline.functions.arithmetic import round2
from dueline.operators.ordered import (
    Rank,
    RunningSum,
    has_skewed_group,
    with_window_measures,
    top_per_group,
)
from dueline.workspace import checkpoint, checkpoint_and_measure

TOP_BREACHES_PER_PROJECT = 10
MIN_STREAK_LENGTH = 3
MIN_HOTSPOT_SHARE = 0.002


def _filter_breaches(gold: DataFrame) -> DataFrame:
    return gold.filter("resolution_hours > sla_expected_hours")


def worst(gold: DataFrame, top_n: int = TOP_BREACHES_PER_PROJECT) -> DataFrame:
    """Return each project's ``top_n`` largest SLA overruns, deduplicated by issue."""
    overruns = (
        _filter_breaches(gold)
        .filter("id IS NOT NULL")
        .withColumn(
            "overrun_hours", round2(F.expr("resolution_hours - sla_expected_hours"))
        )
    )
    detail_cols = ["priority", "resolved_at", "resolution_hours", "overrun_hours"]
    sort_key = F.struct(-F.col("overrun_hours"), "resolved_at", "sla_expected_hours")
    per_issue = (
        overruns.groupBy("project", "id")
        .agg(F.min_by(F.struct(*detail_cols), sort_key).alias("worst"))
        .select("project", "id", "worst.*")
    )
    order_by = [F.desc("overrun_hours"), "id"]
    ranked = top_per_group(per_issue, ["project"], order_by, top_n, "breach_rank")
    return ranked.select("project", "breach_rank", "id", *detail_cols)


def find_hotspots(gold: DataFrame, min_share: float = MIN_HOTSPOT_SHARE) -> DataFrame:
    """Find the project and assignee combinations with at least ``min_share`` of all breaches.

    Partial aggregation before the shuffle makes exact counts cheap, so ``breach_estimate`` is
    exact.
    """
    breach_counts, totals = checkpoint_and_measure(
        _filter_breaches(gold).groupBy("project", "assignee_id").count(),
        breaches=F.sum("count"),
    )
    return breach_counts.select(
        "project",
        "assignee_id",
        F.col("count").alias("breach_estimate"),
        F.lit(totals["breaches"]).cast("long").alias("total_breaches"),
    ).filter(F.expr("breach_estimate / total_breaches") >= min_share)


def find_streaks(gold: DataFrame, min_length: int = MIN_STREAK_LENGTH) -> DataFrame:
    """Find each analyst's streaks of at least ``min_length`` consecutive SLA breaches."""
    resolutions = checkpoint(
        gold.dropna(subset=["assignee_id", "id", "sla_expected_hours"])
        .groupBy("assignee_id", "id", "resolved_at")
        .agg(F.bool_and("sla_met").alias("met"))
    )
    keys = ["assignee_id"]
    is_skewed = has_skewed_group(resolutions, keys)
    # Gaps and islands: the running count of met targets uniquely identifies each streak.
    running_met_count = RunningSum(F.col("met").cast("int"))
    streaks = (
        with_window_measures(
            resolutions,
            keys,
            ["resolved_at", "id"],
            sliced=is_skewed,
            run=running_met_count,
        )
        .filter("NOT met")
        .groupBy("assignee_id", "run")
        .agg(
            F.count("*").alias("streak_length"),
            F.min("resolved_at").alias("first_resolved_at"),
            F.max("resolved_at").alias("last_resolved_at"),
        )
        .filter(F.col("streak_length") >= min_length)
    )
    return with_window_measures(
        streaks, keys, ["run"], sliced=is_skewed, streak_no=Rank()
    ).select(
        "assignee_id",
        "streak_no",
        "streak_length",
        "first_resolved_at",
        "last_resolved_at",
    )
