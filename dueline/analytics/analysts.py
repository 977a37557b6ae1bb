"""Analysts: who they are, whom they work with, how much they hold and how they compare."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dueline.analytics.compliance import (
    month_start,
    build_rate_metrics,
    build_additive_metrics,
)
from dueline.functions.arithmetic import (
    fraction_sort_key,
    percent,
    micros_to_rounded_hours,
)
from dueline.functions.business_clock import BusinessClock
from dueline.operators.components import connected_components
from dueline.operators.ordered import (
    Lead,
    GroupSum,
    Rank,
    RunningSum,
    with_window_measures,
)
from dueline.operators.rows import broadcast_if_small, union_all
from dueline.operators.unnest import assignee_ids, unnest_assignees
from dueline.workspace import checkpoint


def build_analyst_directory(issues: DataFrame) -> DataFrame:
    """Each analyst's latest name and email, and how many different ones the records show."""
    mentions = unnest_assignees(issues).filter("assignee_id IS NOT NULL")
    spellings = mentions.groupBy("assignee_id", "assignee_name", "assignee_email").agg(
        # Both positions in one fixed-width number keep this a hash aggregation.
        F.expr(
            "max(CAST(record_no AS decimal(19, 0)) * 2147483648 + assignee_pos) AS last_seen"
        ),
        F.expr(
            "count_if(array_position(assignee.id, assignee_id) = assignee_pos) AS records"
        ),
    )
    latest = (
        F.max_by(name, F.when(F.isnotnull(name), F.col("last_seen"))).alias(name)
        for name in ("assignee_name", "assignee_email")
    )
    return spellings.groupBy("assignee_id").agg(
        *latest,
        F.count_distinct("assignee_name").alias("name_count"),
        F.count_distinct("assignee_email").alias("email_count"),
        F.sum("records").alias("record_count"),
    )


def rank_analysts_monthly(gold: DataFrame) -> DataFrame:
    """Analysts ranked within each project and month, by compliance and then by speed.

    Both are compared as exact fractions. Full ties share a rank and leave a gap after it.
    """
    rows = F.col("row_count")
    standings = checkpoint(
        gold.filter("assignee_id IS NOT NULL")
        .groupBy("project", month_start(), "assignee_id")
        .agg(*build_additive_metrics())
    ).withColumns(
        {
            "missed": fraction_sort_key(rows - F.col("met_count"), rows),
            "mean": fraction_sort_key(F.col("total_hundredths"), rows),
        }
    )
    league = ["project", "month_start"]
    ranked = with_window_measures(
        standings,
        league,
        ["missed", "mean"],
        analyst_rank=Rank(),
        analyst_count=GroupSum(F.lit(1)),
    )
    return ranked.select(
        *league,
        "assignee_id",
        "row_count",
        *build_rate_metrics(),
        "analyst_rank",
        "analyst_count",
    )


def compute_concurrent_load(gold: DataFrame, clock: BusinessClock) -> DataFrame:
    """The most issues that each analyst held at once, and the business hours they held any.

    A sweep over the starts and ends of an analyst's spells gives the number open at every change.
    """
    spells = (
        gold.filter(
            "assignee_id IS NOT NULL AND id IS NOT NULL AND created_at < resolved_at"
        )
        .select("assignee_id", "id", "created_at", "resolved_at")
        .distinct()
    )
    changes = checkpoint(
        spells.selectExpr(
            "assignee_id", "stack(2, created_at, 1, resolved_at, -1) AS (at, step)"
        )
        .groupBy("assignee_id", "at")
        .agg(F.sum("step").alias("change"), F.expr("count_if(step > 0) AS started"))
    )
    at = F.col("at")
    levels = with_window_measures(
        changes, ["assignee_id"], ["at"], open=RunningSum("change"), until=Lead(at)
    )
    busy = F.when(F.col("open") > 0, clock.micros_between(at, F.col("until")))
    return (
        levels.withColumn("busy", busy)
        .groupBy("assignee_id")
        .agg(
            F.sum("started").alias("spell_count"),
            F.max("open").alias("peak_open"),
            F.min_by(at, F.struct(-F.col("open"), at)).alias("peak_at"),
            micros_to_rounded_hours(F.sum("busy")).alias("busy_hours"),
        )
    )


def assign_teams(issues: DataFrame, gold: DataFrame) -> DataFrame:
    """Each analyst's team, made of all who share issues with them directly or through others."""
    # Linking everyone on a record to one of them connects the same people as linking all pairs.
    links = checkpoint(
        issues.select(assignee_ids().alias("ids"))
        .selectExpr("explode_outer(ids) AS assignee_id", "get(ids, 0) AS colleague")
        .filter("assignee_id IS NOT NULL")
        .distinct()
    )
    facts = union_all(
        links.select("assignee_id"),
        connected_components(links).toDF("assignee_id", "team_id"),
        gold.filter("assignee_id IS NOT NULL").select("assignee_id", "sla_met"),
    )
    members = checkpoint(
        facts.groupBy("assignee_id").agg(
            F.coalesce(F.min("team_id"), "assignee_id").alias("team_id"),
            F.count("sla_met").alias("rows"),
            F.count_if("sla_met").alias("met"),
        )
    )
    totals = members.groupBy("team_id").agg(
        F.count("*").alias("team_size"),
        F.sum("rows").alias("team_rows"),
        percent(F.sum("met"), F.sum("rows")).alias("team_compliance_pct"),
    )
    joined = members.join(broadcast_if_small(totals), "team_id")
    return joined.select("assignee_id", *totals.columns)
