"""SLA compliance over time, across dimensions and under alternative policies."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dueline.functions.arithmetic import hundredths, percent
from dueline.functions.business_clock import BusinessClock
from dueline.policy import STANDARD_POLICY, SlaPolicy

ROLLING_DAYS = 28
COMPLIANCE_GOAL_PCT = 90
CUBE_DIMENSIONS = ("project", "priority", "issue_type")
# Simulation scenarios: working windows as (start hour, end hour) and targets in business hours.
SCENARIO_WINDOWS = ((8, 18), (9, 17), (6, 22))
SCENARIO_TARGETS = range(8, 241, 8)

_ADDITIVE_METRICS = ("row_count", "met_count", "total_hundredths")


def build_additive_metrics() -> list[Column]:
    """Build additive aggregates of scored rows: row count, met count and hundredths of an hour."""
    aggs = (
        F.count("*"),
        F.count_if("sla_met"),
        F.sum(hundredths(F.col("resolution_hours"))),
    )
    return [agg.alias(name) for agg, name in zip(aggs, _ADDITIVE_METRICS, strict=True)]


def _sum_additive_metrics() -> list[Column]:
    return [F.sum(name).alias(name) for name in _ADDITIVE_METRICS]


def build_rate_metrics() -> list[Column]:
    """Derive unrounded ``compliance_pct`` and ``avg_hours`` from :func:`build_additive_metrics`."""
    return [
        percent(F.col("met_count"), F.col("row_count")).alias("compliance_pct"),
        F.expr("total_hundredths / row_count / 100 AS avg_hours"),
    ]


def month_start() -> Column:
    """Return the first day of the month in which a row was resolved."""
    return F.trunc("resolved_at", "month").alias("month_start")


def compute_monthly_compliance(gold: DataFrame) -> DataFrame:
    """Compute monthly, previous-month and year-to-date compliance per project and priority."""
    keys = ["project", "priority"]
    monthly = (
        gold.filter("priority IS NOT NULL")
        .groupBy(*keys, month_start())
        .agg(*build_additive_metrics())
    )

    month_window = Window.partitionBy(*keys).orderBy("month_start")
    ytd_window = Window.partitionBy(*keys, F.year("month_start")).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    previous_pct = F.lag(percent(F.col("met_count"), F.col("row_count"))).over(
        month_window
    )
    ytd_pct = percent(
        F.sum("met_count").over(ytd_window), F.sum("row_count").over(ytd_window)
    )
    return monthly.select(
        *keys,
        "month_start",
        "row_count",
        *build_rate_metrics(),
        F.when(is_consecutive, previous_pct).alias("previous_pct"),
        ytd_pct.alias("year_to_date_pct"),
    )


def compute_rolling_compliance(gold: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Compute each project's compliance over the trailing ``days``, for every non-empty window."""
    daily = gold.groupBy("project", F.to_date("resolved_at").alias("day")).agg(
        *build_additive_metrics()
    )
    window_end = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    return (
        daily.withColumn("window_end", window_end)
        .groupBy("project", "window_end")
        .agg(*_sum_additive_metrics())
        .select(
            "project", "window_end", "row_count", "met_count", *build_rate_metrics()
        )
    )


def cube(gold: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS) -> DataFrame:
    """Compute compliance and exact distinct issue counts for every grouping set of ``dimensions``.

    ``rollup_level`` is a bitmask of the rolled-up dimensions. The last dimension is the lowest bit.

    A plain cube would shuffle every id once per grouping set. Nearly all ids occur in a single
    cell and can be pre-aggregated, so only ids that span multiple cells are passed to the cube.
    """
    per_issue = gold.groupBy(*dimensions, "id").agg(*build_additive_metrics())
    in_one_cell = F.count("*").over(Window.partitionBy("id")) == 1
    cells = (
        per_issue.withColumn("in_one_cell", in_one_cell)
        .groupBy(*dimensions, F.expr("if(in_one_cell, NULL, id) AS spread_id"))
        .agg(
            *_sum_additive_metrics(),
            F.expr("count_if(in_one_cell AND id IS NOT NULL) AS local_ids"),
        )
    )
    return (
        cells.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            F.expr("sum(local_ids) + count(DISTINCT spread_id) AS distinct_issues"),
            *_sum_additive_metrics(),
        )
        .select(
            "rollup_level",
            *dimensions,
            "row_count",
            "distinct_issues",
            "met_count",
            *build_rate_metrics(),
        )
    )


def simulate_policies(
    gold: DataFrame,
    clock: BusinessClock,
    windows: Sequence[tuple[int, int]] = SCENARIO_WINDOWS,
    targets: Sequence[int] = SCENARIO_TARGETS,
    policy: SlaPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Simulate each priority's compliance for every combination of working window and target.

    A single pass computes durations under all windows and builds a histogram of whole hours. The
    targets are then applied to the histogram instead of to individual rows.
    """

    def evaluate_window(start_hour: int, end_hour: int) -> Column:
        scenario_clock = replace(clock, start_hour=start_hour, end_hour=end_hour)
        hours = scenario_clock.hours_between(F.col("created_at"), F.col("resolved_at"))
        return F.struct(
            F.lit(start_hour).alias("work_start_hour"),
            F.lit(end_hour).alias("work_end_hour"),
            F.least(F.ceil(hours), F.lit(max(targets) + 1)).alias("hours_needed"),
        )

    scenario_keys = ["priority", "work_start_hour", "work_end_hour"]
    histogram = (
        gold.filter(F.col("priority").isin(policy.priorities))
        .select(
            "priority",
            F.array(*(evaluate_window(*window) for window in windows)).alias("trials"),
        )
        .select("priority", F.inline_outer("trials"))
        .groupBy(*scenario_keys, "hours_needed")
        .count()
    )
    return (
        histogram.withColumn("target_hours", F.explode(F.lit(list(targets))))
        .groupBy(*scenario_keys, "target_hours")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(if(hours_needed <= target_hours, count, 0)) AS met_count"),
        )
        .withColumn("compliance_pct", percent(F.col("met_count"), F.col("row_count")))
    )


def compute_attainable_targets(
    gold: DataFrame, goal_pct: float = COMPLIANCE_GOAL_PCT
) -> DataFrame:
    """Compute the lowest whole-hour target met by ``goal_pct`` of rows, per project and priority.

    Rows without a start before their end are excluded, because their 0 hours are not meaningful.
    """
    keys = ["project", "priority", "sla_expected_hours"]
    histogram = (
        gold.filter("sla_expected_hours IS NOT NULL AND created_at < resolved_at")
        .groupBy(*keys, F.ceil("resolution_hours").alias("hours"))
        .agg(F.count("*").alias("rows"), F.count_if("sla_met").alias("met"))
    )
    window = Window.partitionBy(*keys)
    cumulative_pct = percent(
        F.sum("rows").over(window.orderBy("hours")), F.sum("rows").over(window)
    )
    return (
        histogram.withColumn("is_enough", cumulative_pct >= goal_pct)
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("row_count"),
            percent(F.sum("met"), F.sum("rows")).alias("compliance_pct"),
            F.expr("min(if(is_enough, hours, NULL)) AS attainable_hours"),
        )
    )
