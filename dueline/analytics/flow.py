"""Issue flow metrics: arrivals, backlog and throughput."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dueline.functions.arithmetic import clamp
from dueline.functions.business_clock import BusinessClock
from dueline.functions.dates import MICROS_PER_HOUR
from dueline.operators.rows import task_group_key
from dueline.operators.scoring import is_closed, with_deadline
from dueline.operators.unnest import unnest, unnest_pairs
from dueline.policy import STANDARD_POLICY, SlaPolicy

# A sketch keeps the 2**13 smallest hashes: exact up to that cardinality, about 1.1% error above it.
HLL_LG_CONFIG_K = 13


def compute_daily_backlog(
    issues: DataFrame,
    clock: BusinessClock,
    start_date: date,
    end_date: date,
    policy: SlaPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Count each project's opened, resolved, open and overdue pairs for every day in a range.

    Each pair is converted to count deltas, which are accumulated over the calendar, so the cost
    per pair does not depend on how long it stays open.
    """
    day_count = (end_date - start_date).days + 1

    def to_day_offset(timestamp_col: str) -> Column:
        """Return the day offset: -1 if before the range, ``day_count`` if after it or null."""
        offset = F.coalesce(
            F.date_diff(timestamp_col, F.lit(start_date)), F.lit(day_count)
        )
        return clamp(offset, -1, day_count)

    pairs = unnest_pairs(issues).filter(
        "coalesce(resolved_at, created_at) >= created_at"
    )
    day_offsets = with_deadline(pairs, clock, policy).select(
        "project",
        to_day_offset("created_at").alias("created"),
        to_day_offset("due_at").alias("due"),
        to_day_offset("resolved_at").alias("resolved"),
    )
    deltas = day_offsets.selectExpr(
        "project",
        """stack(3, created,  1, 0, 0,
                    due,      0, 0, int(due < resolved),
                    resolved, 0, 1, -int(due < resolved)) AS (day, opened, closed, overdue)""",
    )
    metrics = ("opened", "closed", "overdue")
    daily_deltas = deltas.groupBy("project", "day").agg(
        F.struct(*(F.sum(metric).alias(metric) for metric in metrics)).alias("change")
    )
    # The collected map is bounded: a project has at most one entry per day of the range.
    calendar = (
        daily_deltas.groupBy("project")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "change"))).alias(
                "changes"
            )
        )
        .selectExpr("*", f"explode(sequence(-1, {day_count - 1})) AS day")
        .selectExpr(
            "project",
            "day",
            *(f"coalesce(changes[day].{m}, 0) AS {m}" for m in metrics),
        )
    )
    running_window = Window.partitionBy("project").orderBy("day")
    return calendar.select(
        "project",
        F.date_add(F.lit(start_date), "day").alias("backlog_date"),
        F.col("opened").alias("opened_count"),
        F.col("closed").alias("resolved_count"),
        F.sum(F.expr("opened - closed")).over(running_window).alias("open_count"),
        F.sum("overdue").over(running_window).alias("overdue_count"),
    ).filter(F.col("backlog_date") >= start_date)


def aggregate_arrivals_by_hour(issues: DataFrame, clock: BusinessClock) -> DataFrame:
    """Count arrivals by weekday and hour, with the average wait until business hours start."""
    created = F.col("created_at")
    wait_micros = F.unix_micros(clock.leaves(F.col("reading"))) - F.unix_micros(created)
    return (
        unnest_pairs(issues, ["created_at"])
        .filter(created.isNotNull())
        .withColumn("reading", clock.reading(created))
        .withColumn("wait", wait_micros)
        .groupBy(
            (F.weekday(created) + 1).alias("iso_weekday"),
            F.hour(created).alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("arrival_count"),
            F.expr("count_if(wait > 0) AS off_hours_count"),
            (F.avg("wait") / MICROS_PER_HOUR).alias("avg_wait_hours"),
        )
    )


def estimate_distinct_activity(
    issues: DataFrame, policy: SlaPolicy = STANDARD_POLICY
) -> DataFrame:
    """Estimate distinct Gold issues and analysts per project by month, by year and overall.

    Sketches are built once per month and task group, then merged for each period. A theta sketch
    depends only on the set of values, so duplicates and partitioning do not affect the estimate.
    """
    closed = issues.filter(is_closed(policy))
    resolved = unnest(closed, ["resolved_at"]).filter("resolved_at IS NOT NULL")
    metrics = {"issue_estimate": "id", "analyst_estimate": "assignee_id"}

    def build_sketch(column: str) -> Column:
        # Hash the values first, because the sketch would otherwise skip empty strings.
        return F.theta_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), HLL_LG_CONFIG_K
        )

    def estimate(sketch_col: str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, HLL_LG_CONFIG_K))

    keyed = resolved.withColumns(
        {"month": F.trunc("resolved_at", "month"), "tasks": task_group_key()}
    )
    monthly_sketches = keyed.groupBy("project", "month", "tasks").agg(
        F.count("*").alias("rows"),
        *(build_sketch(column).alias(name) for name, column in metrics.items()),
    )
    labels = [
        F.date_format("month", "yyyy-MM"),
        F.date_format("month", "yyyy"),
        F.lit("all"),
    ]
    return (
        monthly_sketches.withColumn("period_label", F.explode(F.array(*labels)))
        .groupBy("project", "period_label")
        .agg(
            F.sum("rows").alias("row_count"),
            *(estimate(name).alias(name) for name in metrics),
        )
    )
