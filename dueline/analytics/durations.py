"""Resolution time distributions: percentiles, outlier limits and survival curves.

Hours have two decimal places, so the exact methods operate on a histogram. Its size is bounded
by the number of distinct values, regardless of group size.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dueline.functions.arithmetic import hundredths, to_wide_integer
from dueline.functions.business_clock import BusinessClock
from dueline.functions.dates import timestamp_literal
from dueline.operators.percentiles import percentiles
from dueline.operators.rows import latest_per_key
from dueline.operators.unnest import unnest_pairs
from dueline.policy import STANDARD_POLICY, SlaPolicy

ISSUE_GROUP_KEYS = ("priority", "issue_type")
EXACT_PERCENTILES = {
    "p50_hours": 0.5,
    "p90_hours": 0.9,
    "p95_hours": 0.95,
    "p99_hours": 0.99,
}
APPROX_PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
OUTLIER_DEVIATIONS = 3


def _build_histogram(gold: DataFrame, keys: Sequence[str]) -> DataFrame:
    value = hundredths(F.col("resolution_hours")).alias("value")
    return gold.groupBy(*keys, value).agg(F.count("*").alias("frequency"))


def compute_exact_percentiles(
    gold: DataFrame, keys: Sequence[str] = ISSUE_GROUP_KEYS
) -> DataFrame:
    """Compute the median, tail percentiles and maximum of each group's resolution hours."""
    stats = percentiles(
        _build_histogram(gold, keys),
        keys,
        EXACT_PERCENTILES,
        F.sum("frequency").alias("row_count"),
        F.max("value").alias("max_hours"),
        sliced=False,
    )
    hour_exprs = (
        f"{name} / 100 AS {name}" for name in (*EXACT_PERCENTILES, "max_hours")
    )
    return stats.selectExpr(*keys, "row_count", *hour_exprs)


def compute_approx_percentiles(
    gold: DataFrame, keys: Sequence[str] = ("assignee_id",)
) -> DataFrame:
    """Compute nearest-rank percentiles of each group's resolution hours.

    Each group's histogram serves as its sketch. It has no rank error, and counts are merged per
    value, so no single task has to merge partial results from all the others.
    """
    window = Window.partitionBy(*keys)
    cdf = F.sum("frequency").over(window.orderBy("value")) / F.sum("frequency").over(
        window
    )
    percentile_aggs = (
        (F.min(F.when(F.col("within") >= quantile, F.col("value"))) / 100).alias(name)
        for name, quantile in APPROX_PERCENTILES.items()
    )
    histogram = _build_histogram(gold, keys).withColumn("within", cdf)
    return histogram.groupBy(*keys).agg(
        F.sum("frequency").alias("row_count"), *percentile_aggs
    )


def compute_outlier_limits(
    gold: DataFrame, keys: Sequence[str] = ISSUE_GROUP_KEYS
) -> DataFrame:
    """Compute each group's outlier limit by sigma clipping hours above mean + 3 stddev.

    No iteration is needed. Each removal lowers both the mean and the standard deviation, so the
    limit only decreases. Clipping converges at the largest value that is within the limit computed
    from all values up to and including it. Running sums give that limit for every value at once.
    """
    value = F.col("value")
    frequency = F.col("frequency")
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy("value")
    prefix_sums = _build_histogram(
        gold.filter("created_at < resolved_at"), keys
    ).select(
        *keys,
        "value",
        F.sum(frequency).over(group_window).alias("row_count"),
        F.sum(frequency).over(running_window).alias("n"),
        F.sum(to_wide_integer(value) * frequency).over(running_window).alias("total"),
        F.sum(to_wide_integer(value * value) * frequency)
        .over(running_window)
        .alias("squares"),
    )
    # Center the exact sums on each prefix's maximum to avoid catastrophic cancellation.
    centered = prefix_sums.selectExpr(
        "* EXCEPT (total, squares)",
        "double(n * CAST(value AS decimal(19, 0)) - total) AS gaps",
        "double(squares - 2 * value * total + n * CAST(value * value AS decimal(19, 0))) AS gaps2",
    )
    within_limit = (
        f"gaps * gaps * ({OUTLIER_DEVIATIONS**2 + 1} * n - 1)"
        f" <= gaps2 * {OUTLIER_DEVIATIONS**2} * n * n"
    )
    return latest_per_key(centered.filter(within_limit), keys, ["value"]).selectExpr(
        *keys,
        "row_count",
        "n AS kept_count",
        "(value - gaps / n) / 100 AS mean_hours",
        "sqrt(try_divide(gaps2 - gaps * gaps / n, n - 1)) / 100 AS std_hours",
        f"mean_hours + {OUTLIER_DEVIATIONS} * std_hours AS limit_hours",
    )


def estimate_survival_curve(
    issues: DataFrame,
    clock: BusinessClock,
    as_of: datetime,
    policy: SlaPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the fraction unresolved after each business hour.

    Pairs that were unresolved at ``as_of`` are right-censored, so they stay in the risk set for
    their observed duration.
    """
    cutoff = timestamp_literal(as_of)
    created = F.col("created_at")
    pairs = unnest_pairs(issues.filter(F.col("priority").isin(policy.priorities)))
    observations = pairs.filter(created < cutoff).select(
        "priority",
        F.ceil(clock.hours_between(created, F.least("resolved_at", cutoff))).alias(
            "business_hour"
        ),
        F.coalesce(F.col("resolved_at") <= cutoff, F.lit(False)).alias("is_resolved"),
    )
    hourly_counts = observations.groupBy("priority", "business_hour").agg(
        F.expr("count_if(is_resolved) AS resolved_count"),
        F.expr("count_if(NOT is_resolved) AS censored_count"),
    )
    priority_window = Window.partitionBy("priority")
    exit_count = F.expr("resolved_count + censored_count")
    at_risk = F.sum(exit_count).over(priority_window.orderBy(F.desc("business_hour")))
    survival_prob = F.product(F.expr("1 - resolved_count / at_risk"))
    return hourly_counts.withColumn("at_risk", at_risk).select(
        "priority",
        "business_hour",
        "at_risk",
        "resolved_count",
        "censored_count",
        survival_prob.over(priority_window.orderBy("business_hour")).alias(
            "unresolved_share"
        ),
    )
