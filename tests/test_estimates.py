"""Test sketches, sampling and iterative algorithms against brute-force results on the same rows."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dueline.analytics import durations, flow
from dueline.analytics import queries as analytics
from dueline.quality import issues
from dueline.quality.queries import audit_sample
from dueline.sources.schemas import ISSUES, ROW_KEY
from dueline.tracker import Tracker
from tests.builders import collect_multiset, make_df, number_records, record
from tests.comparison import gold_rows, group_rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(estimates, values):
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        assert estimate in values
        assert (values < estimate).mean() <= quantile + 0.005
        assert (values <= estimate).mean() >= quantile - 0.005


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    groups = group_rows(gold_rows(data_dir), "assignee_id")
    percentiles_df = analytics.approx_assignee_percentiles(spark, data_dir)
    for assignee_id, count, *estimates in percentiles_df.collect():
        hours = np.array(
            [row["resolution_hours"] for row in groups.pop((assignee_id,))]
        )
        assert count == len(hours)
        assert_within_rank_error(estimates, hours)
    assert groups == {}


def test_approx_percentiles_for_group_spanning_many_partitions(spark):
    df = spark.range(0, 300_000, numPartitions=12).selectExpr(
        "'hot' AS assignee_id", "round(exp(3 + randn(1)), 2) AS resolution_hours"
    )
    estimates = durations.compute_approx_percentiles(df).first()[2:]
    assert_within_rank_error(estimates, df.toArrow()["resolution_hours"].to_numpy())


def test_distinct_counts_are_exact_below_sketch_capacity(spark, data_dir):
    rows = [
        {**row, "period": row["resolved_at"].strftime(pattern)}
        for row in gold_rows(data_dir)
        for pattern in ("%Y-%m", "%Y", "all")
    ]
    expected = {
        (
            *key,
            len(group),
            *(len({r[c] for r in group} - {None}) for c in ("id", "assignee_id")),
        ): 1
        for key, group in group_rows(rows, "project", "period").items()
    }
    assert (
        collect_multiset(analytics.approx_distinct_issues(spark, data_dir)) == expected
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    issues_df = make_df(spark, ISSUES, number_records(record("T"))).withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(60_000)).cast("array<string>"))
    )
    estimates, estimates_with_duplicates = (
        {row.issue_estimate for row in flow.estimate_distinct_activity(df).collect()}
        for df in (issues_df, issues_df.union(issues_df).repartition(7))
    )
    assert estimates == estimates_with_duplicates
    assert list(estimates) == [pytest.approx(60_000, rel=0.04)]


def sigma_clip(hours):
    """Drop values above mean + 3 standard deviations until convergence, using exact arithmetic."""
    values = [round(value * 100) for value in hours]
    while len(values) > 1:
        mean = Fraction(sum(values), len(values))
        variance = (sum(x * x for x in values) - len(values) * mean**2) / (
            len(values) - 1
        )
        inliers = [x for x in values if x <= mean or (x - mean) ** 2 <= 9 * variance]
        if inliers == values:
            mean, stddev = float(mean) / 100, math.sqrt(variance) / 100
            stats = (len(hours), len(values), mean, stddev, mean + 3 * stddev)
            return pytest.approx(stats, rel=1e-12)
        values = inliers
    return len(hours), 1, values[0] / 100, None, None


def test_outlier_limits_match_iterative_sigma_clipping(spark, data_dir):
    rows_with_start = [row for row in gold_rows(data_dir) if row["created_at"]]
    rows = [row for row in rows_with_start if row["created_at"] < row["resolved_at"]]
    actual = analytics.resolution_outlier_limits(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        key: sigma_clip([row["resolution_hours"] for row in group])
        for key, group in group_rows(rows, "priority", "issue_type").items()
    }


def test_outlier_limits_handle_edge_cases(spark):
    groups = {
        "one removal after another": [1.0] * 40
        + [2.0**power for power in range(1, 21)],
        "exactly at the limit": [0.0] * 9 + [1.0, 10.0],
        "all equal and large": [1234567.89] * 50,
        "single": [5.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    gold_df = make_df(
        spark, {"key": "string", "resolution_hours": "double"}, rows
    ).selectExpr(
        "*", "timestamp_seconds(0) AS created_at", "timestamp_seconds(1) AS resolved_at"
    )
    actual = {
        row[0]: row[1:]
        for row in durations.compute_outlier_limits(gold_df, ["key"]).collect()
    }
    assert actual == {key: sigma_clip(hours) for key, hours in groups.items()}
    assert actual["exactly at the limit"][1] == 11


def test_audit_sample_is_unbiased_within_each_stratum(spark, data_dir):
    strata = group_rows(gold_rows(data_dir), "priority", "sla_met")
    samples = group_rows(
        audit_sample(spark, data_dir).toArrow().to_pylist(), "priority", "sla_met"
    )
    assert samples.keys() == strata.keys()
    for key, rows in strata.items():
        sample, sample_size = samples[key], min(50, len(rows))
        sampled_keys = group_rows(sample, *ROW_KEY, "id", "resolution_hours").keys()
        assert len(sampled_keys) == sample_size
        assert (
            sampled_keys <= group_rows(rows, *ROW_KEY, "id", "resolution_hours").keys()
        )
        assert sorted(row["draw_no"] for row in sample) == list(
            range(1, sample_size + 1)
        )
        weights = group_rows(sample, "stratum_rows", "sample_weight")
        assert list(weights) == [(len(rows), len(rows) / sample_size)]
        if len(rows) > sample_size:
            record_nos = pd.Series([row["record_no"] for row in rows])
            assert (
                0.3
                < np.mean([(record_nos <= row["record_no"]).mean() for row in sample])
                < 0.7
            )


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, small_dir):
    gold_df = Tracker(spark, small_dir).gold
    sample = collect_multiset(issues.stratified_sample(gold_df))
    assert collect_multiset(issues.stratified_sample(gold_df.repartition(5))) == sample
    assert collect_multiset(issues.stratified_sample(gold_df, seed=1)) != sample
