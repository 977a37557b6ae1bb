"""Evaluate the models on holdout data or against an exact solution."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from dueline import BusinessClock
from dueline.catalog import get_reference_sql
from dueline.models import intake, outcomes, queries
from dueline.models.priorities import PriorityModel
from dueline.models.segments import segment_analysts
from dueline.sources.schemas import ISSUES, ROW_KEY
from tests.builders import make_df, number_records, pair, record, collect_tuples
from tests.comparison import assert_same_rows, gold_rows, run_sql

CUTOFF = datetime(2026, 1, 1)
NEW_ROWS_SQL = f"""
    SELECT record_no, assignee_pos, pair_pos, flat.id, flat.priority,
        CASE WHEN flat.created_at < flat.resolved_at THEN NOT sla_met END AS breached,
        CASE WHEN flat.created_at < flat.resolved_at THEN resolution_hours END AS actual_hours
    FROM ({get_reference_sql("issue_rows")}) AS flat
    LEFT JOIN ({get_reference_sql("silver_rows")}) USING (record_no, assignee_pos, pair_pos)
    WHERE flat.created_at >= '{CUTOFF}'
"""


def positive_duration_gold(data_dir):
    gold = pd.DataFrame(gold_rows(data_dir))
    return gold[gold.created_at < gold.resolved_at]


def training_rows(data_dir):
    gold = positive_duration_gold(data_dir)
    return gold[gold.resolved_at < CUTOFF]


def test_breach_risk_meets_auc_threshold_and_beats_base_rate(spark, medium_dir):
    labelled = (
        queries.breach_risk_model(spark, medium_dir)
        .dropna(subset="breached")
        .toPandas()
    )
    n_positive = labelled.breached.sum()
    n_negative = (~labelled.breached).sum()
    rank_sum = labelled.breach_probability.rank()[labelled.breached].sum()
    assert (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= 0.7

    base_rate = (
        1 - training_rows(medium_dir).dropna(subset="sla_expected_hours").sla_met.mean()
    )
    brier_score = ((labelled.breach_probability - labelled.breached) ** 2).mean()
    assert brier_score < ((base_rate - labelled.breached) ** 2).mean()


def test_resolution_hours_beat_median_baseline_with_calibrated_upper_bound(
    spark, medium_dir
):
    predictions_df = queries.resolution_hours_model(spark, medium_dir)
    priorities = (
        run_sql(NEW_ROWS_SQL, medium_dir).select([*ROW_KEY, "priority"]).to_pandas()
    )
    labelled = predictions_df.dropna(subset="actual_hours").toPandas().merge(priorities)
    by_priority = (
        training_rows(medium_dir).fillna({"priority": "?"}).groupby("priority")
    )
    baseline = labelled.priority.fillna("?").map(by_priority.resolution_hours.median())

    mae = (labelled.predicted_hours - labelled.actual_hours).abs().mean()
    assert mae <= 0.95 * (baseline - labelled.actual_hours).abs().mean()
    assert 0.85 <= (labelled.actual_hours <= labelled.upper_hours).mean() <= 0.95


def test_every_new_edge_case_row_gets_a_prediction(spark, odd_dir):
    risk_df = queries.breach_risk_model(spark, odd_dir)
    rows_with_sla = run_sql(
        f"{NEW_ROWS_SQL} AND flat.priority IN ('High', 'Medium', 'Low')", odd_dir
    )
    valid_df = risk_df.where("breach_probability BETWEEN 0 AND 1").drop(
        "breach_probability"
    )
    assert_same_rows(valid_df, rows_with_sla.select(valid_df.columns))

    hours_df = queries.resolution_hours_model(spark, odd_dir)
    valid_df = hours_df.where("predicted_hours BETWEEN 0 AND upper_hours").select(
        hours_df.columns[:-2]
    )
    assert_same_rows(valid_df, run_sql(NEW_ROWS_SQL, odd_dir).select(valid_df.columns))


def test_models_fit_single_training_row_without_leaking_future_outcomes(spark, tables):
    training_record = record(
        "T-1", timestamps=[pair("2025-12-01T09:00:00Z", "2025-12-01T11:00:00Z")]
    )
    future_breach = record("T-2", timestamps=[pair("2026-01-05", "2026-03-05")])
    data_dir = tables(issues=number_records(training_record, *[future_breach] * 20))
    risks = collect_tuples(
        queries.breach_risk_model(spark, data_dir), "breached", "breach_probability"
    )
    assert risks == [(True, 0.0)] * 20
    hours = collect_tuples(
        queries.resolution_hours_model(spark, data_dir), "predicted_hours"
    )
    assert hours == [(pytest.approx(2),)] * 20


def test_suggested_priorities_beat_majority_class_baseline(spark, medium_dir):
    predictions = queries.priority_suggestion(spark, medium_dir).toPandas()
    records = run_sql("SELECT record_no, priority FROM issues", medium_dir).to_pandas()
    train_mask = records.priority.isin(["High", "Medium", "Low"]) & (
        records.record_no % 5 != 0
    )
    assert sorted(predictions.record_no) == sorted(records.record_no[~train_mask])
    assert predictions.confidence.between(1 / 3, 1).all()

    holdout = predictions[predictions.is_holdout]
    baseline = (holdout.priority == records.priority[train_mask].mode()[0]).mean()
    accuracy = (holdout.priority == holdout.suggested_priority).mean()
    assert accuracy >= baseline + 0.2
    assert holdout.confidence.mean() == pytest.approx(accuracy, abs=0.06)


def test_priority_model_uses_full_summaries_and_handles_missing_class(spark):
    examples = [
        record("T", priority="Low", summary="typo"),
        record("T", summary="outage"),
    ] * 5
    model = PriorityModel.fit(
        make_df(spark, ISSUES, number_records(*examples)), ["High", "Medium", "Low"]
    )
    summaries = ["filler " * 5000 + "TYPO", "filler " * 5000 + "outage", None]
    unlabelled = number_records(*({"summary": summary} for summary in summaries))
    predictions = collect_tuples(
        model.predict(make_df(spark, ISSUES, unlabelled)), "suggested_priority"
    )
    assert predictions[:2] == [("Low",), ("High",)]
    assert predictions[2] in predictions[:2]


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_adjusted_hours_match_closed_form_ridge_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    gold = positive_duration_gold(data_dir).dropna(subset="assignee_id")
    centred = np.log1p(gold.resolution_hours) - np.log1p(gold.resolution_hours).mean()
    analyst_dummies = pd.get_dummies(gold.assignee_id)
    case_dummies = pd.get_dummies(
        list(map(repr, gold[["project", "priority", "issue_type"]].values))
    )
    design = np.hstack([analyst_dummies, case_dummies]).astype(float)
    effects = np.linalg.solve(
        design.T @ design + 20 * np.eye(design.shape[1]), design.T @ centred
    )

    actual = {
        row[0]: row[1:]
        for row in queries.analyst_adjusted_hours(spark, data_dir).collect()
    }
    assert actual == {
        assignee_id: pytest.approx(
            (mask.sum(), np.exp(centred[mask].mean()), np.exp(effect)), rel=1e-6
        )
        for (assignee_id, mask), effect in zip(
            analyst_dummies.items(), effects, strict=False
        )
    }


@pytest.mark.parametrize("distinct_points", [1, 2, 4])
def test_few_distinct_points_get_separate_segments(spark, distinct_points):
    schema = {
        "assignee_id": "string",
        "issues_count": "bigint",
        "median_resolution_hours": "double",
        "sla_compliance_pct": "double",
    }
    workloads = [0] * 300 + [1000, 1001, 1002][: distinct_points - 1]
    rows = [(f"a{index}", count, 0.1, 50.0) for index, count in enumerate(workloads)]
    metrics_df = make_df(spark, schema, rows)
    actual = set(
        collect_tuples(segment_analysts(metrics_df), "segment_no", "issues_count")
    )
    assert actual == set(enumerate(sorted(set(workloads)), start=1))


@pytest.mark.parametrize("crowd", [61, 200])
def test_three_outlier_analysts_get_separate_segments(spark, crowd):
    compliance_rows = [(pct,) for pct in [100.0] * crowd + [0.0, 99.0, 99.99]]
    metrics_df = make_df(
        spark, {"sla_compliance_pct": "double"}, compliance_rows
    ).selectExpr(
        "*",
        "uuid() AS assignee_id",
        "5 AS issues_count",
        "1.0D AS median_resolution_hours",
    )
    actual = set(
        collect_tuples(segment_analysts(metrics_df), "segment_no", "sla_compliance_pct")
    )
    assert actual == {(1, 0.0), (2, 99.0), (3, 99.99), (4, 100.0)}


def test_convergence_failure_is_logged(spark, small_dir, monkeypatch, caplog):
    monkeypatch.setattr(outcomes, "MAX_ITERATIONS", 1)
    queries.breach_risk_model(spark, small_dir)
    assert "did not converge" in caplog.text


def test_intake_forecast_beats_trailing_mean_baseline(spark, medium_dir):
    first_day = date(2026, 6, 1)
    created_dates = run_sql(
        f"""SELECT min(created_at)::DATE AS day FROM ({get_reference_sql("issue_rows")})
            WHERE project IS NOT NULL GROUP BY record_no""",
        medium_dir,
    )
    daily_counts = created_dates.to_pandas().day.value_counts()
    baseline = np.mean(
        [daily_counts.get(first_day - timedelta(lag), 0) for lag in range(1, 29)]
    )

    forecast = queries.intake_forecast(spark, medium_dir).toPandas()
    totals = forecast.groupby("forecast_date")[["actual_count", "forecast_count"]].sum()
    assert len(forecast) == 28 * forecast.project.nunique()
    assert (forecast.forecast_count >= 0).all()
    assert list(totals.actual_count) == [
        daily_counts.get(day, 0) for day in totals.index
    ]
    mae = (totals.forecast_count - totals.actual_count).abs().mean()
    assert mae <= 0.7 * (baseline - totals.actual_count).abs().mean()


def test_intake_forecast_recovers_seasonality_without_lookahead(spark):
    first_day = date(2026, 6, 1)
    clock = BusinessClock(frozenset({date(2026, 5, 1), date(2026, 6, 4)}))

    def get_expected_count(day):
        return 1 if day in clock.holidays else (6, 4, 4, 4, 3, 0, 0)[day.weekday()]

    training_dates = [first_day - timedelta(lag) for lag in range(1, 71)]
    created_dates = [
        day for day in training_dates for _ in range(get_expected_count(day))
    ] + [first_day] * 50
    rows = [
        record("T", timestamps=[pair("junk"), pair(str(day))]) for day in created_dates
    ]
    rows += [
        record("T", project="NEW", timestamps=[pair("2026-06-02")]),
        record("T", project=None),
    ]
    forecast = intake.forecast(
        make_df(spark, ISSUES, number_records(*rows)), clock, first_day, days=7
    )
    forecast_dates = [first_day + timedelta(offset) for offset in range(7)]
    assert collect_tuples(forecast) == [
        ("HELP", day, 50 * (day == first_day), pytest.approx(get_expected_count(day)))
        for day in forecast_dates
    ]
