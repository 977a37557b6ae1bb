"""Named queries that run the models on a directory of tracker tables.

Predictive queries return predictions alongside actual outcomes for held-out rows, so accuracy can
be evaluated directly from the result.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dueline.functions.dates import timestamp_literal
from dueline.models import effects, intake, segments
from dueline.models.outcomes import BreachRiskModel, ResolutionHoursModel
from dueline.models.priorities import PriorityModel
from dueline.operators.scoring import score
from dueline.operators.unnest import unnest
from dueline.sources.schemas import ROW_KEY
from dueline.tracker import Tracker

TRAINING_CUTOFF = datetime(2026, 1, 1, tzinfo=UTC)
FORECAST_START = date(2026, 6, 1)
HOLDOUT_MODULUS = 5


def breach_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the SLA breach probability for each issue created since the cutoff."""
    train_df, test_df = _split_at_cutoff(Tracker(spark, data_dir), cutoff)
    predictions = BreachRiskModel.fit(train_df).predict(
        test_df.filter("sla_expected_hours IS NOT NULL")
    )
    breached = _outcome_if_resolved(~F.col("sla_met")).alias("breached")
    return predictions.select(*ROW_KEY, "id", breached, "breach_probability")


def resolution_hours_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict median and upper-quantile resolution hours for issues created since the cutoff."""
    train_df, test_df = _split_at_cutoff(Tracker(spark, data_dir), cutoff)
    predictions = ResolutionHoursModel.fit(train_df).predict(test_df)
    actual_hours = _outcome_if_resolved(F.col("resolution_hours")).alias("actual_hours")
    return predictions.select(
        *ROW_KEY, "id", actual_hours, "predicted_hours", "upper_hours"
    )


def priority_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest priorities for records with a missing or unknown priority and for a 20% holdout."""
    tracker = Tracker(spark, data_dir)
    priorities = tracker.policy.priorities
    is_labelled = F.coalesce(F.col("priority").isin(priorities), F.lit(False))
    records = tracker.issues.withColumn(
        "is_holdout", is_labelled & (F.col("record_no") % HOLDOUT_MODULUS == 0)
    )
    model = PriorityModel.fit(records.filter("NOT is_holdout"), priorities)
    return model.predict(records.filter(F.col("is_holdout") | ~is_labelled)).select(
        "record_no", "is_holdout", "priority", "suggested_priority", "confidence"
    )


def analyst_adjusted_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each analyst's speed, controlling for project, priority and issue type."""
    return effects.estimate_adjusted_speed(Tracker(spark, data_dir).gold)


def intake_forecast(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_START
) -> DataFrame:
    """Forecast daily new issues per project over four weeks, for staff planning."""
    tracker = Tracker(spark, data_dir)
    return intake.forecast(tracker.issues, tracker.clock, start_date)


def _split_at_cutoff(tracker: Tracker, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Return gold rows resolved before the cutoff, and all rows created since, resolved or not."""
    train_df = tracker.gold.filter(F.col("resolved_at") < timestamp_literal(cutoff))
    test_df = unnest(tracker.issues).filter(
        F.col("created_at") >= timestamp_literal(cutoff)
    )
    return train_df, score(test_df, tracker.clock, tracker.policy)


def _outcome_if_resolved(outcome: Column) -> Column:
    return F.when(F.col("resolved_at") > F.col("created_at"), outcome)
