"""Predict an issue's resolution time and SLA breach risk at creation time.

Both models are linear in the issue's project, type, priority and lead assignee. A ridge penalty
shrinks rare categories towards the mean, and unseen or missing values have no effect.
"""

import logging
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dueline.models.features import NUM_FEATURES, aggregate_training_rows, with_profile
from dueline.workspace import scratch_folder

log = logging.getLogger(__name__)

UPPER_QUANTILE = 0.9
MAX_ITERATIONS = 1000

# Ridge penalties are relative to the summed loss, so regularisation weakens as the data grows.
_RISK_PENALTY = 2.0
_HOURS_PENALTY = 5.0
_SOLVER_PARAMS = {"weightCol": "weight", "standardization": False, "tol": 1e-4}


@dataclass(frozen=True)
class BreachRiskModel:
    """Logistic regression model for the probability of an SLA breach."""

    fitted: PipelineModel | None

    @classmethod
    def fit(
        cls, scored: DataFrame, num_features: int = NUM_FEATURES
    ) -> "BreachRiskModel":
        """Fit on scored rows that have an SLA target and were resolved after creation."""
        valid_df = scored.filter(
            "sla_expected_hours IS NOT NULL AND created_at < resolved_at"
        )
        cells, hasher, row_count = aggregate_training_rows(
            valid_df, ~F.col("sla_met"), num_features, by_label=True
        )
        if row_count == 0:
            return cls(None)
        estimator = LogisticRegression(
            family="binomial", regParam=_RISK_PENALTY / row_count, **_SOLVER_PARAMS
        )
        # A newly fitted model references the session through its training summary, so it cannot
        # always be serialised to executors. Saving and reloading it drops the summary.
        path = scratch_folder(scored.sparkSession, "breach-risk")
        _fit(estimator, cells).save(path)
        return cls(PipelineModel([hasher, LogisticRegressionModel.load(path)]))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``breach_probability``, which is 0.5 if there was no training data."""
        if self.fitted is None:
            return rows.withColumn("breach_probability", F.lit(0.5))
        breach_probability = vector_to_array(F.col("probability"))[1].alias(
            "breach_probability"
        )
        return self.fitted.transform(with_profile(rows)).select(
            *rows.columns, breach_probability
        )


@dataclass(frozen=True)
class ResolutionHoursModel:
    """Model for the median and upper-quantile resolution time, in business hours.

    Log hours are fitted by least squares. The median and 90th percentile of the residuals are
    then added to the prediction to produce the two estimates.
    """

    fitted: PipelineModel | None
    typical_shift: float = 0.0
    cautious_shift: float = 0.0

    @classmethod
    def fit(
        cls, scored: DataFrame, num_features: int = NUM_FEATURES
    ) -> "ResolutionHoursModel":
        """Fit on scored rows that were resolved after creation."""
        valid_df = scored.filter("created_at < resolved_at")
        log_hours = F.log1p("resolution_hours")
        cells, hasher, row_count = aggregate_training_rows(
            valid_df, log_hours, num_features
        )
        if row_count == 0:
            return cls(None)
        estimator = LinearRegression(
            solver="l-bfgs", regParam=_HOURS_PENALTY / row_count, **_SOLVER_PARAMS
        )
        model = PipelineModel([hasher, _fit(estimator, cells)])
        residuals = model.transform(with_profile(valid_df)).select(
            (log_hours - F.col("prediction")).alias("residual")
        )
        return cls(
            model, *residuals.approxQuantile("residual", [0.5, UPPER_QUANTILE], 0.001)
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_hours`` and ``upper_hours``. Both are 0 if there was no training data."""
        if self.fitted is None:
            predictions = rows.withColumn("prediction", F.lit(0.0))
        else:
            predictions = self.fitted.transform(with_profile(rows))
        shifts = {
            "predicted_hours": self.typical_shift,
            "upper_hours": self.cautious_shift,
        }
        hours_cols = (
            F.greatest(F.expm1(F.col("prediction") + shift), F.lit(0.0)).alias(name)
            for name, shift in shifts.items()
        )
        return predictions.select(*rows.columns, *hours_cols)


def _fit(estimator: Estimator, cells: DataFrame) -> Model:
    model = estimator.setMaxIter(MAX_ITERATIONS).fit(cells)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning(
            "%s did not converge in %d iterations",
            type(estimator).__name__,
            MAX_ITERATIONS,
        )
    return model
