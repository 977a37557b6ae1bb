"""Suggest a priority from an issue's summary, type and project."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dueline.operators.rows import compute_once, task_group_key
from dueline.workspace import checkpoint

_NUM_TERM_FEATURES = 2**16
# Smoothing applies to every hash bucket and most are empty, so add-one would dominate small data.
_SMOOTHING = 0.05
_TEMPERATURES = (1, 1.5, 2, 3, 4, 6, 9)


@dataclass(frozen=True)
class PriorityModel:
    """Naive Bayes classifier over hashed tokens, which needs no iterative training.

    Naive Bayes treats correlated words as independent, which makes it overconfident. Its scores
    are calibrated by temperature scaling, with the temperature that best fits the training labels.
    """

    priorities: list[str]
    fitted: NaiveBayesModel | None
    temperature: float = 1

    @classmethod
    def fit(cls, records: DataFrame, priorities: Sequence[str]) -> "PriorityModel":
        """Fit on the records whose priority is in ``priorities``."""
        labelled = records.filter(F.col("priority").isin(list(priorities)))
        classes = sorted(
            row.priority for row in labelled.select("priority").distinct().collect()
        )
        if not classes:
            return cls(list(priorities), None)
        label = F.array_position(F.lit(classes), F.col("priority")).cast("int") - 1
        train_df = _with_features(labelled).withColumn("label", label)
        grouped = train_df.withColumn("tasks", task_group_key()).groupBy(
            "label", "tasks"
        )
        mean_features = grouped.agg(
            Summarizer.mean(F.col("features")).alias("features"),
            F.count("*").alias("weight"),
        )
        model = NaiveBayes(smoothing=_SMOOTHING, weightCol="weight").fit(
            checkpoint(mean_features)
        )

        label_probs = (
            _softmax_probability(F.col("label"), len(classes), value)
            for value in _TEMPERATURES
        )
        log_likelihoods = _with_raw_scores(model, train_df).agg(
            *(F.sum(F.log(p + 1e-9)) for p in label_probs)
        )
        _, temperature = max(zip(log_likelihoods.first(), _TEMPERATURES, strict=True))
        return cls(classes, model, temperature)

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``suggested_priority`` and the model's ``confidence`` in it."""
        if self.fitted is None:
            scored = records
            class_index = F.lit(0)
            confidence = F.lit(1 / len(self.priorities))
        else:
            scored = _with_raw_scores(self.fitted, _with_features(records))
            class_index = F.expr("int(array_position(scores, array_max(scores))) - 1")
            confidence = _softmax_probability(
                class_index, len(self.priorities), self.temperature
            )
        return scored.select(
            *records.columns,
            F.lit(self.priorities)[class_index].alias("suggested_priority"),
            confidence.alias("confidence"),
        )


def _with_raw_scores(model: NaiveBayesModel, features_df: DataFrame) -> DataFrame:
    return compute_once(
        model.transform(features_df), scores=vector_to_array(F.col("rawPrediction"))
    )


def _softmax_probability(
    class_index: Column, num_classes: int, temperature: float
) -> Column:
    scores = F.col("scores")
    odds = (
        F.exp((scores[i] - scores[class_index]) / temperature)
        for i in range(num_classes)
    )
    return 1 / sum(odds)


def _with_features(records: DataFrame) -> DataFrame:
    tokens = F.regexp_extract_all(F.lower("summary"), F.lit(r"[\p{L}\p{N}]+"), 0)
    tags = (F.concat_ws("=", F.lit(name), name) for name in ("issue_type", "project"))
    terms_df = records.withColumn(
        "terms", F.concat(F.coalesce(tokens, F.array()), F.array(*tags))
    )
    # Count each token once per summary so that a pasted log does not outweigh all other records.
    hasher = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_TERM_FEATURES,
        binary=True,
    )
    return hasher.transform(terms_df)
