"""Spark ML features built from the attributes known when an issue is created."""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dueline.workspace import checkpoint_and_measure

# The lead assignee drives an issue's resolution time, so all of its rows use the lead as a feature.
PROFILE_COLUMNS = ["project", "issue_type", "priority", "lead_assignee_id"]

# Number of hash buckets, regardless of data size. With 12,000 analysts, about one in twenty
# collides with another value and therefore shares its coefficient.
NUM_FEATURES = 2**18


def with_profile(df: DataFrame) -> DataFrame:
    """Add the derived columns required by ``PROFILE_COLUMNS``."""
    return df.withColumn("lead_assignee_id", F.get("assignee.id", 0))


def aggregate_training_rows(
    df: DataFrame, label: Column, num_features: int, *, by_label: bool = False
) -> tuple[DataFrame, FeatureHasher, int]:
    """Aggregate training data to one weighted row per profile, to avoid iterating over raw rows.

    Returns the aggregated rows with ``features``, mean ``label`` and ``weight``; the feature
    hasher; and the input row count. If ``by_label`` is set, rows are also grouped by label.
    """
    labelled = with_profile(df).withColumn("value", label.cast("double"))
    aggregated, metrics = checkpoint_and_measure(
        labelled.groupBy(PROFILE_COLUMNS + ["value"] * by_label).agg(
            F.avg("value").alias("label"), F.count("*").alias("weight")
        ),
        rows=F.sum("weight"),
    )
    hasher = FeatureHasher(
        inputCols=PROFILE_COLUMNS, outputCol="features", numFeatures=num_features
    )
    return hasher.transform(aggregated), hasher, metrics["rows"] or 0
