"""Cluster analysts into segments by workload, speed and SLA compliance."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dueline.workspace import checkpoint

SEGMENT_COUNT = 4

_FEATURE_EXPRESSIONS = (
    "ln(1 + issues_count)",
    "ln(1 + median_resolution_hours)",
    "sla_compliance_pct",
)
# K-means can converge to a poor local optimum, so try several seeds and keep the best fit.
_SEEDS = (1, 2, 3)
_CONVERGENCE_TOLERANCE = 0.005


def segment_analysts(totals: DataFrame, num_segments: int = SEGMENT_COUNT) -> DataFrame:
    """Add ``segment_no`` to the assignee totals, using k-means on standardised features.

    Segments are numbered by ascending workload. Too few distinct points yield fewer segments.
    """
    analyst_metrics = totals.filter("assignee_id IS NOT NULL").select(
        "assignee_id", "issues_count", "median_resolution_hours", "sla_compliance_pct"
    )
    stat_exprs = (
        F.expr(f"array(avg({expr}), stddev_pop({expr}))")
        for expr in _FEATURE_EXPRESSIONS
    )
    analysts = checkpoint(analyst_metrics)
    feature_stats = analysts.agg(*stat_exprs).first()
    if all(not stddev for _, stddev in feature_stats):
        return analysts.withColumn("segment_no", F.lit(1))

    features = [
        (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)
        for expr, (mean, stddev) in zip(
            _FEATURE_EXPRESSIONS, feature_stats, strict=True
        )
    ]
    features_df = analysts.select(array_to_vector(F.array(*features)).alias("features"))
    models = (
        KMeans(k=num_segments, seed=seed, tol=_CONVERGENCE_TOLERANCE).fit(features_df)
        for seed in _SEEDS
    )
    initial_centroids = min(
        models, key=lambda model: model.summary.trainingCost
    ).clusterCenters()
    centroids = _refine_centroids(
        analysts,
        features,
        [centroid.tolist() for centroid in initial_centroids],
        num_segments,
    )
    return analysts.withColumn(
        "segment_no", _nearest_centroid(_squared_distances(features, centroids))
    )


def _refine_centroids(
    analysts: DataFrame,
    features: list[Column],
    centroids: list[list[float]],
    num_segments: int,
) -> list[list[float]]:
    """Iterate k-means to convergence, reseeding empty clusters while distinct points remain."""
    while True:
        centroids = sorted(centroids)
        distances_df = analysts.select(
            F.array(*features).alias("point"),
            _squared_distances(features, centroids).alias("distances"),
        )
        segments = distances_df.groupBy(
            _nearest_centroid(F.col("distances")).alias("number")
        ).agg(
            F.array(
                *(F.avg(F.col("point")[axis]) for axis in range(len(features)))
            ).alias("mean"),
            F.expr("max(struct(array_min(distances), point)) AS farthest"),
            F.expr("min(point) != max(point) AS is_mixed"),
        )
        segments = segments.collect()
        new_centroids = [segment.mean for segment in segments]
        outliers = [segment.farthest for segment in segments if segment.is_mixed]
        centroid_shifts = [
            math.dist(segment.mean, centroids[segment.number - 1])
            for segment in segments
        ]
        if len(new_centroids) < num_segments and outliers:
            new_centroids.append(max(outliers).point)
        elif (
            len(new_centroids) == len(centroids)
            and max(centroid_shifts) <= _CONVERGENCE_TOLERANCE
        ):
            return centroids
        centroids = new_centroids


def _squared_distances(features: list[Column], centroids: list[list[float]]) -> Column:
    return F.array(
        *(
            sum((a - b) ** 2 for a, b in zip(features, centroid, strict=True))
            for centroid in centroids
        )
    )


def _nearest_centroid(distances: Column) -> Column:
    """Return the 1-based index of the nearest centroid."""
    return F.array_position(distances, F.array_min(distances)).cast("int")
