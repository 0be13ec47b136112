"""Segment users by banner interaction, using k-means on their event type distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import ENGAGEMENT_EVENTS, events, is_event
from starloom.session import run_concurrently

_SHARE_COLUMNS = {f"{name}_share": name for name in (*ENGAGEMENT_EVENTS, "click")}
# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def profiles(facts: DataFrame) -> DataFrame:
    """Compute each user's ``events`` count and the shares of hovers, scrolls, dwells and clicks."""
    shares = (
        (F.count_if(is_event(event)) / F.count("*")).alias(name)
        for name, event in _SHARE_COLUMNS.items()
    )
    return (
        facts.filter(F.isnotnull("user_sk"))
        .distinct()
        .groupBy("user_sk")
        .agg(events(), *shares)
    )


def fit(users: DataFrame, num_segments: int = 4) -> list[list[float]]:
    """Cluster user profiles and return up to ``num_segments`` centroids in ascending order.

    Many users have identical profiles, so k-means runs on distinct profiles weighted by user count.
    """
    weighted = (
        users.groupBy(*_SHARE_COLUMNS)
        .count()
        .select(array_to_vector(F.array(*_SHARE_COLUMNS)).alias("features"), "count")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, weightCol="count", maxIter=100).fit(
            weighted
        )

    sample_rows = weighted.take(num_segments + 1)
    if len(sample_rows) <= num_segments:
        return sorted(row.features.tolist() for row in sample_rows)
    best = min(
        run_concurrently(users.sparkSession, fit_kmeans, _SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(centroid.tolist() for centroid in best.clusterCenters())


def assign_segments(users: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add ``segment``, the index of the centroid nearest to each profile."""

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col(name) - value) ** 2 for name, value in zip(_SHARE_COLUMNS, centroid)
        )

    distances = F.array(*map(squared_distance, centroids))
    with_distances = users.withColumn("_distances", distances.cast("array<double>"))
    nearest_index = F.array_position("_distances", F.array_min("_distances")) - 1
    return with_distances.withColumn("segment", nearest_index.cast("int")).drop(
        "_distances"
    )


def compute_segment_profiles(segmented: DataFrame) -> DataFrame:
    """Compute the user count and mean profile of each segment."""
    return segmented.groupBy("segment").agg(
        F.count("*").alias("users"),
        *(F.avg(name).alias(name) for name in _SHARE_COLUMNS),
    )
