"""Cluster listeners by the time of day at which they listen."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    pmod,
    sqrt,
    when,
    zip_with,
)

from playmart.functions.events import is_complete_play
from playmart.functions.timeparts import DAY_MS, floor_div
from playmart.scratch import materialize

BLOCKS_PER_DAY = 8


def time_of_day_segments(
    logs: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each listener's play count, k-means ``segment`` and ``distance`` to the segment's centroid.

    Users are clustered on their profile: the share of their plays in each three-hour block of the UTC day.
    No segment is empty as long as there are at least ``num_segments`` distinct profiles.
    """
    profiles = materialize(_build_profiles(logs))
    if profiles.isEmpty():
        return profiles.select(
            "user_id", "plays", lit(0).alias("segment"), lit(0.0).alias("distance")
        )
    points = profiles.withColumn("features", array_to_vector("profile"))
    # The block solver fails when initialisation finds fewer than k centroids.
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=1e-3,
        solver="row",
        predictionCol="segment",
    )
    assignments = k_means.fit(points).transform(points)
    centroids = _compute_centroids(assignments)
    while empty_segments := set(range(num_segments)) - set(centroids):
        # Reseed an empty segment with the profile farthest from its assigned centroid.
        farthest = (
            assignments.withColumn("distance", _distance_to_centroid(centroids))
            .orderBy(desc("distance"), "profile")
            .first()
        )
        if farthest.distance < 1e-12:
            break
        is_farthest = col("profile") == lit(farthest.profile)
        assignments = assignments.withColumn(
            "segment", when(is_farthest, min(empty_segments)).otherwise(col("segment"))
        )
        centroids = _compute_centroids(assignments)
    return assignments.select(
        "user_id",
        "plays",
        "segment",
        _distance_to_centroid(centroids).alias("distance"),
    )


def _build_profiles(logs: DataFrame) -> DataFrame:
    block = pmod(floor_div("ts", DAY_MS // BLOCKS_PER_DAY), lit(BLOCKS_PER_DAY))
    shares = [
        count_if(col("block") == index) / count("*") for index in range(BLOCKS_PER_DAY)
    ]
    plays = logs.filter(is_complete_play()).withColumn("block", block)
    return plays.groupBy("user_id").agg(
        count("*").alias("plays"), array(*shares).alias("profile")
    )


def _compute_centroids(assignments: DataFrame) -> dict[int, list[float]]:
    centroid = array(*(avg(col("profile")[block]) for block in range(BLOCKS_PER_DAY)))
    return dict(assignments.groupBy("segment").agg(centroid).collect())


def _distance_to_centroid(centroids: Mapping[int, Sequence[float]]) -> Column:
    centroid = coalesce(
        *(
            when(col("segment") == segment, lit(values))
            for segment, values in centroids.items()
        )
    )
    squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
