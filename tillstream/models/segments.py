"""Cluster phones into four segments by top-up frequency and mean amount.

K-means is initialized from the four quadrants around the overall mean, so the result is
deterministic and never worse than that simple split. MLlib's ``KMeans`` does not accept initial
centroids, so each iteration is implemented as one aggregation.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, desc, inline, lit, ln, struct

from tillstream.feeds.topups import read_topups
from tillstream.plans.topups import aggregate_topups
from tillstream.session import materialize

NUM_SEGMENTS = 4
_FEATURE_COLUMNS = ("log_count", "log_mean")
_TOLERANCE = 0.01
_MAX_ITERATIONS = 200

Point = tuple[float, float]


def build_topup_features(topups: DataFrame) -> DataFrame:
    """Return the log count and log mean amount of each phone's positive top-ups."""
    totals = aggregate_topups(topups.filter(col("amount") > 0), "phone")
    mean = (col("amount") * 100).cast("double") / col("topups") / 100
    return totals.select(
        "phone", ln("topups").alias("log_count"), ln(mean).alias("log_mean")
    )


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return the squared ``distance``, ``segment`` and coordinates of the nearest centroid."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        count, mean = map(lit, centroid)
        dx = col("log_count") - count
        dy = col("log_mean") - mean
        candidates.append(
            struct(
                (dx * dx + dy * dy).alias("distance"),
                lit(segment).alias("segment"),
                count.alias("centre_count"),
                mean.alias("centre_mean"),
            )
        )
    return array_min(array(*candidates))


def _compute_centroids(points: DataFrame, cluster: Column) -> list[Point]:
    weighted_means = [
        F.sum(col(feature) * col("count")) / F.sum("count")
        for feature in _FEATURE_COLUMNS
    ]
    return [
        row[1:]
        for row in sorted(points.groupBy(cluster).agg(*weighted_means).collect())
    ]


def _seed_missing_centroids(points: DataFrame, centroids: list[Point]) -> list[Point]:
    """Seed each missing centroid at the farthest point, stopping if no distinct point remains."""
    while 0 < len(centroids) < NUM_SEGMENTS:
        distance = _nearest_centroid(centroids)["distance"].alias("distance")
        farthest = (
            points.select(distance, *_FEATURE_COLUMNS)
            .orderBy(desc("distance"), *_FEATURE_COLUMNS)
            .first()
        )
        if math.isclose(farthest.distance, 0, abs_tol=1e-24):
            break
        centroids = [*centroids, farthest[1:]]
    return centroids


def fit_centroids(features: DataFrame) -> list[Point]:
    """Fit up to four centroids, iterating until each is within 0.01 of its cluster's mean."""
    points = materialize(features.groupBy(*_FEATURE_COLUMNS).count())
    overall_mean = _compute_centroids(points, lit("all"))
    if not overall_mean:
        return []
    quadrant = struct(
        *(
            col(feature) > mean
            for feature, mean in zip(_FEATURE_COLUMNS, overall_mean[0])
        )
    )
    centroids = _seed_missing_centroids(points, _compute_centroids(points, quadrant))
    for _ in range(_MAX_ITERATIONS):
        updated = _compute_centroids(points, _nearest_centroid(centroids)["segment"])
        if (
            len(updated) == len(centroids)
            and max(map(math.dist, updated, centroids)) < _TOLERANCE
        ):
            return centroids
        centroids = _seed_missing_centroids(points, updated)
    raise RuntimeError(f"the segments did not settle in {_MAX_ITERATIONS} steps")


def segment_phones(topups: DataFrame) -> DataFrame:
    """Return each phone's features, assigned segment and segment centroid."""
    features = materialize(build_topup_features(topups))
    nearest = _nearest_centroid(fit_centroids(features) or [(0.0, 0.0)])
    return features.select("*", inline(array(nearest))).drop("distance")


def phone_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each phone to one of four segments based on its top-up activity."""
    return segment_phones(read_topups(spark, data_dir))
