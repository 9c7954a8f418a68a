"""Cluster flagged trips by fare, distance and duration with k-means.

One pass aggregates the trips into a grid for cheap centroid initialisation. Lloyd's algorithm then runs on all trips
and usually converges in one iteration. Centroids are computed from integer sums, which are order-independent, so the
result is deterministic under any partitioning, unlike MLlib's randomly initialised k-means.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.columns import DROPOFF, PICKUP
from triplint.functions.numbers import clamp, is_finite
from triplint.functions.wall_clock import trip_seconds
from triplint.operators.flagging import add_flags
from triplint.runtime.frames import create_local_dataframe
from triplint.sources.delivery import read_trips

log = logging.getLogger(__name__)

NUM_CLUSTERS = 6
FEATURES = ("fare", "distance", "minutes")

# Lloyd's algorithm stops when updating the centroids would reduce the squared error by at most this fraction.
MIN_IMPROVEMENT = 0.005
MAX_ITERATIONS = 10

# The grid has 57 cells of width 0.5 per axis; out-of-range values are clamped to the edge cells.
_CELLS_PER_UNIT = 2
_MAX_CELL_INDEX = 28

# Fixed-point scale factors for summing coordinates and squared errors as integers.
_STEPS_PER_UNIT = 2**10
_ERROR_STEPS_PER_UNIT = 2**40

_RESTARTS = 8
_GRID_ITERATIONS = 25

_RESULT_TYPES = {
    "cluster": "int",
    **{f"centre_{feature}": "double" for feature in FEATURES},
    "rows": "bigint",
    "squared_error": "double",
}


def extract_flagged_features(trips: DataFrame) -> DataFrame:
    """Return the features of flagged trips that have all three, asinh-scaled to compress outliers of either sign."""
    is_complete = (
        F.isnotnull(PICKUP)
        & F.isnotnull(DROPOFF)
        & is_finite("fare_amount")
        & is_finite("trip_distance")
    )
    raw_values = (F.col("fare_amount"), F.col("trip_distance"), trip_seconds() / 60)
    # Spark's asinh loses all precision on large negative numbers, so apply it to the absolute value.
    scaled = (
        (F.signum(value) * F.asinh(F.abs(value))).alias(feature)
        for feature, value in zip(FEATURES, raw_values)
    )
    return add_flags(trips).where(F.col("flag_any") & is_complete).select(*scaled)


def _count_and_mean() -> list[Column]:
    means = (
        f"sum(bigint(rint({feature} * {_STEPS_PER_UNIT}))) / count(*) / {_STEPS_PER_UNIT} AS {feature}"
        for feature in FEATURES
    )
    return [F.count("*").alias("rows"), *map(F.expr, means)]


def _initial_centroids(points: DataFrame, num_clusters: int) -> np.ndarray:
    """Compute initial centroids from the non-empty grid cells. The fixed grid size bounds the rows collected."""
    cell_keys = (
        F.floor(
            clamp(F.col(feature) * _CELLS_PER_UNIT, -_MAX_CELL_INDEX, _MAX_CELL_INDEX)
        )
        for feature in FEATURES
    )
    cells = points.groupBy(*cell_keys)
    grid = np.array(
        sorted(cells.agg(*_count_and_mean()).select(*FEATURES, "rows").collect())
    )
    if len({tuple(row[:-1]) for row in grid}) > num_clusters:
        return _weighted_kmeans(grid[:, :-1], grid[:, -1], num_clusters)

    # Too few cells to cluster: take one point per cell, then pad with other distinct points.
    cell_points = sorted(
        cells.agg(F.min(F.struct(*FEATURES)).alias("point")).select("point.*").collect()
    )
    extra_points = (
        points.distinct().orderBy(F.xxhash64(*FEATURES), *FEATURES).take(num_clusters)
    )
    return np.array(list(dict.fromkeys(cell_points + extra_points))[:num_clusters])


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Run weighted k-means from several k-means++ initialisations and return the lowest-error centroids."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        centroids = np.empty((0, len(FEATURES)))
        sampling_weights = weights
        while len(centroids) < num_clusters:
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_GRID_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            for cluster in np.unique(labels):
                centroids[cluster] = np.average(
                    points[labels == cluster],
                    axis=0,
                    weights=weights[labels == cluster],
                )
        return centroids

    return min(
        (fit_once() for _ in range(_RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )


def _compute_cluster_stats(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign points to their nearest centroid and return each cluster's count, mean and squared error in one pass."""
    squared_distances = {
        f"to_{cluster}": F.expr(
            " + ".join(
                f"pow({feature} - ({coord!r}D), 2)"
                for feature, coord in zip(FEATURES, centroid)
            )
        )
        for cluster, centroid in enumerate(centroids.tolist())
    }
    with_distances = points.withColumns(squared_distances).withColumn(
        "error", F.least(F.lit(float("inf")), *squared_distances)
    )
    cluster_cases = " ".join(
        f"WHEN {name} THEN {cluster}" for cluster, name in enumerate(squared_distances)
    )
    scaled_error = (
        F.rint(F.col("error") * _ERROR_STEPS_PER_UNIT)
        .cast("bigint")
        .cast("decimal(20,0)")
    )
    total_error = F.sum(scaled_error).cast("double") / _ERROR_STEPS_PER_UNIT
    cluster_stats = with_distances.groupBy(
        F.expr(f"CASE error {cluster_cases} END")
    ).agg(*_count_and_mean(), total_error)

    counts = np.zeros(len(centroids), dtype=np.int64)
    means = centroids.copy()
    errors = np.zeros(len(centroids))
    for cluster, count, *mean, error in cluster_stats.collect():
        counts[cluster], means[cluster], errors[cluster] = count, mean, error
    return counts, means, errors


def cluster_flagged_trips(
    trips: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the centroids in ascending fare order, with each cluster's trip count and squared error.

    Returns fewer than ``num_clusters`` if there are too few distinct points. If k-means has not converged after
    ``max_iterations``, logs a warning and returns the current centroids.
    """
    points = extract_flagged_features(trips)
    means = _initial_centroids(points, num_clusters)
    if len(means) == 0:
        return create_local_dataframe(trips.sparkSession, [], _RESULT_TYPES)

    for _ in range(max_iterations):
        centroids = np.array(sorted(means.tolist()))
        counts, means, errors = _compute_cluster_stats(points, centroids)
        # Ignore shifts within the fixed-point precision of the means.
        shifts = np.where(
            np.abs(means - centroids) * _STEPS_PER_UNIT > 1, means - centroids, 0
        )
        if counts @ (shifts**2).sum(axis=1) <= MIN_IMPROVEMENT * errors.sum():
            break
    else:
        log.warning(
            "The cluster centres were still moving after %d passes", max_iterations
        )
    results = zip(
        range(len(centroids)), *centroids.T.tolist(), counts.tolist(), errors.tolist()
    )
    return create_local_dataframe(trips.sparkSession, results, _RESULT_TYPES)


def flagged_trip_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Group flagged trips into six clusters to separate normal trips with one invalid field from corrupt records."""
    return cluster_flagged_trips(read_trips(spark, location))
