"""Estimate each pickup zone's plausible speed range by sigma clipping."""

import math
import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from triplint.columns import DROPOFF, PICKUP
from triplint.functions.codes import PICKUP_ZONE
from triplint.functions.numbers import is_finite
from triplint.functions.wall_clock import SECONDS_PER_HOUR, trip_seconds
from triplint.operators.flagging import filter_clean_trips
from triplint.runtime.frames import create_local_dataframe
from triplint.sources.delivery import read_trips

CLIP_STDDEVS = 3
MAX_CLIP_ITERATIONS = 10

# Prevents floating-point error from clipping a speed exactly on the bound, e.g. one that differs from nine equal ones.
_BOUNDARY_TOLERANCE_FACTOR = 1 + 1e-12

# Squaring speeds above this threshold could overflow, so affected zones are rescaled by a power of two.
_OVERFLOW_THRESHOLD = 1e120
_OVERFLOW_SCALE = 2.0**600

_RESULT_TYPES = {
    "PULocationID": "bigint",
    "rows": "bigint",
    "set_aside": "bigint",
    "rounds": "int",
    "min_mph": "double",
    "mean_mph": "double",
    "max_mph": "double",
}


@dataclass
class _ZoneClippingState:
    """Sigma clipping state for one zone. Inliers always form an interval, so no per-row mask is needed."""

    low: float = -math.inf
    high: float = math.inf
    clippings: int = 0
    rows: int = 0
    kept: Row | None = None

    def clip(self, num_stddevs: float) -> bool:
        """Narrow the bounds around the inlier mean and return whether any more speeds were excluded."""
        margin = num_stddevs * self.kept.deviation * _BOUNDARY_TOLERANCE_FACTOR
        low = self.kept.mean - margin
        high = self.kept.mean + margin
        if self.kept.slowest == self.kept.fastest or not (
            self.kept.slowest < low or self.kept.fastest > high
        ):
            return False
        self.low, self.high = max(self.low, low), min(self.high, high)
        self.clippings += 1
        return True

    def outcome(self) -> tuple[int, int, int, float, float, float]:
        stats = self.kept
        return (
            self.rows,
            self.rows - stats.rows,
            self.clippings,
            stats.slowest,
            stats.mean,
            stats.fastest,
        )


def trip_speeds(trips: DataFrame) -> DataFrame:
    """Return ``zone`` and ``mph`` for clean trips with a positive duration and a positive, finite distance."""
    distance = F.col("trip_distance")
    valid_trips = filter_clean_trips(trips).where(
        (F.col(PICKUP) < F.col(DROPOFF)) & is_finite(distance) & (distance > 0)
    )
    mph = F.least(
        F.try_divide(distance * SECONDS_PER_HOUR, trip_seconds()),
        F.lit(sys.float_info.max),
    )
    return valid_trips.select(
        F.col("PULocationID").cast("int").alias("zone"), mph.alias("mph")
    )


def _without_overflow(agg_func: Callable[[Column], Column]) -> Column:
    mph = F.col("mph")
    return F.when(
        F.max(mph) > _OVERFLOW_THRESHOLD,
        agg_func(mph / _OVERFLOW_SCALE) * _OVERFLOW_SCALE,
    ).otherwise(agg_func(mph))


def _collect_inlier_stats(
    speeds: DataFrame, zone_states: dict[int, _ZoneClippingState]
) -> list[Row]:
    intervals = [
        (zone_id, state.low, state.high) for zone_id, state in zone_states.items()
    ]
    bounds = create_local_dataframe(
        speeds.sparkSession,
        intervals,
        {"zone": "int", "low": "double", "high": "double"},
    )
    inliers = speeds.join(F.broadcast(bounds), "zone").where("mph BETWEEN low AND high")
    inlier_stats = inliers.groupBy("zone").agg(
        F.count("*").alias("rows"),
        _without_overflow(F.avg).alias("mean"),
        _without_overflow(F.stddev_pop).alias("deviation"),
        F.min("mph").alias("slowest"),
        F.max("mph").alias("fastest"),
    )
    return inlier_stats.collect()


def clip_speeds(
    trips: DataFrame,
    num_stddevs: float = CLIP_STDDEVS,
    max_iterations: int = MAX_CLIP_ITERATIONS,
) -> DataFrame:
    """Sigma-clip each zone's speeds at ``num_stddevs`` from the mean, until convergence or ``max_iterations``.

    Each iteration is one aggregation over two cached columns and does not shuffle trips. Clean trips have one of 265
    valid zones, which limits the size of both the collected statistics and the broadcast bounds.
    """
    zone_states = {zone_id: _ZoneClippingState() for zone_id in PICKUP_ZONE.valid}
    speeds = trip_speeds(trips).persist()
    try:
        unconverged = zone_states
        while unconverged:
            inlier_stats, unconverged = _collect_inlier_stats(speeds, unconverged), {}
            for stats in inlier_stats:
                state = zone_states[stats.zone]
                state.rows, state.kept = state.rows or stats.rows, stats
                if state.clippings < max_iterations and state.clip(num_stddevs):
                    unconverged[stats.zone] = state
    finally:
        speeds.unpersist()

    results = [
        (zone_id, *state.outcome())
        for zone_id, state in zone_states.items()
        if state.kept
    ]
    return create_local_dataframe(trips.sparkSession, results, _RESULT_TYPES)


def speed_limits_by_clipping(spark: SparkSession, location: str) -> DataFrame:
    """Return each pickup zone's plausible speed range and the number of clean trips outside it."""
    return clip_speeds(read_trips(spark, location))
