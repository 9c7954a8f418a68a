"""Resolve ambiguous timestamps in the repeated hour at the end of daylight saving time (DST).

On the first Sunday of November, 01:30 can fall before or after the DST transition, giving up to four hypotheses per
trip. Each is weighted by the likelihood of its duration given the trip distance, and by a prior based on hourly
pickup volume: the second occurrence of the hour is assumed to have the demand of 02:00 on a normal night. Both are
estimated from other nights, as is the share of trips with equal pickup and dropoff times.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from triplint.columns import DROPOFF, PICKUP
from triplint.functions.logic import any_of
from triplint.functions.numbers import total
from triplint.functions.rules import MAIN_FLAGS, holds
from triplint.functions.wall_clock import (
    REPEATED_HOUR,
    SECONDS_PER_HOUR,
    day_of,
    is_fallback_sunday,
    trip_seconds,
)
from triplint.models.features import log_scale_bin
from triplint.operators.flagging import add_flags
from triplint.runtime.shared_folder import checkpointed
from triplint.sources.delivery import read_trips

# About 1% of clocks are faulty. Spreading that uniformly over an hour gives a density floor for any duration.
FAULTY_CLOCK_DENSITY = 0.01 / SECONDS_PER_HOUR

# Pseudocount that shrinks the estimates for sparse distance bins toward the global estimates.
PRIOR_TRIPS = 2

# Priors for the global estimates: the first two moments of log duration, and the share of zero-duration trips.
# The moments correspond to a median of 15 minutes and a geometric standard deviation of e.
_INITIAL_ESTIMATES = {
    "centre": math.log(900),
    "square": math.log(900) ** 2 + 1,
    "equal_share": 0.003,
}
_MIN_STDDEV = 0.15


def _in_repeated_hour(timestamp_col: str) -> Column:
    return holds(
        (F.hour(timestamp_col) == REPEATED_HOUR)
        & is_fallback_sunday(day_of(timestamp_col))
    )


def _distance_bin() -> Column:
    return log_scale_bin("trip_distance", 4).alias("distance_bin")


def aggregate_baseline_nights(trips: DataFrame) -> DataFrame:
    """Aggregate trips starting from 01:00 to 03:00 on non-fallback nights with no main flag except ``flag_equal_time``.

    Returns one row of sums and counts per distance bin, plus a grand total row with a null bin.
    """
    in_baseline_hours = F.hour(PICKUP).between(
        REPEATED_HOUR, REPEATED_HOUR + 1
    ) & ~is_fallback_sunday(day_of(PICKUP))
    has_other_flag = any_of(
        F.col(flag) for flag in MAIN_FLAGS if flag != "flag_equal_time"
    )
    baseline_trips = add_flags(
        trips.where(in_baseline_hours & F.isnotnull(DROPOFF))
    ).where(~has_other_flag)
    log_seconds = F.ln(trip_seconds())
    metrics = {
        "centre": log_seconds,
        "square": log_seconds**2,
        "equal_share": F.col("flag_equal_time").cast("int"),
    }
    return (
        baseline_trips.withColumns({"distance_bin": _distance_bin(), **metrics})
        .rollup("distance_bin")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.hour(PICKUP) > REPEATED_HOUR).alias("later_trips"),
            *(
                F.struct(total(name).alias("sum"), F.count(name).alias("trips")).alias(
                    name
                )
                for name in metrics
            ),
        )
    )


def _smoothed_estimates(
    global_stats: Row | None, prior_trips: float
) -> dict[str, Column]:
    """Return per-bin means shrunk toward the global means, which are in turn shrunk toward the initial estimates."""

    def smoothed_mean(name: str, prior_mean: float) -> Column:
        if global_stats:
            prior_mean = (global_stats[name].sum + prior_trips * prior_mean) / (
                global_stats[name].trips + prior_trips
            )
        return (F.zeroifnull(f"{name}.sum") + prior_trips * prior_mean) / (
            F.zeroifnull(f"{name}.trips") + prior_trips
        )

    return {
        name: smoothed_mean(name, prior_mean)
        for name, prior_mean in _INITIAL_ESTIMATES.items()
    }


def _prior_after_clock_change(timestamp_col: str, ambiguous_prior: Column) -> Column:
    """Return the prior probability that a timestamp follows the DST transition on ``night``: 0 or 1 unless ambiguous."""
    hour_offset = (
        F.datediff(day_of(timestamp_col), "night") * 24
        + F.hour(timestamp_col)
        - REPEATED_HOUR
    )
    return (
        F.when(hour_offset < 0, 0.0)
        .when(hour_offset > 0, 1.0)
        .otherwise(ambiguous_prior)
    )


def _build_hypothesis(pickup_after: int, dropoff_after: int) -> Column:
    """Build one before/after assignment of both timestamps, with its duration and unnormalised posterior ``weight``."""
    elapsed = f"(wall_seconds + {(dropoff_after - pickup_after) * SECONDS_PER_HOUR})"
    log_normal = f"try_divide(exp(-pow((ln({elapsed}) - centre) / spread, 2) / 2), {elapsed} * spread * sqrt(2 * pi()))"
    # Timestamps have one-second precision, so the share of zero-duration trips is also a per-second density.
    density = f"IF({elapsed} = 0, equal_share, (1 - equal_share) * {log_normal})"
    prior = f"abs({1 - pickup_after} - pickup_after) * abs({1 - dropoff_after} - dropoff_after)"
    sides = ("before", "after")
    return F.expr(f"""struct(
            {prior} * (coalesce({density}, 0) + {FAULTY_CLOCK_DENSITY!r}D) AS weight,
            {elapsed} AS elapsed_seconds,
            IF({PICKUP} IS NULL, NULL, '{sides[pickup_after]}') AS pickup_side,
            IF({DROPOFF} IS NULL, NULL, '{sides[dropoff_after]}') AS dropoff_side
        )""")


def _posterior_probability_sql(predicate: str) -> str:
    """Build SQL for the total posterior probability of the hypotheses ``r`` that satisfy ``predicate``."""
    return f"""aggregate(readings, 0D, (sum, r) -> sum + IF({predicate}, r.weight, 0))
               / aggregate(readings, 0D, (sum, r) -> sum + r.weight)"""


def _most_probable_hypothesis() -> Column:
    """Select the top hypothesis, ranked by the probability of its timestamp order, then duration, then DST sides."""
    return F.expr(f"""array_max(transform(readings, own -> struct(
            {_posterior_probability_sql("sign(r.elapsed_seconds) <=> sign(own.elapsed_seconds)")} AS order_confidence,
            {_posterior_probability_sql("r.elapsed_seconds <=> own.elapsed_seconds")} AS elapsed_confidence,
            {_posterior_probability_sql("r.pickup_side <=> own.pickup_side AND r.dropoff_side <=> own.dropoff_side")} AS confidence,
            own.elapsed_seconds AS elapsed_seconds, own.pickup_side AS pickup_side, own.dropoff_side AS dropoff_side
        )))""")


def resolve_clocks(trips: DataFrame, prior_trips: float = PRIOR_TRIPS) -> DataFrame:
    """Return each trip with a timestamp in any year's repeated hour, with its most probable ``true_order``.

    ``elapsed_seconds`` is the most probable duration given that order. ``pickup_side`` and ``dropoff_side`` ('before'
    or 'after' the transition) are the most probable assignment given that duration, and ``confidence`` is their joint
    probability. Order and duration have separate confidences, because a trip contained in one occurrence of the hour
    could belong to either. ``standard_pickup`` and ``standard_dropoff`` are normalised to standard time so that they
    sort chronologically.
    """
    baseline_stats = checkpointed(aggregate_baseline_nights(trips))
    global_stats = baseline_stats.where("distance_bin IS NULL").first()
    prior_after = (
        (global_stats.later_trips + 1) / (global_stats.trips + 3)
        if global_stats
        else 1 / 3
    )
    # Safe to broadcast: the number of distance bins is fixed.
    distance_stats = F.broadcast(
        baseline_stats.select("distance_bin", *_INITIAL_ESTIMATES)
    )

    output_columns = ("file", "VendorID", PICKUP, DROPOFF, "trip_distance")
    night = F.when(_in_repeated_hour(PICKUP), day_of(PICKUP)).when(
        _in_repeated_hour(DROPOFF), day_of(DROPOFF)
    )
    candidates = trips.select(
        *output_columns,
        night.alias("night"),
        _distance_bin(),
        trip_seconds().alias("wall_seconds"),
    )
    scored = (
        candidates.where("night IS NOT NULL")
        .join(distance_stats, "distance_bin", "left")
        .withColumns(_smoothed_estimates(global_stats, prior_trips))
        .withColumn(
            "spread",
            F.sqrt(
                F.greatest(F.expr("square - centre * centre"), F.lit(_MIN_STDDEV**2))
            ),
        )
        .withColumn(
            "pickup_after", _prior_after_clock_change(PICKUP, F.lit(prior_after))
        )
        .withColumn(
            "dropoff_after",
            _prior_after_clock_change(
                DROPOFF, F.nvl2(PICKUP, F.lit(0.5), F.lit(prior_after))
            ),
        )
        .withColumn(
            "readings",
            F.array(
                *(_build_hypothesis(*sides) for sides in product((0, 1), repeat=2))
            ),
        )
        .withColumn("best", _most_probable_hypothesis())
    )

    def standard_time_sql(timestamp_col: str, event: str) -> str:
        return f"IF(best.{event}_side = 'before', {timestamp_col} - INTERVAL 1 HOUR, {timestamp_col}) AS standard_{event}"

    return scored.selectExpr(
        *output_columns,
        "night",
        "best.pickup_side",
        "best.dropoff_side",
        "best.confidence",
        standard_time_sql(PICKUP, "pickup"),
        standard_time_sql(DROPOFF, "dropoff"),
        "best.elapsed_seconds",
        "decode(sign(best.elapsed_seconds), 1, 'forward', 0, 'equal', -1, 'reversed') AS true_order",
        "nvl2(best.elapsed_seconds, best.elapsed_confidence, NULL) AS elapsed_confidence",
        "nvl2(best.elapsed_seconds, best.order_confidence, NULL) AS order_confidence",
    )


def dst_clock_resolution(spark: SparkSession, location: str) -> DataFrame:
    """Classify ambiguous timestamps as before or after the DST transition and infer each trip's timestamp order."""
    return resolve_clocks(read_trips(spark, location))
