"""Impute missing rate codes with naive Bayes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.columns import DROPOFF, PICKUP
from triplint.functions.numbers import cents
from triplint.functions.rules import holds
from triplint.functions.wall_clock import trip_seconds
from triplint.models.features import (
    code_bin,
    count_cells,
    is_held_out,
    look_up_cells,
    cross_bins,
    log_scale_bin,
    with_cells,
)
from triplint.runtime.shared_folder import checkpointed
from triplint.sources.delivery import read_trips

# Rate codes that identify a tariff. The other valid code, 99, means unknown.
TARIFF_CODES = (1, 2, 3, 4, 5, 6)

# Pseudocount that shrinks each cell toward the class priors, limiting the effect of sparse cells.
PRIOR_TRIPS = 2

# Fares from zero to this limit get one cell per cent. Other fares are binned on a logarithmic scale.
MAX_FLAT_FARE_CENTS = 20_000

_OUTPUT_COLUMNS = (
    "file",
    PICKUP,
    DROPOFF,
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "fare_amount",
    "RatecodeID",
)


def price_cell(max_flat_fare_cents: int = MAX_FLAT_FARE_CENTS) -> Column:
    """Map a fare to its cell ID. Negative, very high, unknown and zero fares map to separate cells."""
    fare_cents = cents("fare_amount")
    log_scale_cell = max_flat_fare_cents + 1 + log_scale_bin("fare_amount", 8)
    return F.when(
        fare_cents.between(0, max_flat_fare_cents), fare_cents.try_cast("int")
    ).otherwise(log_scale_cell)


def _features(max_flat_fare_cents: int) -> dict[str, Column]:
    """Build features that capture special zones, flat fares, and round fares that deviate from the year's meter rate."""
    is_round_fare = holds(cents("fare_amount") % 500 == 0).cast("int")
    year = F.zeroifnull(F.pmod(F.year(PICKUP), 100))
    # The base fare is roughly equal to the metered charge for one mile or ten minutes.
    unit_price = F.try_divide(
        "fare_amount", 1 + F.col("trip_distance") + trip_seconds() / 600
    )
    return {
        "pickup_zone": code_bin("PULocationID"),
        "dropoff_zone": code_bin("DOLocationID"),
        "price": price_cell(max_flat_fare_cents),
        "meter_fit": cross_bins(
            cross_bins(is_round_fare, year), log_scale_bin(unit_price, 20)
        ),
    }


def _likelihood_ratios(counts: DataFrame, priors: dict[int, float]) -> DataFrame:
    """Compute each rate code's smoothed lift over its prior per cell, as an array in the order of ``priors``."""

    def lift(code: int, prior: float) -> Column:
        code_count = F.expr(f"sum(IF(code = {code}, rows, 0))")
        return (code_count / prior + PRIOR_TRIPS) / (F.sum("rows") + PRIOR_TRIPS)

    return counts.groupBy("cell").agg(
        F.array(*(lift(*code_prior) for code_prior in priors.items())).alias("value")
    )


def suggest_rate_codes(
    trips: DataFrame, max_flat_fare_cents: int = MAX_FLAT_FARE_CENTS
) -> DataFrame:
    """Predict ``suggested_ratecode`` for trips with a null rate code and for held-out trips with a tariff code.

    The prediction is always a code seen in training, and is null only if the training set is empty.
    """
    features = _features(max_flat_fare_cents)
    encoded = with_cells(trips.select(*_OUTPUT_COLUMNS), features)
    has_tariff = F.col("RatecodeID").isin(*TARIFF_CODES)
    training_trips = encoded.where(has_tariff & ~is_held_out()).withColumn(
        "code", F.col("RatecodeID").cast("int")
    )
    trips_to_score = encoded.where(
        F.isnull("RatecodeID") | (has_tariff & is_held_out())
    )

    counts = checkpointed(count_cells(training_trips, list(features), "code"))
    code_counts = dict(counts.groupBy("code").sum("rows").collect())
    if not code_counts:
        return trips_to_score.select(
            *_OUTPUT_COLUMNS, F.lit(None).cast("int").alias("suggested_ratecode")
        )
    priors = {
        code: code_counts[code] / sum(code_counts.values())
        for code in sorted(code_counts)
    }

    def score_code(index: int, code: int) -> Column:
        lift_product = " * ".join(f"coalesce({name}[{index}], 1)" for name in features)
        return F.struct(
            (F.expr(lift_product) * priors[code]).alias("weight"),
            F.lit(code).alias("code"),
        )

    prediction = F.array_max(
        F.array(*(score_code(index, code) for index, code in enumerate(priors)))
    )
    scored = look_up_cells(
        trips_to_score, list(features), _likelihood_ratios(counts, priors)
    )
    return scored.select(
        *_OUTPUT_COLUMNS, prediction["code"].alias("suggested_ratecode")
    )


def ratecode_imputation(spark: SparkSession, location: str) -> DataFrame:
    """Impute missing rate codes. Held-out trips are included so that accuracy can be measured."""
    return suggest_rate_codes(read_trips(spark, location))
