"""Detect anomalous trips that pass every validation rule, to identify candidates for new rules."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplint.columns import ITEM_COLUMNS, PICKUP, TRIP_COLUMNS
from triplint.functions.file_names import file_month
from triplint.functions.wall_clock import month_of, trip_seconds
from triplint.models.features import (
    NUM_BINS,
    code_bin,
    count_cells,
    look_up_cells,
    cross_bins,
    log_scale_bin,
    with_cells,
)
from triplint.operators.counting import sums
from triplint.operators.flagging import filter_clean_trips
from triplint.runtime.shared_folder import checkpointed
from triplint.sources.delivery import read_trips

# Each check is a (field, context) pair that measures the field's frequency conditional on the context.
CHECKS = (
    ("distance", "duration"),
    ("duration", "fare"),
    ("fare", "distance"),
    ("fare", "rate_code"),
    ("tip_share", "payment"),
    ("unexplained_total", "vendor"),
    ("period_mismatch", "vendor"),
    ("airport_charge", "pickup_zone"),
)

# Corresponds to a bin 256 times rarer than the most frequent one.
DEFAULT_MIN_SURPRISE = 8


def _binned_fields() -> dict[str, Column]:
    itemised_total = sum(F.zeroifnull(name) for name in ITEM_COLUMNS)
    return {
        "distance": log_scale_bin("trip_distance", 3),
        "duration": log_scale_bin(trip_seconds() / 60, 3),
        "fare": log_scale_bin("fare_amount", 3),
        "tip_share": log_scale_bin(F.try_divide("tip_amount", "fare_amount"), 4),
        "unexplained_total": log_scale_bin(
            F.rint((F.col("total_amount") - itemised_total) * 10), 0.5
        ),
        "period_mismatch": log_scale_bin(month_of(PICKUP) - file_month("file"), 1),
        "airport_charge": log_scale_bin(F.zeroifnull("airport_fee"), 0.5),
        "rate_code": code_bin("RatecodeID"),
        "payment": code_bin("payment_type"),
        "vendor": code_bin("VendorID"),
        "pickup_zone": code_bin("PULocationID"),
    }


def score_anomalies(trips: DataFrame) -> DataFrame:
    """Return each clean trip with its anomaly ``score``, top contributing check (``reason``) and that check's surprise.

    Rarity is the count of the most frequent bin in the same context divided by the count of the field's bin. Surprise
    is log2 of the rarity: 0 for the mode, 10 for a bin about 1,000 times rarer. The score is log2 of the mean rarity
    over ``CHECKS``; summing surprises would double-count an anomalous field that appears in several checks. Unknown
    values are treated as a regular bin, and ``reason`` is null if every check has zero surprise.
    """
    checks = {
        f"{field}_for_{context}": cross_bins(F.col(context), F.col(field))
        for field, context in CHECKS
    }
    encoded = with_cells(
        filter_clean_trips(trips)
        .select("file", *TRIP_COLUMNS)
        .withColumns(_binned_fields()),
        checks,
    )

    mode_count = F.max("rows").over(
        Window.partitionBy(F.floor(F.col("cell") / NUM_BINS))
    )
    rarities = count_cells(encoded, list(checks)).select(
        "cell", (mode_count / F.col("rows")).alias("value")
    )
    scored = look_up_cells(encoded, list(checks), checkpointed(rarities)).withColumn(
        "rarest", F.greatest(*checks)
    )

    reason_cases = " ".join(f"WHEN {name} THEN '{name}'" for name in checks)
    return scored.selectExpr(
        "file",
        *TRIP_COLUMNS,
        f"log2(({' + '.join(checks)}) / {len(checks)}) AS score",
        f"CASE rarest WHEN 1 THEN NULL {reason_cases} END AS reason",
        "log2(rarest) AS reason_score",
    )


def summarise_reasons(
    scored: DataFrame, min_surprise: float = DEFAULT_MIN_SURPRISE
) -> DataFrame:
    """Count trips and distinct files per reason, for trips with a ``reason_score`` of at least ``min_surprise``."""
    anomalies = scored.where(F.col("reason_score") >= min_surprise)
    per_file = anomalies.groupBy("reason", "file").agg(
        F.count("*").alias("rows"), F.max("reason_score").alias("top")
    )
    return per_file.groupBy("reason").agg(
        *sums("rows"),
        F.count("*").alias("files"),
        F.min("file").alias("first_file"),
        F.max("top").alias("max_reason_score"),
    )


def unflagged_anomaly_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score unflagged trips by the rarity of their field combinations. Recurring high-scoring reasons suggest a rule."""
    return score_anomalies(read_trips(spark, location))


def rule_candidates(spark: SparkSession, location: str) -> DataFrame:
    """List the checks that detect anomalies in unflagged trips, with the number of trips each would flag as a rule."""
    return summarise_reasons(unflagged_anomaly_scores(spark, location))
