"""Predict the null pattern from a trip's year, vendor, pickup hour and borough.

If data were missing completely at random (MCAR), no such model could outperform the base rate on held-out trips.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplint.analyses.zones import with_borough
from triplint.columns import PICKUP
from triplint.functions.numbers import clamp
from triplint.functions.rules import has_null_pattern
from triplint.models.features import is_held_out
from triplint.operators.counting import count_rows, file_to_year
from triplint.runtime.shared_folder import checkpointed
from triplint.sources.delivery import read_trips
from triplint.sources.tables import read_zones

FEATURES = ("year", "VendorID", "hour", "borough")

# Model terms, in fitting order.
TERMS = (("VendorID",), ("year",), ("year", "VendorID"), ("hour",), ("borough",))

# Pseudocount that shrinks each term toward the current prediction, limiting the effect of rare values.
PRIOR_TRIPS = 10

# Keeps probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 25


def count_feature_combinations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count total and null-pattern trips per feature combination, separately for the training and holdout sets."""
    keys = (
        F.hour(PICKUP).alias("hour"),
        is_held_out().alias("held_out"),
        has_null_pattern().alias("label"),
    )
    counts = with_borough(
        file_to_year(count_rows(trips, "file", "VendorID", "PULocationID", *keys)),
        zones,
    )
    return counts.groupBy(*FEATURES).agg(
        F.expr("sum(IF(NOT held_out, rows, 0)) AS training_rows"),
        F.expr("sum(IF(NOT held_out AND label, rows, 0)) AS training_hits"),
        F.expr("sum(IF(held_out, rows, 0)) AS rows"),
        F.expr("sum(IF(held_out AND label, rows, 0)) AS null_pattern_rows"),
    )


def _fit_term(combinations: DataFrame, term: Sequence[str]) -> DataFrame:
    """Adjust the log-odds for each level of a term by the gap between its observed and predicted training rates."""
    term_window = Window.partitionBy(*term)
    totals = combinations.withColumns(
        {
            "n": F.sum("training_rows").over(term_window),
            "hits": F.sum("training_hits").over(term_window),
            "expected": F.expr("sum(training_rows * probability)").over(term_window),
        }
    )
    observed_odds = f"(hits + {PRIOR_TRIPS} * expected / n) / (n - hits + {PRIOR_TRIPS} * (n - expected) / n)"
    shift = F.expr(f"IF(n = 0, 0, ln({observed_odds}) - ln(expected / (n - expected)))")
    log_odds = clamp(
        F.expr("ln(probability / (1 - probability))") + shift,
        -_MAX_LOG_ODDS,
        _MAX_LOG_ODDS,
    )
    return totals.withColumn("probability", 1 / (1 + F.exp(-log_odds))).drop(
        "n", "hits", "expected"
    )


def predict_null_pattern(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return holdout counts and the predicted null-pattern ``probability`` for each feature combination.

    The model is additive in log-odds and is fitted term by term. It needs only the counts per combination, so trips
    are scanned once. A level unseen in training gets no adjustment; with no training trips, the probability is null.
    """
    combinations = checkpointed(count_feature_combinations(trips, zones))
    base_rate = combinations.selectExpr(
        "(sum(training_hits) + 0.5D) / (nullif(sum(training_rows), 0) + 1)"
    ).scalar()
    model = combinations.withColumn("overall", base_rate).withColumn(
        "probability", F.col("overall")
    )
    for term in TERMS:
        model = _fit_term(model, term)
    return model.where("rows > 0").selectExpr(
        *FEATURES,
        "rows",
        "null_pattern_rows",
        "IF(overall IS NULL, NULL, probability) AS probability",
    )


def null_pattern_model(spark: SparkSession, location: str) -> DataFrame:
    """Report how well year, vendor, hour and borough predict the null pattern on held-out trips."""
    return predict_null_pattern(
        read_trips(spark, location), read_zones(spark, location)
    )
