"""Fixed-cardinality discrete features and helpers for count-based models.

A count-based model is trained with one aggregation and applied with broadcast joins. Its size depends on feature
cardinality rather than trip volume, and integer counts make it deterministic.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplint.columns import PICKUP
from triplint.functions.rules import holds
from triplint.operators.counting import count_rows

# Exclusive upper bound on bin indexes.
NUM_BINS = 270

_UNKNOWN_BIN = NUM_BINS - 1
_SCALE_STEPS = NUM_BINS // 2 - 2


def is_held_out() -> Column:
    """Return whether a trip is in the holdout set: pickups on the 5th, 10th, ... of a month."""
    return holds(F.dayofmonth(PICKUP) % 5 == 0)


def log_scale_bin(value: Column | str, resolution: float) -> Column:
    """Bin a value on a signed logarithmic scale, with ``resolution`` bins per factor of e.

    Zero has a bin of its own, and null and NaN share another.
    """
    bucket = F.width_bucket(
        F.log1p(F.abs(value)), F.lit(0), F.lit(_SCALE_STEPS / resolution), _SCALE_STEPS
    )
    return F.coalesce(
        (F.signum(value) * bucket + (_SCALE_STEPS + 1)).cast("int"), F.lit(_UNKNOWN_BIN)
    )


def code_bin(code_col: str) -> Column:
    """Use a small integer code, such as a zone ID, as its bin. Null and out-of-range values map to the unknown bin."""
    return F.when(
        F.col(code_col).between(0, _UNKNOWN_BIN), F.col(code_col).cast("int")
    ).otherwise(_UNKNOWN_BIN)


def cross_bins(first: Column, second: Column) -> Column:
    """Encode two bins as one feature cross. Integer division by ``NUM_BINS`` recovers ``first``."""
    return first * NUM_BINS + second


def with_cells(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add each feature as a cell ID, offset into a disjoint range so that all features can share one lookup table."""
    return df.withColumns(
        {
            name: value + index * NUM_BINS**3
            for index, (name, value) in enumerate(features.items())
        }
    )


def count_cells(df: DataFrame, features: Sequence[str], *keys: str) -> DataFrame:
    """Count ``rows`` by ``cell`` and ``keys`` across the feature columns added by ``with_cells``."""
    return count_rows(
        df.select(F.explode(F.array(*features)).alias("cell"), *keys), "cell", *keys
    )


def look_up_cells(
    df: DataFrame, features: Sequence[str], model: DataFrame
) -> DataFrame:
    """Replace each feature column with the model's ``value`` for that ``cell``, or null if there is no match.

    A cross of two bins has fewer than 75,000 cells, which bounds the broadcast size. All joins reuse one broadcast.
    """
    for name in features:
        df = df.join(F.broadcast(model.withColumnRenamed("cell", name)), name, "left")
        df = df.drop(name).withColumnRenamed("value", name)
    return df
