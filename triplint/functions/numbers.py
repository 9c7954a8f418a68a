"""Arithmetic helpers for null or non-finite values and for counts whose products overflow 64 bits."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. False for infinities and NaN (above infinity in Spark); null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``low``..``high``. Null maps to ``low`` and NaN to ``high``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents, rounding half away from zero. Null if it is not finite or overflows.

    ``trunc(2x) - trunc(x)`` is exact and avoids the BigDecimal that ``round`` allocates for every double.
    """
    amount = as_column(amount)
    return (amount * 200).try_cast("bigint") - (amount * 100).try_cast("bigint")


def to_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that the product of two counts stays exact."""
    return as_column(count).cast("decimal(18,0)")


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def rounded_percent(
    numerator: Column | str, denominator: Column | str, decimal_places: int
) -> Column:
    """Return the ratio of two counts as a percentage rounded half up, or null if ``denominator`` is 0.

    Rounding uses integer division, because floating-point error can push an exact tie in either direction.
    """
    scale = 10**decimal_places
    divisor = to_decimal(denominator)
    scaled = F.call_function(
        "div",
        to_decimal(numerator) * (200 * scale) + divisor,
        F.nullif(divisor, F.lit(0)) * 2,
    )
    return scaled / scale
