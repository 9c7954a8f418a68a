"""Valid values of the five code columns, and their storage types in the flagged dataset."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplint.functions.numbers import as_column, finite_or_null

# A decimal number with optional surrounding spaces. Spark's cast is more lenient: it also accepts '1d', 'NaN' and '.5'.
_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"


def is_one_of(value: Column, allowed: Sequence[int]) -> Column:
    """Check whether a number equals one of the allowed integers. Never null: null and NaN return false."""
    return value.isNotNull() & value.isin(*allowed)


def is_whole_between(value: Column, low: int, high: int) -> Column:
    """Check whether a number is an integer in ``low``..``high``. Never null: null and NaN return false."""
    return value.isNotNull() & value.between(low, high) & (F.rint(value) == value)


def parse_number(text: Column | str) -> Column:
    """Parse a string as a double, returning null if it is malformed or not finite."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


@dataclass(frozen=True)
class CodeColumn:
    """A column of small integer codes. ``valid`` lists the accepted codes in ascending order."""

    name: str
    flag: str
    valid: Sequence[int]
    stored_max: int
    stored_type: str

    @property
    def evidence(self) -> str:
        """Name of the column that preserves the raw value of an invalid code."""
        return f"raw_invalid_{self.name}"

    def is_valid(self, value: Column) -> Column:
        """Check whether the value is a valid code. Never null."""
        if self.valid and self.valid[-1] - self.valid[0] == len(self.valid) - 1:
            return is_whole_between(value, self.valid[0], self.valid[-1])
        return is_one_of(value, self.valid)

    def narrow(self, value: Column) -> Column:
        """Downcast the value to ``stored_type``, truncating toward zero.

        Return null if the result is outside 0..``stored_max``. The code's validity is not checked.
        """
        return F.when(
            (value > -1) & (value < self.stored_max + 1),
            value.try_cast(self.stored_type),
        )


# Valid values follow the trip data dictionary. Codes are stored in the range of an unsigned 8- or 16-bit integer;
# Spark has no unsigned types, so each uses the next wider signed type.
VENDOR = CodeColumn("VendorID", "flag_invalid_vendor_id", (1, 2, 6, 7), 255, "smallint")
PASSENGERS = CodeColumn(
    "passenger_count", "flag_invalid_passenger_count", range(1, 7), 255, "smallint"
)
RATE_CODE = CodeColumn(
    "RatecodeID", "flag_invalid_ratecode_id", (1, 2, 3, 4, 5, 6, 99), 255, "smallint"
)
PICKUP_ZONE = CodeColumn(
    "PULocationID", "flag_invalid_pu_location_id", range(1, 266), 65535, "int"
)
DROPOFF_ZONE = CodeColumn(
    "DOLocationID", "flag_invalid_do_location_id", range(1, 266), 65535, "int"
)

CODES = (VENDOR, PASSENGERS, RATE_CODE, PICKUP_ZONE, DROPOFF_ZONE)
