"""File name parsing. The reporting period always comes from the file name, never from a timestamp."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplint.functions.numbers import as_column

# Trip file names may have any text between PREFIX and SUFFIX; it is usually the month as YYYY-MM.
PREFIX = "yellow_tripdata_"
SUFFIX = ".parquet"
TRIP_FILE_GLOB = f"{PREFIX}*{SUFFIX}"

_MONTH_SUFFIX_FORMAT = f"YYYY-MM{SUFFIX}"


def is_trip_file(name: Column | str) -> Column:
    """Check whether the name has the trip file prefix and suffix (case-sensitive)."""
    name = as_column(name)
    return name.startswith(PREFIX) & name.endswith(SUFFIX)


def standard_month(name: Column | str) -> Column:
    """Extract YYYY-MM if it is the only text between prefix and suffix, else null. The digits are not range-checked."""
    return F.nullif(
        F.regexp_extract(name, rf"\A{PREFIX}([0-9]{{4}}-[0-9]{{2}})\{SUFFIX}\z", 1),
        F.lit(""),
    )


@cache
def file_period(column: str) -> Column:
    """Extract the integer YYYYMM from a name ending in YYYY-MM.parquet, else null. The month is not validated.

    This is evaluated for every trip, so it slices bytes at fixed offsets: a regular expression would cost more than
    the scan. The digits are padded with a zero on each side so that the cast rejects signs and whitespace.
    """
    name = F.col(column)
    name_bytes = name.cast("binary")

    def extract(placeholder: str) -> Column:
        return F.substring(
            name_bytes,
            _MONTH_SUFFIX_FORMAT.index(placeholder) - len(_MONTH_SUFFIX_FORMAT),
            len(placeholder),
        ).cast("string")

    matches_format = (
        name.endswith(SUFFIX)
        & (F.octet_length(name) >= len(_MONTH_SUFFIX_FORMAT))
        & (extract("-") == "-")
    )
    padded = F.concat(F.lit("0"), extract("YYYY"), extract("MM"), F.lit("0")).try_cast(
        "int"
    )
    return F.when(matches_format, (padded / 10).cast("int"))


def file_year(column: str) -> Column:
    """Extract the year from a name ending in YYYY-MM.parquet, else null."""
    return (file_period(column) / 100).cast("int")


def file_month(column: str) -> Column:
    """Return the file's month index (months since January of year 0), or null unless the name ends in a valid month."""
    period = file_period(column)
    month = period % 100
    return F.when(month.between(1, 12), (period / 100).cast("int") * 12 + month - 1)


def month_label(month_index: Column | str) -> Column:
    """Format a month index (months since January of year 0) as YYYY-MM."""
    month_index = as_column(month_index)
    return F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1)
