"""Profiling of the values behind the invalid-code flags, and additional code validation checks."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.columns import PICKUP
from triplint.functions.codes import CODES, CodeColumn, parse_number
from triplint.functions.logic import any_of, stack_rows
from triplint.functions.rules import DEFAULT_RULES, RuleSet
from triplint.functions.wall_clock import day_of
from triplint.operators.counting import (
    count_flagged,
    count_rows,
    file_to_year,
    roll_up_to_years,
    sums,
)
from triplint.operators.flagging import add_flags
from triplint.sources.delivery import read_trips
from triplint.sources.tables import TEXT_TABLE, read_table

# Columns covered by the data dictionary.
CODE_BOOK_COLUMNS = ("VendorID", "RatecodeID", "payment_type")


def _by_column_name(build_expr: Callable[[CodeColumn], Column]) -> Column:
    """Return the expression for the code column that matches each row's ``column_name``."""
    return F.coalesce(
        *(F.when(F.col("column_name") == code.name, build_expr(code)) for code in CODES)
    )


def _to_stored_code(value_col: str) -> Column:
    return _by_column_name(lambda code: code.narrow(F.col(value_col))).cast("int")


def invalid_codes(
    trips: DataFrame, *keep_cols: str, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Return a ``column_name``, ``raw_value`` row per trip and invalid code. Adding 0.0 normalizes -0.0 to 0.0."""
    invalid_trips = add_flags(trips, rules).where(
        any_of(F.col(code.flag) for code in CODES)
    )
    stacked_codes = stack_rows(
        {
            "column_name": F.lit(code.name),
            "raw_value": F.col(code.name) + 0.0,
            "invalid": F.col(code.flag),
        }
        for code in CODES
    )
    return (
        invalid_trips.select(*keep_cols, stacked_codes).where("invalid").drop("invalid")
    )


def count_invalid_codes(trips: DataFrame) -> DataFrame:
    """Count trips per year, column and invalid value, with the stored value and the ``effect`` of the cast."""
    group_cols = ("column_name", "raw_value")
    counts = roll_up_to_years(
        count_rows(invalid_codes(trips, "file"), "file", *group_cols), *group_cols
    )
    effect = F.expr("""CASE WHEN raw_value IS NULL THEN 'was_null'
                WHEN stored IS NULL THEN 'lost'
                WHEN stored != raw_value THEN 'changed'
                ELSE 'kept' END""")
    return counts.withColumn("stored", _to_stored_code("raw_value")).withColumn(
        "effect", effect
    )


def check_text_codes(text_trips: DataFrame) -> DataFrame:
    """Return the parsed number (if any), validity and stored value of each distinct string in the five code columns.

    Strings are aggregated first, so each is parsed once rather than once per trip.
    """
    raw_codes = text_trips.unpivot(
        [], [code.name for code in CODES], "column_name", "raw_text"
    )
    parsed_codes = count_rows(raw_codes, "column_name", "raw_text").withColumn(
        "number", parse_number("raw_text")
    )
    is_valid = _by_column_name(lambda code: code.is_valid(F.col("number")))
    return parsed_codes.withColumns(
        {"valid": is_valid, "stored": _to_stored_code("number")}
    )


def check_against_code_book(trips: DataFrame, code_book: DataFrame) -> DataFrame:
    """Count trips per year, column and ``status``, validating against the data dictionary as of the pickup date.

    Trips are pre-aggregated by code and day before the lookup. The lookup uses EXISTS, so duplicate or overlapping
    dictionary entries cannot double-count a trip.
    """

    def to_integer_code(name: str) -> Column:
        int_value = F.col(name).try_cast("bigint")
        return F.when(int_value == F.col(name), int_value)

    daily_counts = file_to_year(
        count_rows(trips, "file", day_of(PICKUP).alias("day"), *CODE_BOOK_COLUMNS)
    )
    stacked_codes = stack_rows(
        {
            "checked": F.lit(name),
            "value": to_integer_code(name),
            "missing": F.isnull(name),
        }
        for name in CODE_BOOK_COLUMNS
    )
    code_counts = daily_counts.select("year", "day", "rows", stacked_codes)

    matching_entries = code_book.where(
        (F.col("column_name") == F.col("checked").outer())
        & (F.col("code") == F.col("value").outer())
    )
    day = F.col("day").outer()
    effective_entries = matching_entries.where(
        (F.isnull("valid_from") | (F.col("valid_from") <= day))
        & (F.isnull("valid_to") | (day <= F.col("valid_to")))
    )
    status = (
        F.when(F.col("missing"), "missing")
        .when(~matching_entries.exists(), "unknown")
        .when(F.isnull("day"), "undated")
        .when(effective_entries.exists(), "valid")
        .otherwise("out_of_period")
    )
    validated = code_counts.select(
        "year", F.col("checked").alias("column_name"), status.alias("status"), "rows"
    )
    return validated.groupBy("year", "column_name", "status").agg(*sums("rows"))


def check_store_and_fwd_flags(trips: DataFrame) -> DataFrame:
    """Count total and unflagged trips per year, vendor and store-and-forward flag ``status``.

    Only 'Y' and 'N' are 'valid'. A value is 'mendable' if trimming spaces and uppercasing would make it valid.
    """
    status = F.expr("""CASE WHEN store_and_fwd_flag IN ('Y', 'N') THEN 'valid'
                WHEN store_and_fwd_flag IS NULL THEN 'missing'
                WHEN trim(store_and_fwd_flag) = '' THEN 'blank'
                WHEN trim(store_and_fwd_flag) IN ('Y', 'N', 'y', 'n') THEN 'mendable'
                ELSE 'unreadable' END AS status""")
    yearly_counts = roll_up_to_years(
        count_flagged(trips, "file", "VendorID", status), "VendorID", "status"
    )
    return yearly_counts.selectExpr(
        "year", "VendorID", "status", "rows", "rows - flagged AS unflagged"
    )


def invalid_value_evidence(spark: SparkSession, location: str) -> DataFrame:
    """Report invalid raw codes per year, and whether casting to a small integer keeps, changes or loses them."""
    return count_invalid_codes(read_trips(spark, location))


def text_code_checks(spark: SparkSession, location: str) -> DataFrame:
    """Validate codes delivered as strings. Unparseable values are marked invalid and do not fail the job."""
    return check_text_codes(read_table(spark, location, TEXT_TABLE))


def code_book_audit(spark: SparkSession, location: str) -> DataFrame:
    """Validate vendor, rate and payment codes against the effective-dated data dictionary instead of fixed lists."""
    return check_against_code_book(
        read_trips(spark, location), read_table(spark, location, "code_book")
    )


def forwarding_flag_audit(spark: SparkSession, location: str) -> DataFrame:
    """Audit store-and-forward flag values by vendor. The rules only check this column for nulls."""
    return check_store_and_fwd_flags(read_trips(spark, location))
