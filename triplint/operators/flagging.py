"""Add data quality flags to trips. Flagging is a projection: no rows are dropped, added or shuffled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.columns import REQUIRED_COLUMNS
from triplint.functions.codes import CODES
from triplint.functions.rules import (
    ALL_FLAGS,
    DEFAULT_RULES,
    RuleSet,
    derived_flags,
    measured_flags,
)
from triplint.sources.delivery import read_trips


def add_flags(trips: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Add the 13 quality flags to schema-aligned trips. Catalyst prunes any flags the caller does not use."""
    return trips.withColumns(measured_flags(rules)).withColumns(derived_flags())


def filter_clean_trips(trips: DataFrame) -> DataFrame:
    """Return the trips that pass every rule, for analyses that look for issues the rules miss."""
    return add_flags(trips).where("NOT flag_any").drop(*ALL_FLAGS)


def add_raw_invalid_codes(flagged: DataFrame) -> DataFrame:
    """Add evidence columns with the raw value of each invalid code, which downcasting may change or lose."""
    return flagged.withColumns(
        {
            code.evidence: F.when(F.col(code.flag), F.col(code.name).cast("double"))
            for code in CODES
        }
    )


def downcast_codes(flagged: DataFrame) -> DataFrame:
    """Downcast the five code columns to small integer types."""
    return flagged.withColumns(
        {code.name: code.narrow(F.col(code.name)) for code in CODES}
    )


def to_flagged_dataset(trips: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Build the published dataset, computing flags and evidence columns from the raw codes before downcasting."""
    return downcast_codes(add_raw_invalid_codes(add_flags(trips, rules)))


def aligned_trips(spark: SparkSession, location: str) -> DataFrame:
    """Read all trips into a common schema, with each row's file and reporting year and all values unchanged."""
    return read_trips(spark, location)


def trip_flags(spark: SparkSession, location: str) -> DataFrame:
    """Return each trip's unmodified rule input columns and its 13 flags."""
    return add_flags(
        read_trips(spark, location).select("file", "year", *REQUIRED_COLUMNS)
    )


def flagged_dataset(spark: SparkSession, location: str) -> DataFrame:
    """Return all trips with flags, evidence columns and downcast codes, without writing any output."""
    return to_flagged_dataset(read_trips(spark, location))
