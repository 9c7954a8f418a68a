"""Common aggregations used by most reports. Each uses partial aggregation before the shuffle."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplint.functions.file_names import file_month, file_year
from triplint.functions.rules import ALL_FLAGS, DEFAULT_RULES, RuleSet
from triplint.operators.flagging import add_flags


def flag_counts(flags: Iterable[str] = ALL_FLAGS) -> list[Column]:
    """Return aggregate expressions that count the rows where each flag is true, aliased to the flag name."""
    return [F.expr(f"count_if({flag}) AS {flag}") for flag in flags]


def sums(*columns: str) -> list[Column]:
    """Return aggregate expressions that sum each column and keep its name, for rolling counts up to a coarser grain."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def count_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Group by the keys and return each group's row count as ``rows``."""
    return df.groupBy(*keys).agg(F.expr("count(*) AS rows"))


def count_flagged(
    trips: DataFrame, *keys: Column | str, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Group by the keys and count all trips (``rows``) and flagged trips (``flagged``)."""
    grouped = add_flags(trips, rules).groupBy(*keys)
    return grouped.agg(
        F.expr("count(*) AS rows"), F.expr("count_if(flag_any) AS flagged")
    )


def file_to_year(per_file: DataFrame) -> DataFrame:
    """Replace ``file`` with ``year`` in aggregated rows.

    Yearly reports aggregate by file first, so file names are parsed once per group. Parsing them for every trip
    would cost about as much as evaluating all the rules.
    """
    return per_file.withColumn("file", file_year("file")).withColumnRenamed(
        "file", "year"
    )


def roll_up_to_years(per_file: DataFrame, *keys: str) -> DataFrame:
    """Roll up per-file totals by year and the given keys, summing all other columns."""
    metric_columns = (
        column for column in per_file.columns if column not in ("file", *keys)
    )
    return file_to_year(per_file).groupBy("year", *keys).agg(*sums(*metric_columns))


def with_real_month(per_file: DataFrame) -> DataFrame:
    """Add the file's ``month`` to aggregated rows, dropping files whose name has no valid month.

    Uses ``explode`` because Catalyst would push a filter below the aggregation and evaluate it for every trip.
    """
    return per_file.withColumn(
        "month", F.explode(F.array_compact(F.array(file_month("file"))))
    )
