"""Audit summary reports. All derive from per-file counts, so trips are scanned once and only counts are shuffled."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.functions.file_names import file_year
from triplint.functions.logic import stack_rows
from triplint.functions.numbers import rounded_percent, total
from triplint.functions.rules import (
    ALL_FLAGS,
    DEFAULT_RULES,
    DETAIL_FLAGS,
    MAIN_FLAGS,
    RuleSet,
)
from triplint.operators.counting import flag_counts, sums
from triplint.operators.flagging import add_flags
from triplint.sources.delivery import open_delivery, read_trips

PER_FILE_TYPES = {
    "file": "string",
    "year": "int",
    "rows": "bigint",
    **dict.fromkeys(ALL_FLAGS, "bigint"),
}

# Issue categories in report order: (name, flag column, recommended handling).
CATEGORIES = (
    ("null_pattern", "flag_null_pattern", "keep + flag as structured missingness"),
    (
        "invalid_vendor_id",
        "flag_invalid_vendor_id",
        "keep + flag as invalid provider code",
    ),
    (
        "invalid_passenger_count",
        "flag_invalid_passenger_count",
        "keep + flag as invalid passenger count",
    ),
    (
        "invalid_ratecode_id",
        "flag_invalid_ratecode_id",
        "keep + flag as invalid rate code",
    ),
    (
        "invalid_location_id",
        "flag_invalid_location_id",
        "keep + flag as invalid taxi zone reference",
    ),
    (
        "negative_money",
        "flag_negative_money",
        "keep + flag as vendor-specific monetary pattern",
    ),
    ("equal_time", "flag_equal_time", "keep + flag as structured timestamp anomaly"),
    (
        "reverse_time_dst_like",
        "flag_dst_fallback",
        "keep + flag as DST-like time ambiguity",
    ),
    (
        "reverse_time_non_dst",
        "flag_reverse_time_non_dst",
        "keep + flag as structured non-DST time anomaly",
    ),
)


def count_per_file(flagged: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate rows that already have flags into the per-file report columns, followed by any extra grouping keys."""
    counts = flagged.groupBy("file", *extra_keys).agg(
        F.count("flag_any").alias("rows"), *flag_counts()
    )
    return counts.withColumn("year", file_year("file")).select(
        *PER_FILE_TYPES, *extra_keys
    )


def summarise_files(
    trips: DataFrame, files: DataFrame | None = None, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Count trips and flags per file. Entries in ``files`` that have no trips get zero counts.

    To avoid a join, the file names are unioned in as rows with null flags, which the counts ignore.
    """
    flagged = add_flags(trips, rules).select("file", *ALL_FLAGS)
    if files is not None:
        flagged = flagged.unionByName(files.select("file"), allowMissingColumns=True)
    return count_per_file(flagged)


def sum_file_counts(per_file: DataFrame) -> DataFrame:
    """Sum ``rows`` and every flag count into a single row."""
    return per_file.agg(*_grand_totals())


def summarise_years(per_file: DataFrame) -> DataFrame:
    """Return trip count, flagged count and flagged percentage per year. Years without trips get a null percentage."""
    per_year = per_file.groupBy("year").agg(
        *sums("rows"), F.sum("flag_any").alias("flagged")
    )
    return per_year.withColumn("flagged_pct", rounded_percent("flagged", "rows", 4))


def summarise_categories(totals: DataFrame) -> DataFrame:
    """Unpivot the totals row into the nine issue categories. Categories overlap, and zero counts are kept."""
    categories = stack_rows(
        {
            "category": F.lit(category),
            "rows": F.col(flag),
            "recommended_handling": F.lit(recommendation),
        }
        for category, flag, recommendation in CATEGORIES
    )
    counts = totals.select(F.col("rows").alias("all_rows"), categories)
    return counts.select(
        "category",
        "rows",
        _percent_or_zero("rows", "all_rows").alias("pct_of_dataset"),
        "recommended_handling",
    )


def summarise_verdicts(totals: DataFrame) -> DataFrame:
    """Unpivot the totals row into flagged and clean counts. A trip counts once, however many rules it violates."""
    counts = totals.selectExpr(
        "rows AS all_rows",
        "stack(2, 'flagged_rows', flag_any, 'clean_rows', rows - flag_any) AS (category, rows)",
    )
    return counts.select(
        "category", "rows", _percent_or_zero("rows", "all_rows").alias("pct_of_dataset")
    )


def summarise_run(per_file: DataFrame) -> DataFrame:
    """Return one row with the file count, year range, flagged and clean trip counts, and all other flag totals."""
    totals = per_file.agg(
        F.count("*").alias("files"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        *_grand_totals(),
    ).withColumn("clean", F.expr("rows - flag_any"))
    return totals.select(
        "files",
        "first_year",
        "last_year",
        "rows",
        F.col("flag_any").alias("flagged"),
        _percent_or_zero("flag_any", "rows").alias("flagged_pct"),
        "clean",
        _percent_or_zero("clean", "rows").alias("clean_pct"),
        *MAIN_FLAGS,
        *DETAIL_FLAGS,
    )


def count_totals(trips: DataFrame) -> DataFrame:
    """Compute the same totals as ``sum_file_counts`` directly from trips, when per-file counts are not needed."""
    return add_flags(trips).agg(F.count("*").alias("rows"), *flag_counts())


def _grand_totals() -> list[Column]:
    return [total(column).alias(column) for column in ("rows", *ALL_FLAGS)]


def _percent_or_zero(numerator: str, denominator: str) -> Column:
    return F.coalesce(rounded_percent(numerator, denominator, 4), F.lit(0.0))


def per_file_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return trip and flag counts for each monthly file, including empty files."""
    return summarise_files(*open_delivery(spark, location))


def dataset_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return trip and flag counts for the whole dataset."""
    return count_totals(read_trips(spark, location))


def per_year_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return the percentage of flagged trips in each reporting year."""
    return summarise_years(per_file_summary(spark, location))


def category_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return the frequency and recommended handling of each issue category."""
    return summarise_categories(dataset_totals(spark, location))


def clean_vs_flagged(spark: SparkSession, location: str) -> DataFrame:
    """Return the counts and percentages of flagged and clean trips."""
    return summarise_verdicts(dataset_totals(spark, location))


def run_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return the audit's key metrics as a single row."""
    return summarise_run(per_file_summary(spark, location))
