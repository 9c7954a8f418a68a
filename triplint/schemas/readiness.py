"""Preflight checks on a file listing: which files an audit would process and whether it would complete."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplint.columns import REQUIRED_COLUMNS
from triplint.functions.file_names import (
    file_month,
    file_year,
    is_trip_file,
    month_label,
)
from triplint.functions.logic import any_of
from triplint.functions.rules import holds
from triplint.operators.counting import flag_counts
from triplint.operators.numbering import number_runs
from triplint.sources.archive import read_archive

_UNREADABLE_CONDITION = "footer IS NULL OR size_bytes = 0"


def classify_files(archive: DataFrame) -> DataFrame:
    """Assign each file a ``status`` from its name. Accepted files also get a ``year`` and ``position`` in the folder."""
    status = (
        F.when(~is_trip_file("file"), "ignored")
        .when(F.isnull("year"), "bad_name")
        .otherwise("accepted")
    )
    files = archive.select(
        "folder", "file", file_year("file").alias("year")
    ).withColumn("status", status)
    return number_runs(
        files, ["folder", "status"], "file", "file", "position"
    ).selectExpr(
        "folder",
        "file",
        "status",
        "IF(status = 'accepted', year, NULL) AS year",
        "IF(status = 'accepted', position, NULL) AS position",
    )


def check_folders(archive: DataFrame) -> DataFrame:
    """Count the trip files per folder with each error that would fail an audit. A file can have multiple errors."""
    names = F.col("footer.name")
    error_checks = {
        "bad_names": F.isnull(file_year("file")),
        "unreadable": F.expr(_UNREADABLE_CONDITION),
        "lacking_required": F.size(F.array_except(F.lit(list(REQUIRED_COLUMNS)), names))
        > 0,
        "both_fee_spellings": F.array_contains(names, "airport_fee")
        & F.array_contains(names, "Airport_fee"),
    }
    files = archive.withColumn("taken", is_trip_file("file"))
    files = files.withColumns(
        {name: F.col("taken") & holds(check) for name, check in error_checks.items()}
    )
    folders = files.groupBy("folder").agg(
        F.count_if("taken").alias("files"),
        *flag_counts(error_checks),
        F.min(F.when(any_of(map(F.col, error_checks)), F.col("file"))).alias(
            "first_bad_file"
        ),
    )
    return folders.withColumn("ready", F.expr("files > 0 AND first_bad_file IS NULL"))


def find_month_gaps(archive: DataFrame) -> DataFrame:
    """Find the ranges of months with no readable trip file between each folder's first and last month."""
    readable = archive.where(
        is_trip_file("file") & ~holds(F.expr(_UNREADABLE_CONDITION))
    )
    months = (
        readable.select("folder", file_month("file").alias("month"))
        .where("month IS NOT NULL")
        .distinct()
    )
    # Each window partition has one row per month, regardless of the number of files in the folder.
    lagged = months.withColumn(
        "previous", F.lag("month").over(Window.partitionBy("folder").orderBy("month"))
    )
    return lagged.where("month - previous > 1").select(
        "folder",
        month_label(F.col("previous") + 1).alias("first_missing"),
        month_label(F.col("month") - 1).alias("last_missing"),
        F.expr("month - previous - 1 AS months"),
    )


def file_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Report which listed files an audit would process, with their order and year."""
    return classify_files(read_archive(spark, location))


def input_preflight(spark: SparkSession, location: str) -> DataFrame:
    """Report whether each folder is ready for an audit and, if not, the first file to fix."""
    return check_folders(read_archive(spark, location))


def archive_month_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Return the months to backfill in each archive folder because their file is missing or unreadable."""
    return find_month_gaps(read_archive(spark, location))
