"""Duplicate trip detection and row-level diffs of reissued files.

Trips have no primary key. Two are duplicates if all trip columns match under Spark's grouping semantics: null equals
null, NaN equals NaN and -0.0 equals 0. Map-side partial aggregation avoids skew from heavily duplicated trips.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplint.columns import TRIP_COLUMNS, TRIP_IDENTITY
from triplint.operators.counting import sums
from triplint.operators.flagging import add_flags
from triplint.operators.joins import lookup_join, filter_by_files
from triplint.runtime.shared_folder import checkpointed
from triplint.sources.delivery import read_trips
from triplint.sources.tables import read_reissued_trips


def find_duplicates(trips: DataFrame) -> DataFrame:
    """Return one row per duplicate group, with its number of ``copies``, number of ``files`` and first file.

    Uses one scan and one aggregation. File names are collected as a set, so extra copies in a file do not grow it.
    """
    groups = trips.groupBy(*TRIP_IDENTITY).agg(
        F.count("*").alias("copies"), F.collect_set("file").alias("names")
    )
    return groups.where("copies > 1").selectExpr(
        *TRIP_COLUMNS,
        "copies",
        "bigint(size(names)) AS files",
        "array_min(names) AS first_file",
    )


def diff_file_versions(trips: DataFrame, reissues: DataFrame) -> DataFrame:
    """Count the rows kept, removed and added by each reissue of a file, relative to the previous version.

    The first reissue is compared with the file's original trips. Identical trips are matched one to one.
    """
    versions = checkpointed(_build_version_chain(reissues))
    originals = filter_by_files(trips, versions.where("version IS NULL"))
    columns = ("file", "year", *TRIP_COLUMNS)
    combined = reissues.select(*columns, "issued_at").unionByName(
        originals.select(*columns), allowMissingColumns=True
    )
    # A struct join key makes the join null-safe, which is needed because the originals have a null version.
    combined = lookup_join(
        add_flags(combined).withColumn(
            "key", F.expr("struct(file, issued_at AS version)")
        ),
        versions.selectExpr("struct(file, version) AS key", "successor"),
        "key",
    )
    # Each row is on the new side of its own version's diff and on the old side of the next version's diff.
    diff_rows = combined.select(
        "file",
        *TRIP_COLUMNS,
        "flag_any",
        F.expr("stack(2, issued_at, 0, 1, successor, 1, 0) AS (issued_at, old, new)"),
    ).where("issued_at IS NOT NULL")
    per_trip = diff_rows.groupBy("file", "issued_at", *TRIP_COLUMNS, "flag_any").agg(
        *sums("old", "new")
    )
    return (
        per_trip.withColumn("kept", F.least("old", "new"))
        .groupBy("file", "issued_at")
        .agg(
            *sums("kept"),
            F.expr("sum(old - kept) AS removed"),
            F.expr("sum(new - kept) AS added"),
            F.expr("sum(IF(flag_any, old - kept, 0)) AS removed_flagged"),
            F.expr("sum(IF(flag_any, new - kept, 0)) AS added_flagged"),
        )
    )


def _build_version_chain(reissues: DataFrame) -> DataFrame:
    """Return each ``version`` of each reissued file (null for the original), with the next one as ``successor``."""
    published = reissues.select("file", "issued_at").distinct()
    versions = published.selectExpr(
        "file", "explode(array(issued_at, NULL)) AS version"
    ).distinct()
    return versions.withColumn(
        "successor",
        F.lead("version").over(Window.partitionBy("file").orderBy("version")),
    )


def duplicate_trips(spark: SparkSession, location: str) -> DataFrame:
    """Report duplicate trips within and across files without removing them."""
    return find_duplicates(read_trips(spark, location))


def reissue_row_diff(spark: SparkSession, location: str) -> DataFrame:
    """Report the row changes in each reissued file and how many of them affect flagged rows."""
    return diff_file_versions(
        read_trips(spark, location), read_reissued_trips(spark, location)
    )
