"""Diagnostic jobs that complement the audit: missing data by vendor and schema drift by file."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.errors import InputError
from triplint.functions.file_names import TRIP_FILE_GLOB, is_trip_file
from triplint.operators import null_pattern
from triplint.plans.audit import check_file_names
from triplint.runtime.session import run_concurrently
from triplint.runtime.shared_folder import checkpointed, new_workspace
from triplint.runtime.storage import list_folder
from triplint.schemas import drift
from triplint.sinks.csv_reports import write_reports
from triplint.sinks.parquet_tables import write_table
from triplint.sources.archive import ARCHIVE_TABLE, read_archive, scan_folders
from triplint.sources.delivery import read_trips
from triplint.sources.tables import has_table

log = logging.getLogger(__name__)


class NullPatternReports(NamedTuple):
    """Reports returned by ``diagnose_null_pattern``. Field names are also the output names."""

    null_pattern_by_year_vendor: DataFrame
    vendor_presence: DataFrame
    null_pattern_vendor_share: DataFrame


class SchemaReports(NamedTuple):
    """Reports returned by ``inspect_schemas``. Field names are also the output names."""

    schema_differences: DataFrame
    baseline_schema: DataFrame
    column_union: DataFrame
    unreadable_files: DataFrame


def diagnose_null_pattern(
    spark: SparkSession, location: str, reports_dir: str | None = None
) -> NullPatternReports:
    """Break the null pattern down by vendor in one scan of four columns; write CSV if ``reports_dir`` is given.

    Input files only need those four columns. Raises ``InputError`` if a file name has no year.
    """
    trips = read_trips(spark, location, null_pattern.NEEDED_COLUMNS)
    counts = checkpointed(null_pattern.count_null_pattern(trips))
    check_file_names(counts)
    reports = NullPatternReports(
        null_pattern.rate_by_year_and_vendor(counts).orderBy("year", "VendorID"),
        null_pattern.vendors_by_year(counts).orderBy("year"),
        null_pattern.share_by_vendor(counts).orderBy(
            F.desc("null_pattern_rows"), "VendorID"
        ),
    )
    if reports_dir is not None:
        write_reports(spark, reports._asdict(), reports_dir)
    return reports


def inspect_schemas(
    spark: SparkSession, location: str, reports_dir: str | None = None
) -> SchemaReports:
    """Report schema drift in a folder of monthly files or an archive listing, without reading trip data.

    If ``reports_dir`` is given, the reports are written there and read back. They contain arrays and grow with the
    archive, so they are stored as Parquet rather than CSV.
    """
    archive = read_archive(spark, location)
    if (
        not has_table(spark, location, ARCHIVE_TABLE)
        and archive.where(is_trip_file("file")).isEmpty()
    ):
        raise InputError(f"No files matching {TRIP_FILE_GLOB} in {location}")
    columns = checkpointed(drift.folder_columns(archive).drop("types"))
    reports = SchemaReports(
        drift.filter_drifted_files(drift.compare_file_schemas(archive, columns)),
        drift.get_baseline_columns(columns),
        drift.get_union_columns(columns),
        drift.unreadable_files(archive),
    )
    if reports_dir is not None:
        write_jobs = [
            partial(write_table, report, reports_dir, name)
            for name, report in reports._asdict().items()
        ]
        reports = SchemaReports(*run_concurrently(spark, write_jobs))
    if skipped := reports.unreadable_files.first():
        log.warning(
            "Skipped unreadable files, such as %s in %s; see unreadable_files",
            skipped.file,
            skipped.folder,
        )
    return reports


def index_archive(
    spark: SparkSession, root: str, index_dir: str, folder_pattern: str = "*"
) -> DataFrame:
    """Index the Parquet footers in matching folders under ``root`` into ``index_dir``, as input for schema reports."""
    folders = [
        entry.path
        for entry in list_folder(spark, root, folder_pattern)
        if entry.is_folder
    ]
    if not folders:
        raise InputError(f"No folders matching {folder_pattern} in {root}")
    return write_table(
        scan_folders(spark, folders), index_dir, f"{ARCHIVE_TABLE}.parquet"
    )


def null_pattern_diagnosis(spark: SparkSession, location: str) -> DataFrame:
    """Run the missing-data diagnostic in a new workspace and return its rates by year and vendor."""
    return diagnose_null_pattern(
        spark, location, new_workspace(spark, "null-pattern")
    ).null_pattern_by_year_vendor


def schema_inspection(spark: SparkSession, location: str) -> DataFrame:
    """Run the schema inspection in a new workspace and return each file's missing, extra and retyped columns."""
    return inspect_schemas(
        spark, location, new_workspace(spark, "schemas")
    ).schema_differences
