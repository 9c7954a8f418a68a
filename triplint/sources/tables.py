"""Read named tables from an input location. Each is ``<name>.parquet``, either one file or a folder of part files."""

import re
from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from triplint.columns import REQUIRED_COLUMNS
from triplint.errors import InputError
from triplint.runtime import storage
from triplint.runtime.session import run_concurrently
from triplint.sources.footers import FOOTER_TYPE
from triplint.sources.layouts import Layout, align_layouts, check_columns
from triplint.sources.parquet_files import read_files, find_nonstandard_time_columns

REISSUED_TABLE = "trips_reissued"
RESENT_TABLE = "trips_resent"
TEXT_TABLE = "trips_text"

# Tables with stable schemas. Declaring them avoids a schema inference job.
_DECLARED_SCHEMAS = {
    "input_files": "file_name string, arrived_at timestamp_ntz",
    "file_footers": f"folder string, file_name string, size_bytes bigint, footer {FOOTER_TYPE}",
    "zone_lookup": "LocationID bigint, Borough string, Zone string, service_zone string",
    "code_book": "column_name string, code bigint, meaning string, valid_from date, valid_to date",
}


def table_path(location: str, table: str) -> str:
    return storage.join_path(location, f"{table}.parquet")


def has_table(spark: SparkSession, location: str, table: str) -> bool:
    return storage.exists(spark, table_path(location, table))


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a table as stored, without schema alignment."""
    if not has_table(spark, location, table):
        raise InputError(f"{location} has no table {table}")
    reader = (
        spark.read.schema(_DECLARED_SCHEMAS[table])
        if table in _DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(storage.escape_glob(table_path(location, table)))


def list_layout_tables(spark: SparkSession, location: str) -> list[str]:
    """Return the names of the per-layout tables (``trips_v1``, ``trips_v2``, ...) in ascending version order."""
    names = (
        entry.name for entry in storage.list_folder(spark, location, "trips_v*.parquet")
    )
    matches = filter(
        None, (re.fullmatch(r"(trips_v([0-9]+))\.parquet", name) for name in names)
    )
    return [match[1] for match in sorted(matches, key=lambda match: int(match[2]))]


def list_table_files(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Return the ``path`` of every file in a table. Column pruning avoids reading the file contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(storage.escape_glob(table_path(location, table))).select("path")


def read_layouts(
    spark: SparkSession, location: str, table_names: Sequence[str]
) -> list[Layout]:
    """Read trip tables, returning one layout per distinct schema among each table's part files."""
    layouts_per_table = run_concurrently(
        spark,
        [partial(_read_part_files, spark, location, table) for table in table_names],
    )
    return [layout for layouts in layouts_per_table for layout in layouts]


def _read_part_files(spark: SparkSession, location: str, table: str) -> list[Layout]:
    path = table_path(location, table)
    part_sql = f"substring_index(_metadata.file_path, '/{table}.parquet', -1)"
    is_folder = storage.is_folder(spark, path)
    if not is_folder:
        # Schema inference suffices for a single file, unless it has nonstandard time columns, which Spark may reject.
        with suppress(AnalysisException):
            if not find_nonstandard_time_columns(
                df := read_table(spark, location, table)
            ):
                check_columns(table, df.columns, ["file_name"])
                return [Layout(table, df, part_sql=part_sql)]
    layouts = read_files(
        list_table_files(spark, location, table),
        ["file_name"],
        path if is_folder else None,
    )
    return [Layout(layout.label, layout.frame, part_sql=part_sql) for layout in layouts]


def read_reissued_trips(spark: SparkSession, location: str) -> DataFrame:
    """Read republished files as aligned trips plus ``issued_at``. Each (``file``, ``issued_at``) is a full version."""
    return align_layouts(
        read_layouts(spark, location, [REISSUED_TABLE]),
        ["issued_at", *REQUIRED_COLUMNS],
    )


def read_resent_trips(spark: SparkSession, location: str) -> DataFrame:
    """Read late-arriving records, sent individually by providers after a month closed, as aligned trips."""
    return align_layouts(read_layouts(spark, location, [RESENT_TABLE]))


def read_zones(spark: SparkSession, location: str) -> DataFrame:
    """The zone table, one row per ``LocationID``. It is often kept as CSV, so ``zone_lookup.csv`` does as well."""
    csv_path = storage.join_path(location, "zone_lookup.csv")
    if has_table(spark, location, "zone_lookup") or not storage.exists(spark, csv_path):
        return read_table(spark, location, "zone_lookup")
    reader = spark.read.schema(_DECLARED_SCHEMAS["zone_lookup"])
    return reader.csv(
        storage.escape_glob(csv_path), header=True, escape='"', enforceSchema=False
    )
