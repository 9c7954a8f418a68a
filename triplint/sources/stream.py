"""Stream trips from Parquet files, using a schema that is fixed when the stream starts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from triplint.columns import REQUIRED_COLUMNS, TRIP_TYPES, to_ddl
from triplint.errors import InputError
from triplint.functions.file_names import TRIP_FILE_GLOB
from triplint.runtime import storage
from triplint.sources import tables
from triplint.sources.arriving_files import check_files, read_files_as
from triplint.sources.layouts import Layout, align_layouts, common_schema
from triplint.sources.monthly_folder import trip_file_paths
from triplint.sources.parquet_files import paths_to_dataframe, read_files

STREAMING_TABLE = "trips_v3"

# Split a backlog into micro-batches big enough to saturate a large cluster, so that a failure replays only one batch.
FILES_PER_BATCH = 10_000

# The current schema of incoming trips.
STREAMING_COLUMN_TYPES = {"file_name": "string", **TRIP_TYPES, "RatecodeID": "bigint"}

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_trips(
    spark: SparkSession, location: str, max_files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream schema-aligned trips from the existing and newly arriving files in a location.

    For a table folder, this reads ``STREAMING_TABLE``. For a monthly folder, it reads trip files of any layout. Extra
    columns in files present at startup pass through. To avoid dropping data, a later file with a new column fails the
    stream with an error naming the file and column. Restarting the stream adds the column to the schema.
    """
    if not storage.exists(spark, location):
        raise InputError(f"{location} does not exist")
    read_stream = (
        _stream_table
        if tables.has_table(spark, location, STREAMING_TABLE)
        else _stream_monthly_files
    )
    return align_layouts([read_stream(spark, location, max_files_per_batch)])


def stream_paths(
    spark: SparkSession, pattern: str, max_files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each file that matches a glob pattern or is inside a matching folder."""
    return (
        _create_stream_reader(spark, max_files_per_batch)
        .load(pattern, "binaryFile", _LISTING_SCHEMA)
        .select("path")
    )


def _create_stream_reader(
    spark: SparkSession, max_files_per_batch: int
) -> DataStreamReader:
    # By default, Spark ignores newly copied files whose modification time is over a week older than the newest file's.
    return spark.readStream.option("maxFileAge", "36500d").option(
        "maxFilesPerTrigger", max_files_per_batch
    )


def _stream_table(
    spark: SparkSession, location: str, max_files_per_batch: int
) -> Layout:
    """Stream rows with Spark. It silently null-fills and drops columns, so a second stream validates the footers."""
    read_schema = _build_read_schema(
        STREAMING_COLUMN_TYPES, tables.read_layouts(spark, location, [STREAMING_TABLE])
    )
    # The file source rejects a single-file path, so use a glob pattern that matches only this table.
    pattern = tables.table_path(
        storage.escape_glob(location), "{" + STREAMING_TABLE + "}"
    )
    trips_df = (
        _create_stream_reader(spark, max_files_per_batch)
        .schema(read_schema)
        .parquet(pattern)
    )
    validate_files = partial(
        check_files, to_arrow_schema(read_schema), REQUIRED_COLUMNS
    )
    validation_df = stream_paths(spark, pattern, max_files_per_batch).mapInArrow(
        validate_files, read_schema
    )
    return Layout(STREAMING_TABLE, trips_df.unionByName(validation_df))


def _stream_monthly_files(
    spark: SparkSession, location: str, max_files_per_batch: int
) -> Layout:
    """Stream rows with Arrow, as no single Spark schema can read a column stored as both integer and floating point."""
    existing_layouts = read_files(
        paths_to_dataframe(spark, trip_file_paths(spark, location)), REQUIRED_COLUMNS
    )
    read_schema = _build_read_schema({}, existing_layouts)
    paths_df = stream_paths(
        spark,
        storage.join_path(storage.escape_glob(location), TRIP_FILE_GLOB),
        max_files_per_batch,
    )
    read_batches = partial(
        read_files_as, to_arrow_schema(read_schema), REQUIRED_COLUMNS
    )
    return Layout(
        location,
        paths_df.mapInArrow(read_batches, f"{read_schema.toDDL()}, _file string"),
        "_file",
    )


def _build_read_schema(
    type_overrides: dict[str, str], existing_layouts: Sequence[Layout]
) -> StructType:
    return StructType.fromDDL(to_ddl(common_schema(existing_layouts) | type_overrides))
