"""Read an input location in either of the two supported formats.

A *monthly folder* contains the raw files as published. A *table folder* contains the same data loaded into one table
per layout (``trips_v1.parquet``, ...), where ``file_name`` identifies each row's source file.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from triplint.columns import REQUIRED_COLUMNS
from triplint.functions.file_names import is_trip_file
from triplint.sources import tables
from triplint.sources.layouts import align_layouts
from triplint.sources.monthly_folder import list_trip_files
from triplint.sources.parquet_files import read_files


class Delivery(NamedTuple):
    """Schema-aligned trips and an optional listing of trip files (``file``), used to detect empty files."""

    trips: DataFrame
    listed: DataFrame | None = None

    @property
    def files(self) -> DataFrame:
        """The listed files, or the distinct source files of the trips if there is no listing."""
        return (
            self.trips.select("file").distinct() if self.listed is None else self.listed
        )

    def where(self, file_condition: Column) -> "Delivery":
        """Filter the trips and the listing by a condition on ``file``."""
        listing_df = None if self.listed is None else self.listed.where(file_condition)
        return Delivery(self.trips.where(file_condition), listing_df)


def read_trips(
    spark: SparkSession,
    location: str,
    required: Sequence[str] = REQUIRED_COLUMNS,
    row_key: bool = False,
) -> DataFrame:
    """Read all trips in a location. See ``layouts.align_layouts`` for the output schema and ``row_key``."""
    if table_names := tables.list_layout_tables(spark, location):
        layouts = tables.read_layouts(spark, location, table_names)
    else:
        layouts = read_files(list_trip_files(spark, location), required)
    return align_layouts(layouts, required, row_key)


def open_delivery(
    spark: SparkSession, location: str, required: Sequence[str] = REQUIRED_COLUMNS
) -> Delivery:
    """Read the trips in a location together with its file listing.

    For a monthly folder, both come from a single listing, so a file that arrives mid-read is not mistaken for an empty
    one. For a table folder, the listing comes from the optional ``input_files`` table.
    """
    table_names = tables.list_layout_tables(spark, location)
    if not table_names:
        files_df = list_trip_files(spark, location)
        return Delivery(
            align_layouts(read_files(files_df, required), required),
            files_df.select("file"),
        )

    trips_df = align_layouts(
        tables.read_layouts(spark, location, table_names), required
    )
    if not tables.has_table(spark, location, "input_files"):
        return Delivery(trips_df)
    return Delivery(
        trips_df, filter_trip_files(tables.read_table(spark, location, "input_files"))
    )


def filter_trip_files(listing_df: DataFrame) -> DataFrame:
    """Return the trip files (``file``) in a listing of relative paths (``file_name``), excluding subfolders."""
    files_df = listing_df.selectExpr("file_name AS file")
    return files_df.where(is_trip_file("file")).where("NOT contains(file, '/')")
