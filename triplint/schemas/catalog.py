"""Catalog the physical column names and types of the stored trip data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.sources import monthly_folder, tables
from triplint.sources.footers import with_footers


def build_catalog(files: DataFrame) -> DataFrame:
    """Return the distinct columns in each table's Parquet footers, listing every variant where files differ."""
    unreadable_error = F.raise_error(
        F.concat("path", F.lit(" is not a readable Parquet file"))
    )
    columns = with_footers(files).select(
        "table_name", F.posexplode(F.coalesce("footer", unreadable_error))
    )
    return columns.selectExpr(
        "table_name", "pos + 1 AS ordinal", "col.name AS column_name", "col.data_type"
    ).distinct()


def schema_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Return the stored columns of every trip table, reading only footers. In a monthly folder, each file is a table."""
    names = tables.list_layout_tables(spark, location)
    if not names:
        return build_catalog(
            monthly_folder.list_trip_files(spark, location).withColumnRenamed(
                "file", "table_name"
            )
        )

    names += [
        name
        for name in (tables.REISSUED_TABLE, tables.TEXT_TABLE)
        if tables.has_table(spark, location, name)
    ]
    listings = (
        tables.list_table_files(spark, location, name).withColumn(
            "table_name", F.lit(name)
        )
        for name in names
    )
    files = reduce(DataFrame.union, listings)
    # The listing is partitioned by file size, so coalesce to avoid a separate task for each large file's footer.
    return build_catalog(files.coalesce(spark.sparkContext.defaultParallelism))
