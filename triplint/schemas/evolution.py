"""Track schema evolution in each folder and derive a common schema for reading all of its files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.operators.numbering import number_runs
from triplint.schemas.drift import (
    describe_columns,
    distinct_layouts,
    readable_files,
    with_footer_columns,
)
from triplint.sources.archive import read_archive

# Footer types that widen to int64 and to double, respectively.
_INTEGER_TYPES = ("int8", "int16", "int32", "int64")
_NUMERIC_TYPES = (*_INTEGER_TYPES, "float", "double")

_NORMALISE_AIRPORT_FEE_SQL = """
    transform(columns, c -> struct(
        IF(c.name = 'Airport_fee' AND NOT array_contains(columns.name, 'airport_fee'), 'airport_fee', c.name) AS name,
        c.data_type AS data_type
    ))
"""


def widest_type(types: Column) -> Column:
    """Return the common supertype, or 'conflict'. The 'null' type of an empty column is compatible with any type."""
    non_null_types = F.array_remove(types, "null")

    def all_types_in(allowed: tuple[str, ...]) -> Column:
        return F.size(F.array_except(non_null_types, F.lit(list(allowed)))) == 0

    return (
        F.when(F.size(non_null_types) == 0, "null")
        .when(F.size(non_null_types) == 1, F.get(non_null_types, 0))
        .when(all_types_in(_INTEGER_TYPES), "int64")
        .when(all_types_in(_NUMERIC_TYPES), "double")
        .otherwise("conflict")
    )


def reconcile_types(archive: DataFrame) -> DataFrame:
    """Return the observed types and common type per folder and column, and whether any file needs it null-filled."""
    columns = describe_columns(
        distinct_layouts(archive).withColumn(
            "columns", F.expr(_NORMALISE_AIRPORT_FEE_SQL)
        )
    )
    return columns.select(
        "folder",
        "column_name",
        "types",
        widest_type(F.col("types")).alias("common_type"),
        F.expr("files_without > 0 AS needs_fill"),
    )


def find_schema_periods(archive: DataFrame) -> DataFrame:
    """Group consecutive files, ordered by name, into periods with the same set of columns and types."""
    files = with_footer_columns(readable_files(archive)).withColumn(
        "columns", F.sort_array("columns")
    )
    numbered = number_runs(files, ["folder"], "file", "columns", "era")
    return numbered.groupBy("folder", "era").agg(
        F.min("file").alias("first_file"),
        F.max("file").alias("last_file"),
        F.count("*").alias("files"),
        F.max(F.size("columns")).alias("n_columns"),
    )


def common_schema(spark: SparkSession, location: str) -> DataFrame:
    """Return the merged schema for reading each folder as one table, marking columns with conflicting types."""
    return reconcile_types(read_archive(spark, location))


def schema_eras(spark: SparkSession, location: str) -> DataFrame:
    """Return each folder's periods of unchanged schema. Reverting to an earlier schema starts a new period."""
    return find_schema_periods(read_archive(spark, location))
