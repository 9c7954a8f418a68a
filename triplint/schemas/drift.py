"""Detect schema drift among the files in each folder and against its first file, the baseline.

Folders are analysed independently. Names and types must match exactly, so the two spellings of the airport fee count
as separate columns. Column order is ignored. Footers are deduplicated first: the files in a folder share only a few
layouts, so per-folder operations process a handful of rows regardless of folder size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplint.functions.file_names import is_trip_file
from triplint.operators.joins import lookup_join
from triplint.runtime.shared_folder import checkpointed
from triplint.sources.archive import read_archive


def readable_files(archive: DataFrame) -> DataFrame:
    """Return the trip files with a readable footer."""
    return archive.where(is_trip_file("file") & F.isnotnull("footer")).select(
        "folder", "file", "footer"
    )


def unreadable_files(archive: DataFrame) -> DataFrame:
    """Return the trip files with an unreadable footer, which all schema reports skip."""
    return archive.where(is_trip_file("file") & F.isnull("footer")).select(
        "folder", "file"
    )


def with_footer_columns(footers: DataFrame) -> DataFrame:
    """Replace ``footer`` with ``columns``: the entries with a name and type, keeping the first entry for each name."""
    valid_entries = F.expr(
        "filter(footer, c -> c.name IS NOT NULL AND c.data_type IS NOT NULL)"
    )
    first_occurrences = F.expr(
        "filter(columns, (c, i) -> array_position(columns.name, c.name) = i + 1)"
    )
    # Deduplication takes quadratic time, so only apply it to the rare footers with duplicate names.
    has_duplicates = F.size(F.array_distinct("columns.name")) < F.size("columns")
    deduplicated = F.when(has_duplicates, first_occurrences).otherwise(F.col("columns"))
    return (
        footers.withColumn("columns", valid_entries)
        .withColumn("columns", deduplicated)
        .drop("footer")
    )


def distinct_layouts(archive: DataFrame) -> DataFrame:
    """Return one row per folder and distinct footer, with its ``columns``, file count, and first and last file."""
    layouts = (
        readable_files(archive)
        .groupBy("folder", "footer")
        .agg(
            F.count("*").alias("files"),
            F.min("file").alias("first_file"),
            F.max("file").alias("last_file"),
        )
    )
    return with_footer_columns(layouts)


def describe_columns(layouts: DataFrame) -> DataFrame:
    """Return one row per folder and column name, with the metadata used by the schema reports.

    A null sentinel entry is prepended to each layout's columns. Since it appears in every file, its row provides the
    folder's file count and first file without a second aggregation and join. The window has one row per column name,
    not per file.
    """
    entries = layouts.select(
        "*",
        F.posexplode(F.expr("array_prepend(columns, NULL)")).alias("position", "entry"),
    )
    column_stats = entries.groupBy(
        "folder", F.col("entry.name").alias("column_name")
    ).agg(
        F.min(F.struct("first_file", "position", "entry.data_type")).alias("debut"),
        F.max("last_file").alias("last_file"),
        F.sum("files").alias("files_with"),
        F.sort_array(F.collect_set("entry.data_type")).alias("types"),
    )
    first_seen_window = Window.partitionBy("folder").orderBy("debut")

    def get_folder_value(column: str) -> Column:
        return F.first(column).over(first_seen_window)

    in_baseline = F.col("debut.first_file") == get_folder_value("debut.first_file")
    return column_stats.select(
        "folder",
        "column_name",
        (F.row_number().over(first_seen_window) - 1).alias("ordinal"),
        "debut.first_file",
        "last_file",
        "files_with",
        (get_folder_value("files_with") - F.col("files_with")).alias("files_without"),
        "types",
        F.when(in_baseline, F.col("debut.data_type")).alias("baseline_type"),
    ).where("ordinal > 0")


def folder_columns(archive: DataFrame) -> DataFrame:
    """Run ``describe_columns`` on the readable trip files in an archive."""
    return describe_columns(distinct_layouts(archive))


def get_baseline_columns(columns: DataFrame) -> DataFrame:
    """Select the columns of each folder's first file from the output of ``folder_columns``."""
    return columns.where("baseline_type IS NOT NULL").selectExpr(
        "folder",
        "first_file AS file",
        "ordinal",
        "column_name",
        "baseline_type AS data_type",
    )


def get_union_columns(columns: DataFrame) -> DataFrame:
    """Select all column names per folder, numbered in first-seen order, from the output of ``folder_columns``."""
    return columns.drop("types", "baseline_type")


def compare_file_schemas(archive: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the ``missing``, ``extra`` and ``retyped`` columns for each readable file.

    Missing columns are relative to all files in the folder. Extra and retyped columns are relative to the baseline.
    """
    baseline_entry = F.when(
        F.isnotnull("baseline_type"), F.struct("column_name", "baseline_type")
    )
    folder_schemas = columns.groupBy("folder").agg(
        F.sort_array(F.collect_list(F.struct("ordinal", "column_name")))[
            "column_name"
        ].alias("all_names"),
        F.map_from_entries(F.collect_list(baseline_entry)).alias("baseline"),
    )
    files = lookup_join(
        with_footer_columns(readable_files(archive)),
        checkpointed(folder_schemas),
        "folder",
    )
    return files.selectExpr(
        "folder",
        "file",
        "size(columns) AS n_columns",
        "array_except(all_names, columns.name) AS missing",
        "array_except(columns.name, map_keys(baseline)) AS extra",
        """transform(
            filter(columns, c -> try_element_at(baseline, c.name) != c.data_type),
            c -> struct(c.name AS column_name, baseline[c.name] AS baseline_type, c.data_type AS data_type)
        ) AS retyped""",
    )


def filter_drifted_files(comparison: DataFrame) -> DataFrame:
    """Filter ``compare_file_schemas`` output to drifted files, formatting type changes as 'name: before -> after'."""
    type_changes_sql = "transform(retyped, c -> concat(c.column_name, ': ', c.baseline_type, ' -> ', c.data_type))"
    drifted = comparison.where(
        "size(missing) > 0 OR size(extra) > 0 OR size(retyped) > 0"
    )
    return drifted.withColumn("type_changes", F.expr(type_changes_sql)).drop("retyped")


def _load_schema_comparison(spark: SparkSession, location: str) -> DataFrame:
    archive = read_archive(spark, location)
    return compare_file_schemas(archive, folder_columns(archive))


def baseline_schema(spark: SparkSession, location: str) -> DataFrame:
    """Return the baseline for drift detection: the columns and types of each folder's first file by name."""
    return get_baseline_columns(folder_columns(read_archive(spark, location)))


def column_union(spark: SparkSession, location: str) -> DataFrame:
    """Return all column names per folder, with their first and last file and the number of files missing them."""
    return get_union_columns(folder_columns(read_archive(spark, location)))


def missing_columns(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per file and column that is missing from it but present in another file in the folder."""
    return _load_schema_comparison(spark, location).select(
        "folder", "file", F.explode("missing").alias("column_name")
    )


def extra_columns(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per file and column that is not in the folder's baseline schema."""
    return _load_schema_comparison(spark, location).select(
        "folder", "file", F.explode("extra").alias("column_name")
    )


def retyped_columns(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per file and column whose type differs from the folder's baseline schema."""
    return _load_schema_comparison(spark, location).select(
        "folder", "file", F.inline("retyped")
    )
