"""Read and write plain Parquet tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from triplint.columns import to_ddl
from triplint.runtime import storage
from triplint.runtime.frames import create_local_dataframe


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` and read it back. The rest of the folder is left unchanged."""
    path = storage.join_path(folder, name)
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(storage.escape_glob(path))


def read_or_empty(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    partitions: Iterable[str] | None = None,
) -> DataFrame:
    """Read a table or the given partition folders, skipping missing paths. Return an empty DataFrame if none exist."""
    requested_paths = (
        [path]
        if partitions is None
        else [storage.join_path(path, folder) for folder in partitions]
    )
    existing_paths = [
        storage.escape_glob(folder)
        for folder in requested_paths
        if storage.exists(spark, folder)
    ]
    if not existing_paths:
        return create_local_dataframe(spark, [], column_types)
    return (
        spark.read.schema(to_ddl(column_types))
        .option("basePath", path)
        .parquet(*existing_paths)
    )
