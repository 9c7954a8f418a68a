"""The flagged dataset: a Parquet table with one partition, ``file=<name>``, per input file."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triplint.runtime import storage
from triplint.runtime.session import run_concurrently, session_setting

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 32


def write_by_file(flagged_df: DataFrame, output_dir: str, overwrite_mode: str) -> None:
    """Write rows partitioned by ``file``, overwriting all partitions (``static``) or only those written (``dynamic``).

    There is no shuffle, so a very large input file stays distributed across many tasks. Each task keeps one writer
    open per file to avoid Spark's default sort by partition column, and falls back to sorting the remaining rows once
    it reaches the concurrent writer limit. The session configuration can override that limit.
    """
    spark = flagged_df.sparkSession
    writer = flagged_df.write.option("partitionOverwriteMode", overwrite_mode)
    with session_setting(
        spark,
        _MAX_WRITERS_KEY,
        str(int(spark.conf.get(_MAX_WRITERS_KEY)) or _MAX_CONCURRENT_WRITERS),
    ):
        writer.parquet(output_dir, mode="overwrite", partitionBy="file")


def replace_files(flagged_df: DataFrame, output_dir: str) -> None:
    """Overwrite the partitions of the files in ``flagged_df``, leaving other partitions unchanged."""
    write_by_file(flagged_df, output_dir, "dynamic")


def truncate_file_partitions(
    empty_files_df: DataFrame, schema: StructType, output_dir: str
) -> None:
    """Truncate the partitions of files that no longer have trips, which ``replace_files`` does not overwrite."""
    spark = empty_files_df.sparkSession
    if not storage.exists(spark, output_dir):
        return
    get_partition_name = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    )
    empty_df = spark.createDataFrame([], schema).drop("file")

    def truncate_partition(file_name: str) -> None:
        if storage.exists(
            spark,
            partition_path := storage.join_path(
                output_dir, get_partition_name("file", file_name)
            ),
        ):
            empty_df.write.parquet(partition_path, mode="overwrite")

    run_concurrently(
        spark,
        [
            partial(truncate_partition, row.file)
            for row in empty_files_df.select("file").toLocalIterator()
        ],
    )


def read_flagged(
    spark: SparkSession, output_dir: str, schema: StructType | None = None
) -> DataFrame:
    """Read the flagged dataset with ``file`` as the first column. Pass ``schema`` if the dataset may be empty."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(storage.escape_glob(output_dir))
    # Spark stores an empty partition value as null. File names are never null, so restore the empty string.
    return df.select(
        F.coalesce("file", F.lit("")).alias("file"), F.expr("* EXCEPT (file)")
    )
