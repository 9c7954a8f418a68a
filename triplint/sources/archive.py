"""Read file metadata without scanning row data: ``folder``, file name, ``size_bytes`` and ``footer``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from triplint.errors import InputError
from triplint.runtime import storage
from triplint.runtime.frames import create_local_dataframe
from triplint.runtime.shared_folder import checkpointed
from triplint.sources import tables
from triplint.sources.footers import list_files, with_footers

ARCHIVE_TABLE = "file_footers"


def scan_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Build archive table rows for the files in the given folders, excluding subfolders.

    The listing is repartitioned before footers are read, so that a large folder is not processed by a single task.
    """
    files_df = list_files(
        create_local_dataframe(spark, zip(folders), {"folder": "string"})
    )
    return with_footers(
        files_df.repartition(spark.sparkContext.defaultParallelism, "path")
    ).drop("path")


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Return one metadata row per file, with the file name in ``file``.

    A multi-folder archive is read from its archive table. A location without that table is treated as a single
    monthly folder, and its footers are read eagerly.
    """
    if tables.has_table(spark, location, ARCHIVE_TABLE):
        files_df = tables.read_table(spark, location, ARCHIVE_TABLE)
    elif storage.exists(spark, location):
        files_df = checkpointed(
            scan_folders(spark, [storage.qualify_path(spark, location)])
        )
    else:
        raise InputError(f"{location} does not exist")
    return files_df.withColumnRenamed("file_name", "file")
