"""List trip files in a monthly folder: one Parquet file per month, with schemas that vary over time."""

import logging
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession

from triplint.errors import InputError
from triplint.functions.file_names import TRIP_FILE_GLOB
from triplint.runtime import storage
from triplint.sources.footers import list_folder_entries
from triplint.sources.parquet_files import paths_to_dataframe

log = logging.getLogger(__name__)


def trip_file_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted trip file paths, including zero-byte files, using one non-recursive listing call."""
    folder = storage.qualify_path(spark, folder)
    paths = []
    for entry in list_folder_entries(folder):
        if not fnmatchcase(entry.base_name, TRIP_FILE_GLOB):
            continue
        if entry.is_file:
            paths.append(storage.join_path(folder, entry.base_name))
        else:
            log.warning(
                "Not entering %s: it is named like a trip file but is a folder",
                entry.path,
            )
    return sorted(paths)


def list_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path`` and ``file`` for each trip file in a folder. Raise ``InputError`` if there are none."""
    if not (paths := trip_file_paths(spark, folder)):
        raise InputError(f"No files matching {TRIP_FILE_GLOB} in {folder}")
    return paths_to_dataframe(spark, paths)
