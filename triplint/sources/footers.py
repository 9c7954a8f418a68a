"""List folders and read Parquet footers on the executors, without scanning row data."""

import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOOTER_TYPE = "array<struct<name: string, data_type: string>>"
_ARROW_FOOTER_TYPE = pa.list_(
    pa.struct([("name", pa.string()), ("data_type", pa.string())])
)

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Arrow types that differ only in memory layout and map to the same Parquet type.
_STORED_TYPES = {
    "large_string": "string",
    "string_view": "string",
    "large_binary": "binary",
    "binary_view": "binary",
}


def list_files(folders_df: DataFrame) -> DataFrame:
    """List ``folder``, ``file_name``, ``size_bytes`` and ``path`` for files directly in each fully qualified ``folder``.

    Spark's built-in listing silently skips zero-byte files, which makes it unsuitable for an audit.
    """
    files_df = folders_df.select("folder").mapInArrow(
        _list_batches, "folder string, file_name string, size_bytes bigint"
    )
    return files_df.selectExpr("*", "concat(folder, '/', file_name) AS path")


def with_footers(files_df: DataFrame) -> DataFrame:
    """Add a ``footer`` column listing each file's top-level columns in stored order. ``path`` must be fully qualified.

    The footer is null for a file that is not valid Parquet. A file that cannot be opened fails the task, so that
    Spark retries transient storage errors instead of reporting a valid file as corrupt.
    """
    return files_df.mapInArrow(
        _add_footers, f"{files_df.schema.toDDL()}, footer {FOOTER_TYPE}"
    )


def list_folder_entries(hadoop_path: str) -> list[arrow_fs.FileInfo]:
    """List a fully qualified folder non-recursively. Return an empty list if it does not exist."""
    file_system, path = resolve_arrow_path(hadoop_path)
    return file_system.get_file_info(arrow_fs.FileSelector(path, allow_not_found=True))


def _list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            if files := [
                entry for entry in list_folder_entries(folder) if entry.is_file
            ]:
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "folder": folder,
                            "file_name": file.base_name,
                            "size_bytes": file.size,
                        }
                        for file in files
                    ]
                )


def _add_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        footers = [_read_footer(path) for path in batch["path"].to_pylist()]
        yield batch.append_column("footer", pa.array(footers, _ARROW_FOOTER_TYPE))


def _read_footer(hadoop_path: str) -> list[dict[str, str]] | None:
    file_system, path = resolve_arrow_path(hadoop_path)
    with file_system.open_input_file(path) as source:
        try:
            schema = pq.read_schema(source)
        except (pa.ArrowInvalid, OSError):
            return None
    return [
        {"name": field.name, "data_type": _type_name(field.type)} for field in schema
    ]


def _type_name(data_type: pa.DataType) -> str:
    name = str(data_type.value_type if pa.types.is_dictionary(data_type) else data_type)
    return _STORED_TYPES.get(name, name)


def resolve_arrow_path(hadoop_path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop path, which has a scheme but is not URI-encoded, to an Arrow file system and path."""
    scheme, _, raw_path = hadoop_path.partition(":")
    return arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(raw_path, safe='/:@')}"
    )
