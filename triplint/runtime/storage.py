"""File access through the Hadoop FileSystem API, which supports every location that Spark can read."""

import re
from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or folder returned by ``list_folder``."""

    path: str
    is_folder: bool

    @property
    def name(self) -> str:
        return base_name(self.path)


def join_path(folder: str, *parts: str) -> str:
    """Append path components to a folder path."""
    return "/".join([str(folder).rstrip("/"), *parts])


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, folder: str, pattern: str) -> list[FileEntry]:
    """The entries of a folder that match a glob pattern, by name. A folder that does not exist has none."""
    file_system, glob = resolve_path(spark, join_path(escape_glob(folder), pattern))
    statuses = file_system.globStatus(glob) or []
    return sorted(
        FileEntry(status.getPath().toString(), status.isDirectory())
        for status in statuses
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, replace: bool = False
) -> None:
    """Write a small file, creating its parent folders. Fails if the file exists, unless ``replace`` is set."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, replace)) as stream:
        stream.write(content)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, overwriting the target if it exists."""
    file_system, source_path = resolve_path(spark, source)
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    file_util.copy(
        file_system,
        source_path,
        *resolve_path(spark, target),
        False,
        file_system.getConf()
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if the file already exists."""
    write_bytes(spark, path, b"")
