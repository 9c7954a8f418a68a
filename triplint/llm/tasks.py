"""Shared helpers for the operators' Python tasks: code distribution, size-bounded batching and atomic file writes."""

import io
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from triplint.runtime import storage
from triplint.runtime.shared_folder import new_workspace
from triplint.sources.footers import resolve_arrow_path

_PACKAGE = Path(__file__).parents[1]


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute the library to executors via the shared folder so tasks can import it, as with ``--py-files``."""
    if not _PACKAGE.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in _PACKAGE.rglob("*.py"):
            zip_file.writestr(
                str(source.relative_to(_PACKAGE.parent)), source.read_bytes()
            )
    path = storage.qualify_path(spark, new_workspace(spark, _PACKAGE.name) + ".zip")
    storage.write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)


def slices_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a batch of texts into slices of about ``target_bytes`` bytes. Individual texts are never split."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    return slices_by_weight(cumulative_bytes, target_bytes)


def slices_by_weight(
    cumulative_weights: np.ndarray, max_weight: int
) -> Iterator[slice]:
    """Split rows into slices with a total weight of at most ``max_weight``. An oversized row gets its own slice."""
    start = 0
    while start < len(cumulative_weights):
        preceding_weight = cumulative_weights[start - 1] if start else 0
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights, preceding_weight + max_weight, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + count)`` into parallel arrays of (range index, position)."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(counts) + counts)[range_indices],
    )


@contextmanager
def atomic_output(hadoop_path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to the target path on success.

    A failed task leaves no visible partial file, and a retried task replaces the whole file.
    """
    file_system, path = resolve_arrow_path(hadoop_path)
    folder, _, file_name = path.rpartition("/")
    temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
