"""Write a corpus as flat token id files that a training job can memory-map, and read them back.

The output folder contains three files per shard, all raw little-endian arrays without a header:

- ``<shard>.tokens``: the documents' concatenated token ids, as unsigned 16-bit integers, or 32-bit if required;
- ``<shard>.offsets``: unsigned 64-bit offsets; document ``i`` is ``tokens[offsets[i]:offsets[i + 1]]``;
- ``<shard>.doc_ids``: the signed 64-bit id of each document.

The Parquet table ``manifest`` is written last and lists the committed shards: ``shard``, ``dtype``, ``documents``,
``tokens``, and ``first_document`` and ``first_token``, which are cumulative totals over all preceding shards.
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplint.errors import InputError
from triplint.llm.corpus import read_documents
from triplint.llm.tasks import (
    atomic_output,
    ship_package,
    slices_by_size,
    slices_by_weight,
)
from triplint.llm.tokenizing import BYTES_PER_CALL, Vocabulary
from triplint.runtime import storage
from triplint.runtime.shared_folder import new_workspace
from triplint.sources.footers import resolve_arrow_path

END_ID = 2

# Sentinel stored in place of a null doc_id.
NULL_DOC_ID = np.iinfo(np.int64).min

_TOKENS_PER_BATCH = 1 << 21

# Range partitioning samples the keys to choose boundaries, so keys must stay small regardless of text length.
_KEY_CHARS = 16


class Shard(NamedTuple):
    """A shard that can be read without Spark. ``stem`` is its fully qualified path without a file extension."""

    stem: str
    dtype: str

    def doc_ids(self) -> np.ndarray:
        return _read_array(f"{self.stem}.doc_ids", "<i8")

    def offsets(self) -> np.ndarray:
        return _read_array(f"{self.stem}.offsets", "<u8")

    def tokens(self, start: int, stop: int) -> np.ndarray:
        return _read_array(f"{self.stem}.tokens", self.dtype, int(start), int(stop))


def _read_array(
    hadoop_path: str, dtype: str, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Read a range of elements, using a memory map on local file systems and a single ranged read otherwise."""
    file_system, path = resolve_arrow_path(hadoop_path)
    item_size = np.dtype(dtype).itemsize
    open_file = (
        pa.memory_map
        if isinstance(file_system, LocalFileSystem)
        else file_system.open_input_file
    )
    with open_file(path) as file:
        file.seek(start * item_size)
        return np.frombuffer(
            file.read_buffer(None if stop is None else (stop - start) * item_size),
            dtype,
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, write the ids in ascending ``doc_id`` order, and return the manifest.

    Documents are range-partitioned by id in a single shuffle, and each task streams its partition into one shard. Null
    or empty text produces only ``end_id``. Null ids sort first. Rows with duplicate ids are all written, sorted by text
    prefix and then by text hash, and a heavily duplicated id spans multiple shards even if its rows are identical.
    Other columns are ignored. Empty input produces an empty manifest. Raises ``InputError`` if a manifest exists.
    """
    spark = docs.sparkSession
    folder = storage.qualify_path(spark, folder)
    if storage.exists(spark, storage.join_path(folder, "manifest")):
        raise InputError(f"{folder} already holds token files")
    vocabulary = Vocabulary(spark, tokenizer_path)
    dtype = "<u2" if max(vocabulary.size - 1, end_id) < 1 << 16 else "<u4"

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = f"shard-{TaskContext.get().partitionId():08d}"
        num_docs = num_tokens = 0
        with (
            atomic_output(f"{folder}/{shard}.tokens") as token_file,
            atomic_output(f"{folder}/{shard}.offsets") as offset_file,
            atomic_output(f"{folder}/{shard}.doc_ids") as doc_id_file,
        ):
            offset_file.write(np.zeros(1, "<u8"))
            for batch in chain([first_batch], batches):
                doc_id_file.write(
                    batch["doc_id"].fill_null(NULL_DOC_ID).to_numpy().astype("<i8")
                )
                for row_slice in slices_by_size(batch["text"], BYTES_PER_CALL):
                    token_ids, lengths = vocabulary.encode(
                        batch["text"][row_slice], end_id
                    )
                    token_file.write(token_ids.astype(dtype))
                    offset_file.write((num_tokens + np.cumsum(lengths)).astype("<u8"))
                    num_docs, num_tokens = num_docs + len(lengths), num_tokens + len(
                        token_ids
                    )
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": shard,
                    "dtype": dtype,
                    "documents": num_docs,
                    "tokens": num_tokens,
                }
            ]
        )

    shards = _range_partition_docs(docs).mapInArrow(
        write_shard, "shard string, dtype string, documents bigint, tokens bigint"
    )
    # The running totals only process one row per shard.
    cumulative_window = Window.partitionBy("dtype").orderBy("shard")
    shards.select(
        "*",
        (F.sum("documents").over(cumulative_window) - F.col("documents")).alias(
            "first_document"
        ),
        (F.sum("tokens").over(cumulative_window) - F.col("tokens")).alias(
            "first_token"
        ),
    ).write.parquet(storage.join_path(folder, "manifest"))
    return read_manifest(spark, folder)


def _range_partition_docs(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` in balanced, sorted range partitions, breaking ties by source partition id."""
    sort_keys = {
        "doc_id": F.col("doc_id").cast("bigint"),
        "beginning": F.left("text", F.lit(_KEY_CHARS)),
        "text_hash": F.xxhash64("text"),
        "origin": F.spark_partition_id(),
    }
    partitioned_docs = (
        docs.select("doc_id", "text")
        .withColumns(sort_keys)
        .repartitionByRange(*sort_keys)
    )
    return partitioned_docs.sortWithinPartitions(*sort_keys).select("doc_id", "text")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a token file folder, with one row per shard."""
    return spark.read.parquet(
        storage.escape_glob(storage.join_path(folder, "manifest"))
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Token ids are returned as little-endian unsigned 32-bit integers regardless of the stored dtype.
    """
    ship_package(spark)
    folder = storage.qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_document_batches(
                Shard(f"{folder}/{entry['shard']}", entry["dtype"]),
                entry["first_token"],
            )

    manifest = read_manifest(spark, folder)
    shards = manifest.repartition(max(manifest.count(), 1))
    return shards.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_document_batches(shard: Shard, first_token: int) -> Iterator[pa.RecordBatch]:
    doc_ids = shard.doc_ids()
    offsets = shard.offsets().astype(np.int64)
    for row_slice in slices_by_weight(offsets[1:], _TOKENS_PER_BATCH):
        starts, ends = offsets[:-1][row_slice], offsets[1:][row_slice]
        token_ids = shard.tokens(starts[0], ends[-1]).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    doc_ids[row_slice], mask=doc_ids[row_slice] == NULL_DOC_ID
                ),
                "start": first_token + starts,
                "n_tokens": ends - starts,
                "ids": pa.array(
                    [
                        part.tobytes()
                        for part in np.split(token_ids, starts[1:] - starts[0])
                    ],
                    pa.binary(),
                ),
            }
        )


def token_id_files(spark: SparkSession, location: str) -> DataFrame:
    """Write token files to the shared folder and return each document's stored offset, token count and checksum."""
    folder = new_workspace(spark, "tokens")
    write_token_files(read_documents(spark, location), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
