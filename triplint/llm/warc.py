"""Write web pages as deduplicated WARC archives, read archives, and resolve revisits to their original responses."""

import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from triplint.errors import InputError
from triplint.llm.corpus import null_to_empty
from triplint.llm.tasks import atomic_output, ship_package, slices_by_size
from triplint.llm.warc_format import decode_captures, encode_capture, encode_warcinfo
from triplint.operators.counting import count_rows
from triplint.operators.joins import lookup_join, salted_join
from triplint.runtime import storage
from triplint.runtime.shared_folder import new_workspace, stored
from triplint.sources.footers import resolve_arrow_path
from triplint.sources.tables import read_table

# Below this size, a revisit record's extra headers cost more than the payload they replace.
MIN_REVISIT_BYTES = 100

_BYTES_PER_BATCH = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "declared_digest": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
    }
)

# DuckDB reference query that gives the expected output of ``warc_round_trip`` in tests.
PAGE_RECORDS_SQL = f"""
SELECT page_id, payload_bytes, payload_digest, IF(original IS NULL, 'response', 'revisit') AS record_type,
    original AS refers_to
FROM (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY html) AS first_page,
        IF(payload_bytes >= {MIN_REVISIT_BYTES}, nullif(first_page, page_id), NULL) AS original
    FROM pages
)
"""


def pages_to_captures(pages: DataFrame) -> DataFrame:
    """Select ``page_id``, ``url``, and ``html`` as a UTF-8 ``payload`` (empty if null) for ``write_archives``."""
    return pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )


def write_archives(
    captures: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: datetime | None = None,
) -> DataFrame:
    """Write each (``page_id``, ``url``, ``payload``) row to a new folder as a WARC record with generated headers.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is written as a response and
    the rest as revisits. Only headers are shuffled by digest; payloads are shuffled at most once, by id, with hot keys
    salted. Rows with a null id are always responses, duplicate rows produce duplicate records, and other columns are
    ignored. Null payloads become empty, missing URLs ``about:blank``, and header-unsafe URL characters percent-encoded.

    Returns the ``manifest`` table (``file_name``, ``records``), which is written last. Empty input writes no archives.
    """
    spark = captures.sparkSession
    ship_package(spark)
    folder = storage.qualify_path(spark, folder)
    if storage.exists(spark, folder):
        raise InputError(f"{folder} already exists")
    timestamp = (date or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"pages-{TaskContext.get().partitionId():08d}.warc.gz"
        num_records = 0
        with atomic_output(f"{folder}/{file_name}") as archive:
            archive.write(encode_warcinfo(file_name, timestamp))
            for batch in chain([first_batch], batches):
                for row_slice in slices_by_size(batch["payload"], _BYTES_PER_BATCH):
                    archive.write(
                        b"".join(
                            encode_capture(capture, timestamp)
                            for capture in batch[row_slice].to_pylist()
                        )
                    )
                num_records += batch.num_rows
        yield pa.RecordBatch.from_pylist(
            [{"file_name": file_name, "records": num_records}]
        )

    payload = F.coalesce("payload", F.lit(b""))
    hashed_captures = captures.select(
        F.col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        F.length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )
    join_key = F.struct("page_id", "digest").alias("capture")
    headers = stored(hashed_captures.drop("payload"), "headers")
    revisits = stored(
        _find_revisits(headers, min_revisit_bytes).select(join_key, "original"),
        "revisits",
    )
    records = lookup_join(
        hashed_captures.select("*", join_key),
        revisits,
        "capture",
        "left",
        key_sizes=count_rows(headers, join_key),
    )
    records = records.drop("capture").withColumn(
        "payload", F.when(F.isnull("original"), F.col("payload"))
    )
    manifest_path = storage.join_path(folder, "manifest")
    records.mapInArrow(write_archive, "file_name string, records bigint").write.parquet(
        manifest_path
    )
    return spark.read.parquet(storage.escape_glob(manifest_path))


def _find_revisits(headers: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id``, ``digest`` and ``original`` for each capture that duplicates an earlier page's payload."""
    headers = headers.where(
        F.isnotnull("page_id") & (F.col("size") >= min_revisit_bytes)
    )
    digest_groups = headers.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("original"), F.count("*").alias("rows")
    )
    duplicates = stored(digest_groups.where("rows > 1"), "originals")
    joined = salted_join(
        headers.drop("url"),
        duplicates,
        "digest",
        key_sizes=duplicates,
        spread_by="page_id",
    )
    return (
        joined.where("page_id != original.page_id")
        .select("page_id", "digest", "original")
        .distinct()
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses and revisits from a folder's ``.warc`` and ``.warc.gz`` files, streaming each in a single task.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``declared_digest``, ``original_id`` (the
    record a revisit refers to) and ``payload``, which is null for revisits. Missing headers are returned as null.
    """
    ship_package(spark)
    files = spark.read.load(
        storage.escape_glob(folder), "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return files.select("path").mapInArrow(
        _read_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for hadoop_path in chain.from_iterable(
        batch["path"].to_pylist() for batch in batches
    ):
        file_system, path = resolve_arrow_path(hadoop_path)
        with io.BufferedReader(file_system.open_input_stream(path), 1 << 16) as stream:
            for record in decode_captures(stream, hadoop_path):
                buffer.append(record)
                buffer_size += sum(
                    len(value)
                    for value in record.values()
                    if isinstance(value, str | bytes)
                )
                if buffer_size >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def resolve_revisits(
    records: DataFrame, inherited_cols: tuple[str, ...] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``inherited_cols`` from its original response, and add that page's id as ``refers_to``.

    Only referenced responses are joined, and hot keys are salted to avoid skew. Revisits with no matching response are
    kept, with nulls in these columns.
    """
    records = stored(records.drop("refers_to"), "records")
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", *inherited_cols
    )
    revisits = records.where("record_type = 'revisit'").drop(*inherited_cols)
    revisit_counts = stored(count_rows(revisits, "original_id"), "visits")
    original_counts = count_rows(originals, "original_id")
    revisited = lookup_join(
        originals,
        revisit_counts.drop("rows"),
        "original_id",
        "left_semi",
        key_sizes=original_counts,
    )
    revisited = revisited.dropDuplicates(["original_id"])
    resolved = salted_join(
        revisits,
        revisited,
        "original_id",
        "left",
        key_sizes=revisit_counts,
        spread_by="record_id",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def warc_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Archive all pages in the shared folder, read them back, and report each page's payload size and digest."""
    folder = new_workspace(spark, "archives")
    write_archives(pages_to_captures(read_table(spark, location, "pages")), folder)
    payload_stats = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = (
        read_archives(spark, folder)
        .withColumns(payload_stats)
        .drop("payload", "url", "declared_digest")
    )
    return resolve_revisits(records, tuple(payload_stats)).select(
        "page_id", *payload_stats, "record_type", "refers_to"
    )
