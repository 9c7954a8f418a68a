"""Find and remove documents that contain an evaluation benchmark item, verbatim or lightly edited.

Each text is scanned with a sliding window of about the item's length. Windows whose SimHash is within Hamming distance
``radius`` of one of the item's hashes are candidates, which are verified by exact similarity. A copy that differs only
in case, whitespace or punctuation has distance zero and is always found; an edited copy is found if one of its windows
is within the radius.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from triplint.llm.corpus import read_documents
from triplint.llm.tasks import ship_package, slices_by_size
from triplint.llm.window_search import PassageIndex
from triplint.runtime.shared_folder import stored
from triplint.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 7

# Bytes of benchmark text to index and broadcast at a time. A larger benchmark needs one corpus scan per block.
BLOCK_BYTES = 4 << 20

_BYTES_PER_SEARCH = 1 << 19


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item found in it.

    The columns are ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``similarity``. ``first_word`` is the
    zero-based word offset of the most similar match, with ties broken by earliest position. Texts and items that are
    null or contain at most one word of up to three letters never match, and an item shorter than a shingle only matches
    word for word. Duplicate documents produce duplicate rows, while items are deduplicated. Null ids are passed through
    and other columns are ignored. Documents are not shuffled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")

    def find_block_matches(items: list[Row]) -> DataFrame:
        item_ids = pa.array([item.item_id for item in items], pa.int64())
        broadcast_index = spark.sparkContext.broadcast(
            (item_ids, PassageIndex([item.text for item in items], radius))
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ids, index = broadcast_index.value
            for batch in batches:
                if batch_matches := list(
                    _matches(index, batch["text"], shingle_words, min_similarity)
                ):
                    rows, passages, starts, similarities = map(
                        list, zip(*batch_matches)
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"].take(rows),
                            "item_id": ids.take(passages),
                            "first_word": starts,
                            "n_words": [
                                len(index.words[passage]) for passage in passages
                            ],
                            "similarity": similarities,
                        }
                    )

        schema = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double"
        matches = stored(texts.mapInArrow(search_partition, schema), "leaks")
        broadcast_index.destroy()
        return matches

    matches, *remaining_matches = map(
        find_block_matches, _partition_benchmark(benchmark, block_bytes)
    )
    for block_matches in remaining_matches:
        matches = matches.unionByName(block_matches)
    return matches


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would match, preserving all columns. Null and empty texts are kept.

    Each row is filtered on its text alone, so ids are not used and no join or shuffle is needed. If the benchmark spans
    several blocks, the remaining rows are materialised between blocks.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def build_clean_filter(items: list[Row]) -> Column:
        broadcast_index = spark.sparkContext.broadcast(
            PassageIndex([item.text for item in items], radius)
        )

        @F.arrow_udf("boolean")
        def is_clean(texts: pa.Array) -> pa.Array:
            contaminated = [
                row
                for row, *_ in _matches(
                    broadcast_index.value, texts, shingle_words, min_similarity
                )
            ]
            return pa.array(np.isin(np.arange(len(texts)), contaminated, invert=True))

        return is_clean("text")

    for block_id, items in enumerate(_partition_benchmark(benchmark, block_bytes)):
        docs = (stored(docs, "clean-so-far") if block_id else docs).where(
            build_clean_filter(items)
        )
    return docs


def _matches(
    index: PassageIndex, texts: pa.Array, shingle_words: int, min_similarity: float
) -> Iterator[tuple[int, int, int, float]]:
    """Run ``PassageIndex.matches`` on a batch of any size, one chunk of texts at a time."""
    for chunk in slices_by_size(texts, _BYTES_PER_SEARCH):
        for row, *match in index.matches(
            texts[chunk].to_pylist(), shingle_words, min_similarity
        ):
            yield chunk.start + row, *match


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Deduplicate the items and hash-partition them into blocks, deriving the block count from their total size."""
    items = stored(
        benchmark.select(F.col("item_id").cast("bigint"), "text").distinct(),
        "benchmark",
    )
    num_blocks = (
        1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    )
    for block_id in range(num_blocks):
        yield items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).collect()


def read_benchmark(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``benchmark`` table: ``item_id`` and ``text``."""
    return read_table(spark, location, "benchmark")


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Return the contaminated documents with each matched item and its position. Clean documents are omitted."""
    return find_contamination(
        read_documents(spark, location), read_benchmark(spark, location)
    )
