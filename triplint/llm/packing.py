"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.llm.bin_search import best_fit_decreasing, improve_by_swaps
from triplint.llm.corpus import read_documents
from triplint.llm.tasks import expand_ranges, ship_package, slices_by_size
from triplint.llm.tokenizing import BYTES_PER_CALL, Vocabulary
from triplint.operators.counting import count_rows
from triplint.operators.joins import lookup_join
from triplint.runtime.shared_folder import stored

SEQUENCE_LENGTH = 2048
END_ID = 0

# Target number of pieces packed together by one task. Each group may end with one partially filled sequence.
PIECES_PER_GROUP = 8192

# A group larger than this multiple of the target size is skewed by duplicate rows rather than by chance.
_MAX_SKEW_FACTOR = 3


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Each row has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text yields one piece containing only ``end_id``.
    Duplicate rows yield duplicate pieces, a null ``doc_id`` is preserved, and other columns are ignored.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_size(batch["text"], BYTES_PER_CALL):
                token_ids, token_counts = vocabulary.encode(
                    batch["text"][row_slice], end_id
                )
                doc_indices, piece_indices = expand_ranges(
                    np.zeros_like(token_counts), -(-token_counts // capacity)
                )
                lengths = np.minimum(
                    token_counts[doc_indices] - piece_indices * capacity, capacity
                )
                chunks = np.split(
                    token_ids.astype("<u4", copy=False), np.cumsum(lengths)[:-1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": lengths,
                        "ids": pa.array(
                            [chunk.tobytes() for chunk in chunks], pa.binary()
                        ),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Bin-pack pieces into as few sequences as the search finds, adding or replacing ``sequence_id`` and ``offset``.

    Pieces are hash-partitioned into evenly sized groups, each of which has the length distribution of the whole corpus
    and is packed by ``bin_search``. Offsets within a sequence start at 0 and leave no gaps. Sequence ids are not
    consecutive. Ties are broken by ``doc_id`` and ``piece``, so the result is deterministic across retries. It is also
    independent of the input partitioning, unless an id is so skewed that its pieces are redistributed by file position.
    Other columns are preserved. Every ``length`` must be between 1 and ``capacity``.
    """
    ship_package(pieces.sparkSession)
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    num_groups = max(1, -(-pieces.count() // pieces_per_group))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "length")]
        )
        lengths = group["length"].fill_null(0).to_numpy().astype(np.int64)
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"Every piece must have from 1 to {capacity} tokens")
        bins = improve_by_swaps(
            lengths, best_fit_decreasing(lengths, capacity), capacity
        )
        packed = group.drop_columns("sequence_id").append_column(
            "sequence_id", [bins * num_groups + key[0].as_py()]
        )
        return packed.append_column("offset", [_compute_offsets(lengths, bins)])

    schema = f"{pieces.schema.toDDL()}, sequence_id bigint, offset bigint"
    return (
        _assign_groups(pieces, num_groups, _MAX_SKEW_FACTOR * pieces_per_group)
        .groupBy("sequence_id")
        .applyInArrow(pack_group, schema)
    )


def _assign_groups(
    stored_pieces: DataFrame, num_groups: int, max_pieces: int
) -> DataFrame:
    """Add each piece's group index as ``sequence_id``. A group's later sequence ids use a stride of ``num_groups``.

    Pieces with duplicate or null ids can hash to the same group. A skewed group with more than ``max_pieces`` pieces
    is redistributed across all groups by hashing each piece's file name and row index.
    """
    metadata = stored_pieces.metadataColumn("_metadata")
    hashed_pieces = stored_pieces.select(
        F.struct("*").alias("row"),
        F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(num_groups)).alias(
            "by_id"
        ),
        F.pmod(
            F.xxhash64(metadata.file_name, metadata.row_index), F.lit(num_groups)
        ).alias("by_place"),
    )
    sizes = stored(count_rows(hashed_pieces, "by_id"), "group-sizes")
    skew_flagged = lookup_join(
        hashed_pieces,
        sizes.where(F.col("rows") > max_pieces),
        "by_id",
        "left",
        key_sizes=sizes,
    )
    return skew_flagged.selectExpr(
        "row.*", "IF(rows IS NULL, by_id, by_place) AS sequence_id"
    )


def _compute_offsets(lengths: np.ndarray, bins: np.ndarray) -> np.ndarray:
    order = np.argsort(bins, kind="stable")
    prefix_sums = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty_like(prefix_sums)
    offsets[order] = (
        prefix_sums - prefix_sums[np.searchsorted(bins[order], bins[order])]
    )
    return offsets


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize, split and pack documents, returning each piece with its token ids, sequence id and offset."""
    return pack_pieces(split_into_pieces(docs, tokenizer_path, capacity), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, and its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces.ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces.doc_id.alias("doc_ids"),
        sorted_pieces.offset.alias("offsets"),
    )


def sequence_packing(spark: SparkSession, location: str) -> DataFrame:
    """Return each piece's sequence id and offset. Token ids are replaced by a checksum to avoid shuffling them."""
    pieces = split_into_pieces(read_documents(spark, location))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
