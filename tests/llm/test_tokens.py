"""Tests that tokenization, packing and token files match the ids from tokenizing each full text directly."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    create_docs_df,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support.results import assert_same_table, get_file_mtimes, records
from triplint import InputError
from triplint.llm import tokenizing
from triplint.llm.bin_search import best_fit_decreasing, improve_by_swaps
from triplint.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_documents,
    pack_pieces,
    sequence_packing,
)
from triplint.llm.token_files import read_token_files, token_id_files, write_token_files
from triplint.runtime.session import session_setting

WORD_TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_TOKENIZER_PATH = WORD_TOKENIZER_PATH.with_name("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(str(WORD_TOKENIZER_PATH))
ENCODER = tokenizing.Encoder(WORD_TOKENIZER_PATH.read_text())


def get_token_ids(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def encode_each(encoder, texts):
    ids, end_offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, end_offsets[:-1])]


def get_sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    return list(sequence_lengths.values())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text() | st.text(" \n\t'stΣİ́ <|>1.é"), min_size=1, max_size=4))
def test_cached_word_encoding_matches_full_text_encoding(texts):
    assert ENCODER.by_word
    assert encode_each(ENCODER, texts) == [get_token_ids(text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 100)
    for seed in (1, 2, 1):
        assert encode_each(ENCODER, [generate_text(seed, 50)]) == [
            get_token_ids(generate_text(seed, 50))
        ]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    encoder = tokenizing.Encoder(BYTE_TOKENIZER_PATH.read_text())
    texts = ["a  b\n", "", " a"]
    assert encode_each(encoder, texts) == [
        get_token_ids(text, Tokenizer.from_file(str(BYTE_TOKENIZER_PATH)))
        for text in texts
    ]


def test_swaps_reduce_best_fit_bin_count():
    lengths = np.array([4, 4, 3, 3, 3, 3])
    initial_bins = best_fit_decreasing(lengths, 10)
    assert initial_bins.max() + 1 == 3
    assert np.bincount(
        improve_by_swaps(lengths, initial_bins, 10), lengths
    ).tolist() == [10, 10]


def test_local_search_applies_two_for_one_swap():
    # No single move or one-for-one swap improves these bin loads, but swapping 4 + 4 for 9 does.
    lengths = np.array([11, 4, 4, 9, 9, 3])
    bins = np.array([0, 0, 0, 1, 1, 2])
    assert np.bincount(improve_by_swaps(lengths, bins, 20), lengths).tolist() == [
        20,
        20,
    ]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=200).map(np.array))
def test_local_search_never_exceeds_capacity_or_worsens_packing(lengths):
    initial_bins = best_fit_decreasing(lengths, 50)
    loads_before = np.bincount(initial_bins, lengths)
    loads_after = np.bincount(improve_by_swaps(lengths, initial_bins, 50), lengths)
    assert 0 < loads_after.min() and loads_after.max() <= 50
    assert (
        len(loads_after) <= len(loads_before)
        and (loads_after**2).sum() >= (loads_before**2).sum()
    )


def test_packing_sample_preserves_tokens_with_high_utilization(spark, sample):
    pieces = records(sequence_packing(spark, sample))
    expected = [
        (
            doc["doc_id"],
            start // 2048,
            start,
            len(chunk := ids[start : start + 2048]),
            zlib.crc32(as_bytes(chunk)),
        )
        for doc, ids in (
            (doc, [*get_token_ids(doc["text"]), 0])
            for doc in read_table_rows(sample, "documents")
        )
        for start in range(0, len(ids), 2048)
    ]
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    sequence_lengths = get_sequence_lengths(pieces)
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 2048
    )


def test_multi_group_packing_of_edge_cases_is_independent_of_partitioning(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "x"),
        (20, "a " * 63),
        (21, "a " * 64),
    ]
    pieces_df = split_into_pieces(
        add_conflicting_columns(create_docs_df(spark, rows), "piece", "length", "ids"),
        capacity=64,
    )
    packed_df = pack_pieces(
        add_conflicting_columns(pieces_df, "offset", "sequence_id"),
        64,
        pieces_per_group=100,
    )
    packed_pieces = records(packed_df)
    assert max(get_sequence_lengths(packed_pieces)) <= 64
    assert sum(get_sequence_lengths(packed_pieces)) == sum(
        len(get_token_ids(text)) + 1 for _, text in rows
    )
    assert sorted(
        piece["length"] for piece in packed_pieces if piece["doc_id"] in (20, 21)
    ) == [1, 64, 64]
    assert_same_table(
        packed_df, pack_pieces(pieces_df.repartition(5), 64, pieces_per_group=100)
    )

    sequences = collect_by_key(assemble_sequences(packed_df), "sequence_id")
    for piece in packed_pieces:
        assert sequences[piece["sequence_id"]]["ids"][4 * piece["offset"] :].startswith(
            piece["ids"]
        )


@pytest.mark.parametrize("hot_id", ["7L", "NULL"])
def test_packing_distributes_hot_key_across_groups(spark, hot_id):
    pieces_df = spark.range(3_000).selectExpr(
        f"IF(id % 3 = 0, {hot_id}, id) AS doc_id", "0 AS piece", "100L AS length"
    )
    packed_pieces = records(
        pack_pieces(
            add_conflicting_columns(pieces_df, "row", "rows", "by_id", "_metadata"),
            pieces_per_group=100,
        )
    )
    assert len(packed_pieces) == 3_000 and {
        piece["_metadata"] for piece in packed_pieces
    } == {"unrelated"}
    assert (
        len({(piece["sequence_id"], piece["offset"]) for piece in packed_pieces})
        == 3_000
    )
    assert (
        np.bincount([piece["sequence_id"] % 30 for piece in packed_pieces]).max() < 200
    )


def test_sample_token_files_match_tokenizer_output(spark, sample):
    rows_by_id = collect_by_key(token_id_files(spark, sample))
    start = 0
    for doc in sorted(
        read_table_rows(sample, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = [*get_token_ids(doc["text"]), 2]
        assert tuple(rows_by_id[doc["doc_id"]].values()) == (
            doc["doc_id"],
            start,
            len(ids),
            zlib.crc32(as_bytes(ids)),
        )
        start += len(ids)


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_sharded_edge_cases_are_readable_with_numpy_memmap(
    spark, tmp_path, end_id, dtype
):
    sorted_rows = [
        (None, "no id"),
        (-5, "first"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "a"),
        (50, "a"),
        (50, "b"),
    ]
    docs_df = add_conflicting_columns(
        create_docs_df(spark, reversed(sorted_rows)), "shard", "tokens", "start"
    )
    output_dir = tmp_path / "with space"
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        manifest = records(
            write_token_files(docs_df, str(output_dir), end_id=end_id).orderBy("shard")
        )
    expected = [[*get_token_ids(text), end_id] for _, text in sorted_rows]

    memmaps = [
        np.memmap(output_dir / f"{entry['shard']}.tokens", dtype, "r")
        for entry in manifest
    ]
    assert len(memmaps) > 2 and np.concatenate(memmaps).tolist() == sum(expected, [])
    stored_rows = records(read_token_files(spark, str(output_dir)).orderBy("start"))
    assert [row["doc_id"] for row in stored_rows] == [
        doc_id for doc_id, _ in sorted_rows
    ]
    assert [row["ids"] for row in stored_rows] == [as_bytes(ids) for ids in expected]
    assert [row["start"] for row in stored_rows] == np.cumsum([0, *map(len, expected)])[
        :-1
    ].tolist()

    mtimes_before = get_file_mtimes(output_dir)
    with pytest.raises(InputError, match="already holds"):
        write_token_files(docs_df, str(output_dir))
    assert get_file_mtimes(output_dir) == mtimes_before


@pytest.mark.parametrize("hot_id", [7, None])
def test_hot_key_duplicates_are_distributed_across_shards(spark, tmp_path, hot_id):
    doc_id = F.when(F.col("id") % 3 == 0, hot_id).otherwise(F.col("id"))
    docs_df = spark.range(3_000, numPartitions=20).select(
        doc_id.alias("doc_id"), F.lit("two words").alias("text")
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        manifest_df = write_token_files(docs_df, str(tmp_path))
    assert max(shard["documents"] for shard in records(manifest_df)) < 600
    written_df = (
        read_token_files(spark, str(tmp_path)).orderBy("start").select("doc_id")
    )
    assert written_df.collect() == docs_df.select("doc_id").orderBy("doc_id").collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert pack_documents(documents(spark, [])).collect() == []
    assert write_token_files(documents(spark, []), str(tmp_path)).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
