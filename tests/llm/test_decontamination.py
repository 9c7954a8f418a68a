"""Tests that decontamination detects benchmark items at any offset and preserves clean documents."""

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_docs_df,
    get_executed_plan,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support.results import records
from triplint.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
)
from triplint.llm.window_search import (
    MultiIndex,
    PassageIndex,
    plain_words,
    weighted_similarity,
    window_fingerprints,
)


def matches(passages, *texts):
    return sorted(PassageIndex(passages, 7).matches(texts, 5, 0.8))


@pytest.mark.parametrize("sizes", [[1, 2, 40], [3, 300, 2_000]])
def test_window_fingerprints_match_bitwise_majority_vote(sizes):
    hashes = np.random.default_rng(1).integers(
        0, 2**64, 1_000, np.uint64
    ) | np.uint64(255)
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64)) & 1
    for size, fingerprints in zip(sizes, window_fingerprints(hashes, sizes)):
        votes = [
            2 * bits[start : start + size].sum(axis=0) > size
            for start in range(len(hashes) - size + 1)
        ]
        assert fingerprints.tolist() == [
            sum(1 << bit for bit in np.flatnonzero(vote).tolist()) for vote in votes
        ]


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_multi_index_finds_all_fingerprints_within_hamming_radius(radius):
    rng = np.random.default_rng(2)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    queries = np.tile(fingerprints, 5) ^ np.packbits(
        rng.random((1_500, 64)) < rng.random((1_500, 1)) / 5
    ).view(np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(MultiIndex(fingerprints, radius).search(queries)) == set(
        map(tuple, expected.tolist())
    )


def test_similarity_weights_shingles_by_length_and_count():
    assert weighted_similarity(
        plain_words("a a long"), plain_words("a long other"), 1
    ) == (1 + 4) / (2 + 4 + 5)


@pytest.mark.parametrize("length", [1, 4, 15, 39, 300])
@pytest.mark.parametrize("before", [0, 8_185, 20_000])
def test_detects_reformatted_item_at_any_offset(length, before):
    item = generate_text(1, length)
    reformatted = "“" + item.upper().replace(" ", ",\n ") + "”"
    assert matches(
        [generate_text(9, 30), item],
        "clean",
        f"{generate_text(2, before)} {reformatted}",
    ) == [(1, 1, before, 1.0)]


def test_ignores_items_split_across_documents_or_reordered():
    words = generate_text(1, 40).split()
    assert (
        matches(
            [" ".join(words)],
            " ".join(words[:20]),
            " ".join(words[20:]),
            " ".join(sorted(words)),
        )
        == []
    )


def test_recall_of_edited_items_meeting_similarity_threshold():
    items = [generate_text(seed, 60 + seed % 40) for seed in range(200)]
    edited_items = [
        " ".join([*item.split()[:30], "edited", *item.split()[31:]]) for item in items
    ]
    expected_indices = {
        index
        for index, pair in enumerate(zip(items, edited_items))
        if weighted_similarity(*map(plain_words, pair), 5) >= 0.8
    }
    matched_indices = {
        index
        for index, *_ in matches(
            items,
            *(
                f"{generate_text(500, 20)} {item} {generate_text(501, 20)}"
                for item in edited_items
            ),
        )
    }
    assert len(expected_indices) > 150 and len(
        matched_indices & expected_indices
    ) >= 0.95 * len(expected_indices)


def test_benchmark_contamination_on_sample_data(spark, sample):
    items = read_table_rows(sample, "benchmark")
    expected = [
        (doc["doc_id"], item["item_id"], 1.0)
        for doc in read_table_rows(sample, "documents")
        for item in items
        if item["text"] in doc["text"]
    ]
    actual = (
        benchmark_contamination(spark, sample)
        .select("doc_id", "item_id", "similarity")
        .collect()
    )
    assert expected and sorted(actual) == sorted(expected)


@pytest.mark.parametrize("block_bytes", [200, 10_000])
def test_handles_edge_cases_with_one_or_multiple_benchmark_blocks(spark, block_bytes):
    first = generate_text(1, 20)
    second = generate_text(2, 30)
    benchmark_df = create_docs_df(
        spark, [(1, first), (1, first), (None, second), (3, None), (4, "?!")]
    ).toDF("item_id", "text")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{first} {second} {first}"),
        (21, first),
        (21, first),
        (None, second),
    ]
    docs = add_conflicting_columns(
        create_docs_df(spark, rows), "item_id", "similarity", "first_word"
    )
    contamination_df = find_contamination(docs, benchmark_df, block_bytes=block_bytes)
    assert [
        tuple(row)
        for row in contamination_df.orderBy("doc_id", "item_id")
        .drop("similarity")
        .collect()
    ] == [
        (None, None, 0, 30),
        (20, None, 20, 30),
        (20, 1, 0, 20),
        (21, 1, 0, 20),
        (21, 1, 0, 20),
    ]
    clean_df = drop_contaminated(docs, benchmark_df, block_bytes=block_bytes)
    assert records(clean_df.orderBy("doc_id")) == records(docs.where("doc_id < 20"))


def test_keeps_clean_row_sharing_id_with_contaminated_row(spark):
    item = generate_text(1, 20)
    clean_text = generate_text(2, 100_000)
    rows = [
        (doc_id, text)
        for doc_id in (None, 1)
        for text in (clean_text, f"{clean_text} {item}")
    ]
    clean_df = drop_contaminated(
        create_docs_df(spark, rows).coalesce(1),
        documents(spark, [item]).toDF("item_id", "text"),
    )
    assert clean_df.collect() == [(None, clean_text), (1, clean_text)]
    assert "Exchange" not in get_executed_plan(clean_df)


def test_handles_empty_documents_or_benchmark(spark):
    non_empty_df = documents(spark, ["a few words"])
    empty_df = documents(spark, [])
    assert (
        find_contamination(non_empty_df, empty_df.toDF("item_id", "text")).collect()
        == []
    )
    assert (
        find_contamination(empty_df, non_empty_df.toDF("item_id", "text")).collect()
        == []
    )
    assert (
        drop_contaminated(non_empty_df, empty_df.toDF("item_id", "text")).collect()
        == non_empty_df.collect()
    )
    assert (
        drop_contaminated(empty_df, non_empty_df.toDF("item_id", "text")).collect()
        == []
    )
