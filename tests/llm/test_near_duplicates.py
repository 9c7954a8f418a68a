"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    create_docs_df,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support.results import records
from triplint.llm.components import connected_components
from triplint.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    simhash,
    simhash_components,
)
from triplint.llm.pigeonhole import (
    allocate_thresholds,
    choose_partition_count,
    group_correlated_bits,
    find_hamming_edges,
)
from triplint.operators import joins
from triplint.runtime.frames import create_local_dataframe
from triplint.runtime.session import session_setting


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def find_near_pairs(fingerprints, radius):
    return [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize("text", EDGE_CASE_TEXTS, ids=range(len(EDGE_CASE_TEXTS)))
def test_simhash_matches_reference_on_edge_cases(text):
    assert simhash((text or "").encode()) % 2**64 == reference_simhash(text)


def test_thresholds_cover_radius_at_minimum_cost():
    rng = np.random.default_rng(1)
    costs = [
        np.pad(np.cumsum(rng.random((50, 5)) ** 4, axis=1), ((0, 0), (1, 0)))
        for _ in range(3)
    ]
    allocations = np.column_stack(allocate_thresholds(costs, 4)) + 1
    candidates = [
        allocation
        for allocation in itertools.product(range(6), repeat=3)
        if sum(allocation) == 5
    ]
    for row, allocation in enumerate(allocations):
        assert tuple(allocation) == min(
            candidates,
            key=lambda candidate: sum(
                cost[row, n] for cost, n in zip(costs, candidate)
            ),
        )


def test_bit_partition_count_decreases_as_corpus_grows():
    assert [
        choose_partition_count(corpus_size, 4) for corpus_size in (0, 10**8, 10**10)
    ] == [3, 3, 2]


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(2).integers(0, 2, (2_000, 64))
    bits[:, ::4] = bits[:, :1]
    groups = group_correlated_bits(bits.T @ bits / len(bits), 3)
    assert sorted(np.concatenate(groups)) == list(range(64))
    assert set(range(0, 64, 4)) <= set(groups[0])


@pytest.mark.parametrize(
    ("radius", "partitions", "tile_rows"), [(4, 3, 64), (3, 2, 4096), (4, 8, 4096)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, radius, partitions, tile_rows
):
    rng = random.Random(3)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    dense_cluster = [2**64 - 1 - rng.getrandbits(9) for _ in range(600)]
    chains = [
        value
        for _ in range(60)
        for value in itertools.accumulate(
            rng.choices([3, 4, 5], k=6), flip_random_bits, initial=rng.getrandbits(64)
        )
    ]
    fingerprints = {value - 2**63 for value in dense_cluster + chains}
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], {"fingerprint": "bigint"}
    )
    edges = find_hamming_edges(fingerprints_df, radius, partitions, tile_rows).collect()
    pairs = find_near_pairs(fingerprints, radius)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs
    )
    assert len(edges) < len(pairs)


def test_connected_components_on_path_and_star_graphs_exceeding_task_edge_limit(spark):
    edges = (
        [(node, node + 1) for node in range(400)]
        + [(-1, -node) for node in range(2, 400)]
        + [(900, 901)] * 3
    )
    edges_df = create_local_dataframe(
        spark, edges, {"left": "bigint", "right": "bigint"}
    )
    assignments = connected_components(edges_df, links_per_task=100).collect()
    nodes = {node for edge in edges for node in edge}
    assert (
        len(assignments) == len(nodes)
        and len({row.component for row in assignments}) == 3
    )
    assert reference_components(nodes, assignments) == reference_components(
        nodes, edges
    )


def test_simhash_components_on_sample_data(spark, small_sample):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in read_table_rows(small_sample, "documents")
    }
    components = reference_components(
        fingerprints.values(), find_near_pairs(set(fingerprints.values()), 4)
    )
    assert collect_by_key(simhash_components(spark, small_sample)) == {
        doc_id: {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fingerprint]
            ),
        }
        for doc_id, fingerprint in fingerprints.items()
    }


def test_keeps_one_document_per_group_with_edge_cases_and_duplicates(spark):
    long_text = generate_text(1, 3_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (21, long_text + " more"),
        (20, long_text.upper()),
        (20, long_text.upper()),
    ]
    rows += [
        (None, "x"),
        *((doc_id, generate_text(2, 30)) for doc_id in range(100, 400)),
    ]
    docs = add_conflicting_columns(
        create_docs_df(spark, rows), "fingerprint", "component_id", "row", "number"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row["doc_id"] for row in records(deduped_df.orderBy("doc_id"))] == [
        None,
        0,
        *range(3, len(EDGE_CASE_TEXTS)),
        20,
        100,
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_spreads_null_ids_across_partitions_and_deduplicates_hot_key(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    docs = spark.range(1_500, numPartitions=15).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS doc_id",
        "concat('text ', id) AS text",
    )
    with (
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        deduped_rows = records(
            drop_near_duplicates(docs).withColumn("task", F.spark_partition_id())
        )
    assert len(deduped_rows) == 1_001
    assert [row["text"] for row in deduped_rows if row["doc_id"] == -1] == ["text 1"]
    assert len({row["task"] for row in deduped_rows if row["doc_id"] is None}) > 1


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
