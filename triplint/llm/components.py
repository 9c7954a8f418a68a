"""Compute the connected components of a graph with 64-bit node ids by repeated contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplint.llm.tasks import ship_package
from triplint.operators.joins import salted_join
from triplint.runtime.shared_folder import stored

# Number of edges that one task holds in memory (16 MB).
EDGES_PER_TASK = 1_000_000

# The multiplier is odd so that multiplication permutes the 64-bit integers.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given pairs with vectorised union-find. ``roots`` maps each node to the smallest member of its set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, depth: int = 0
) -> DataFrame:
    """Return ``node`` and ``component`` for every node in ``left`` or ``right``. A component's id is one of its nodes.

    Edges are repartitioned evenly, regardless of node degree, with the partition count derived from the edge count.
    Each task runs union-find on its own edges, every node takes the lowest-ranked of its local roots as its leader,
    and the contracted graph of leaders is solved recursively. Ranks are rehashed at each depth, so even a long chain
    shrinks by a constant factor per round. The recursion ends when the remaining edges fit in one task.
    """
    ship_package(edges.sparkSession)
    edges = stored(edges.select("left", "right"), "links")
    n_tasks = max(1, -(-edges.count() // links_per_task))

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if local_batches := list(batches):
            yield _find_local_roots(pa.Table.from_batches(local_batches), depth)

    roots = stored(
        edges.repartition(n_tasks).mapInArrow(
            find_roots, "node bigint, leader bigint, rank bigint"
        ),
        "stars",
    )
    if n_tasks == 1:
        return roots.select("node", F.col("leader").alias("component"))

    leader_aggs = [
        F.min_by("leader", "rank").alias("leader"),
        F.count("*").alias("rows"),
    ]
    leaders = stored(roots.groupBy("node").agg(*leader_aggs), "leaders")
    half_contracted = salted_join(
        roots, leaders.selectExpr("node", "leader AS left"), "node", key_sizes=leaders
    )
    half_contracted = stored(
        half_contracted.selectExpr("left", "leader AS node").distinct(), "half-links"
    )
    contracted = salted_join(
        half_contracted,
        leaders.selectExpr("node", "leader AS right"),
        "node",
        spread_by="left",
    )
    labels = connected_components(
        contracted.where("left != right").drop("node").distinct(),
        links_per_task,
        depth + 1,
    )
    labelled = salted_join(
        leaders,
        labels.withColumnRenamed("node", "leader"),
        "leader",
        "left",
        spread_by="node",
    )
    return stored(
        labelled.select("node", F.coalesce("component", "leader").alias("component")),
        "components",
    )


def _find_local_roots(edges: pa.Table, depth: int) -> pa.RecordBatch:
    nodes = np.concatenate([edges["left"].to_numpy(), edges["right"].to_numpy()])
    ranks, first_index, local_ids = np.unique(
        _compute_node_ranks(nodes, depth), return_index=True, return_inverse=True
    )
    roots = merge_roots(np.arange(len(ranks)), *np.split(local_ids, 2))
    return pa.record_batch(
        {
            "node": nodes[first_index],
            "leader": nodes[first_index[roots]],
            "rank": ranks[roots],
        }
    )


def _compute_node_ranks(nodes: np.ndarray, depth: int) -> np.ndarray:
    """Hash node ids to collision-free ranks, with a different ordering at each depth."""
    hashes = nodes.view(np.uint64)
    for _ in range(depth + 2):
        hashes = (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER
    return hashes.view(np.int64)
