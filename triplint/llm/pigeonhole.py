"""Link 64-bit fingerprints within a Hamming radius, using the generalised pigeonhole principle.

Divide the bits into partitions and give partition ``i`` a threshold ``t[i]`` of -1 or more. If the ``t[i] + 1`` sum
to ``radius + 1``, two fingerprints within the radius differ by at most ``t[i]`` bits in some partition ``i``. This
holds for any partitions and any such thresholds, so they can be chosen per fingerprint to minimise search cost.
Estimates affect only performance, never the result. See Qin et al., "GPH: Similarity Search in Hamming Space", 2018.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplint.llm.components import merge_roots
from triplint.llm.tasks import expand_ranges, ship_package, slices_by_weight
from triplint.operators.joins import lookup_join
from triplint.runtime.shared_folder import stored

BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 30

# Target number of indexed fingerprints per tile. A tile holds up to 16 times as many probes.
TILE_ROWS = 4096

_HISTOGRAM_BITS = 11
_ROWS_PER_BATCH = 1 << 19
_FINGERPRINTS_PER_TASK = 1 << 17


@dataclass(frozen=True)
class BitPartition:
    """A subset of the bit positions, with statistics on their values in the corpus."""

    bits: np.ndarray
    nearby: list[
        np.ndarray
    ]  # per bit slice: [value, distance] -> fraction of fingerprints at that distance

    def costs(self, prints: np.ndarray, total: int) -> np.ndarray:
        """Estimate each fingerprint's cost at thresholds -1, 0, 1 and so on, assuming the slices are independent."""
        num_distances = self.nearby[0].shape[1]
        probs = np.tile(np.eye(1, num_distances), (len(prints), 1))
        for bits, table in zip(_histogram_slices(self.bits), self.nearby):
            slice_probs = table[extract_bits(prints, bits)]
            probs = np.column_stack(
                [
                    (probs[:, : d + 1] * slice_probs[:, d::-1]).sum(axis=1)
                    for d in range(num_distances)
                ]
            )
        probe_counts = np.array(
            [comb(len(self.bits), distance) for distance in range(num_distances)], float
        )
        return np.pad(
            np.cumsum(total * probs + PROBE_COST * probe_counts, axis=1),
            ((0, 0), (1, 0)),
        )


def find_hamming_edges(
    prints: DataFrame,
    radius: int,
    num_partitions: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``left``/``right`` edges with the same connected components as the graph of all pairs within the radius.

    ``prints`` is a materialised table of distinct ``fingerprint`` values. Every pair within the radius is found, but
    each task returns only a spanning forest of its pairs, so the edge count stays linear in the size of a
    near-duplicate group. ``num_partitions`` affects only the cost; by default it is chosen from the fingerprint count.
    """
    prints = prints.select("fingerprint")
    total = prints.count()
    num_partitions = num_partitions or choose_partition_count(total, radius)
    if not 2 <= num_partitions <= BITS or not 0 <= radius < BITS:
        raise ValueError(
            f"The search takes 2 to {BITS} partitions and a radius below {BITS}"
        )
    ship_package(prints.sparkSession)
    layout = learn_partitions(prints, total, radius, num_partitions)
    num_tasks = max(
        prints.sparkSession.sparkContext.defaultParallelism,
        1 + total // _FINGERPRINTS_PER_TASK,
    )
    entries = prints.repartition(num_tasks).mapInArrow(
        partial(_generate_index_and_probe_rows, layout, total, radius),
        "bucket bigint, fingerprint bigint, is_probe boolean",
    )
    tiles = _assign_tiles(
        entries, max(1, 2 * num_partitions * total // tile_rows), tile_rows
    )
    return tiles.groupBy("cell", "tile").applyInArrow(
        lambda tile: _verify_candidates(tile, radius), "left bigint, right bigint"
    )


def choose_partition_count(total: int, radius: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    A few wide partitions need more probes, while many narrow ones yield more candidates, which grow with the corpus.
    At radius 4, three are cheapest up to about a billion uniformly distributed fingerprints, and two beyond that. The
    count is capped at what one-bit thresholds require, because further probe savings are soon lost as the corpus grows.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        allocation = np.array_split(range(radius + 1), num_partitions)
        num_probes = sum(
            comb(width, distance)
            for units in allocation
            for distance in range(len(units))
        )
        return num_probes * (PROBE_COST + total / 2**width)

    return min(range(2, max(radius // 2 + 1, 2) + 1), key=estimate_cost)


def learn_partitions(
    prints: DataFrame, total: int, radius: int, num_partitions: int
) -> list[BitPartition]:
    """Build the bit partitions in two passes over the fingerprints: one for bit correlations, one for histograms."""
    cooccurrence = _sum_count_vectors(
        prints, _bit_cooccurrence_counts, BITS * BITS
    ).reshape(BITS, BITS) / max(total, 1)
    groups = group_correlated_bits(cooccurrence, num_partitions)
    slices = [bits for group in groups for bits in _histogram_slices(group)]
    num_bins = 1 << _HISTOGRAM_BITS

    def count_values(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(extract_bits(values, bits), minlength=num_bins)
                for bits in slices
            ]
        )

    histograms = iter(
        _sum_count_vectors(prints, count_values, len(slices) * num_bins).reshape(
            -1, num_bins
        )
        / max(total, 1)
    )
    return [
        BitPartition(
            group,
            [
                _distance_distribution(next(histograms), radius)
                for _ in _histogram_slices(group)
            ],
        )
        for group in groups
    ]


def group_correlated_bits(
    cooccurrence: np.ndarray, num_partitions: int
) -> list[np.ndarray]:
    """Group bits into evenly sized partitions, given the fraction of fingerprints in which each bit pair is set.

    Correlated bits make poor keys. Putting them in one partition keeps the others selective, and the threshold
    allocation can then avoid the unselective one.
    """
    bit_means = np.diag(cooccurrence)
    stddevs = np.sqrt(np.maximum(bit_means * (1 - bit_means), 1e-12))
    correlation = np.abs(cooccurrence - np.outer(bit_means, bit_means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(correlation, 0)
    unassigned, groups = list(range(BITS)), []
    for size in map(len, np.array_split(range(BITS), num_partitions)):
        group = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: list[np.ndarray], radius: int) -> list[np.ndarray]:
    """Return each fingerprint's threshold per partition, allocating ``radius + 1`` units by dynamic programming.

    ``costs[i][f, u]`` is the cost for fingerprint ``f`` of allocating ``u`` units (threshold ``u - 1``) to partition i.
    """
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[:, : units + 1] + min_costs[:, units::-1]
            for units in range(radius + 2)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    remaining, allocated = np.full(len(min_costs), radius + 1), []
    for choice in reversed(choices):
        allocated.append(choice[np.arange(len(min_costs)), remaining])
        remaining = remaining - allocated[-1]
    return [units - 1 for units in [remaining, *reversed(allocated)]]


def extract_bits(prints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Extract the given bit positions from each fingerprint and pack them into an integer."""
    return sum(
        (prints >> bit & 1) << position for position, bit in enumerate(bits.tolist())
    )


@cache
def flip_masks(width: int, most: int) -> np.ndarray:
    """Return all ``width``-bit masks with up to ``most`` bits set."""
    bit_masks = [1 << position for position in range(width)]
    return np.array(
        [
            sum(subset)
            for count in range(most + 1)
            for subset in combinations(bit_masks, count)
        ],
        np.int64,
    )


def _histogram_slices(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, -(-len(bits) // _HISTOGRAM_BITS))


def _distance_distribution(histogram: np.ndarray, radius: int) -> np.ndarray:
    values = np.arange(len(histogram), dtype=np.uint16)
    distances = np.bitwise_count(values[:, None] ^ values)
    return np.array(
        [np.bincount(row, histogram, radius + 1)[: radius + 1] for row in distances]
    )


def _bit_cooccurrence_counts(prints: np.ndarray) -> np.ndarray:
    bits = (prints[:, None] >> np.arange(BITS) & 1).astype(float)
    return (bits.T @ bits).astype(np.int64).ravel()


def _sum_count_vectors(
    prints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum a count vector over all fingerprints. Only that fixed-length vector is collected to the driver."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch({"slot": np.flatnonzero(sums), "count": sums[sums > 0]})

    totals = (
        prints.mapInArrow(sum_batches, "slot bigint, count bigint")
        .groupBy("slot")
        .sum("count")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), size)


def _generate_index_and_probe_rows(
    layout: list[BitPartition],
    total: int,
    radius: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each fingerprint and bit partition, yield an index row and a probe row for every key within the threshold."""

    def generate_entries(
        partition_id: int, prints: np.ndarray, threshold: int, is_probe: bool
    ) -> Iterator[pa.RecordBatch]:
        masks = flip_masks(len(layout[partition_id].bits), threshold)
        for chunk in np.array_split(
            prints, 1 + len(prints) * len(masks) // _ROWS_PER_BATCH
        ):
            keys = (
                extract_bits(chunk, layout[partition_id].bits)[:, None] ^ masks
            ).ravel()
            yield pa.record_batch(
                {
                    "bucket": keys * len(layout) + partition_id,
                    "fingerprint": np.repeat(chunk, len(masks)),
                    "is_probe": np.full(len(keys), is_probe),
                }
            )

    for batch in batches:
        prints = batch["fingerprint"].to_numpy()
        allocation = allocate_thresholds(
            [partition.costs(prints, total) for partition in layout], radius
        )
        for partition_id, thresholds in enumerate(allocation):
            yield from generate_entries(partition_id, prints, 0, is_probe=False)
            for threshold in np.unique(thresholds[thresholds >= 0]).tolist():
                yield from generate_entries(
                    partition_id,
                    prints[thresholds == threshold],
                    threshold,
                    is_probe=True,
                )


def _assign_tiles(entries: DataFrame, num_cells: int, tile_rows: int) -> DataFrame:
    """Add ``cell`` and ``tile`` so that each probe shares exactly one tile with each index row in its bucket.

    Buckets are hashed into cells. A cell skewed by a hot bucket is split into a grid of tiles: index rows are
    distributed across the grid's rows and probes across its columns.
    """
    entries = entries.withColumn("cell", F.pmod(F.xxhash64("bucket"), F.lit(num_cells)))
    grids = entries.groupBy("cell").agg(
        F.ceil(F.count_if(~F.col("is_probe")) / tile_rows).alias("height"),
        F.ceil(F.count_if("is_probe") / (16 * tile_rows)).alias("width"),
    )
    entries = lookup_join(
        entries, stored(grids.where("height > 1 OR width > 1"), "grids"), "cell", "left"
    )
    height = F.greatest("height", F.lit(1))
    width = F.greatest("width", F.lit(1))

    def get_salt(num_salts: Column) -> Column:
        return F.pmod(F.xxhash64("fingerprint"), num_salts)

    column_tiles = F.sequence(get_salt(width), height * width - 1, width)
    row_tiles = F.sequence(get_salt(height) * width, (get_salt(height) + 1) * width - 1)
    tile = F.explode(F.when(F.col("is_probe"), column_tiles).otherwise(row_tiles))
    return entries.select(
        "cell", tile.alias("tile"), "bucket", "fingerprint", "is_probe"
    )


def _verify_candidates(tile: pa.Table, radius: int) -> pa.Table:
    """Compare each probe with its bucket's index rows and return a spanning forest of the pairs within the radius."""
    buckets, prints, is_probe = (
        tile[name].to_numpy() for name in ("bucket", "fingerprint", "is_probe")
    )
    index_rows = np.flatnonzero(~is_probe)
    probe_rows = np.flatnonzero(is_probe)
    index_rows = index_rows[np.argsort(buckets[index_rows])]
    starts = np.searchsorted(buckets[index_rows], buckets[probe_rows])
    counts = np.searchsorted(buckets[index_rows], buckets[probe_rows], "right") - starts

    nodes, node_ids = np.unique(prints, return_inverse=True)
    roots = np.arange(len(nodes))
    for chunk in slices_by_weight(np.cumsum(counts), _ROWS_PER_BATCH):
        probe_positions, index_positions = expand_ranges(starts[chunk], counts[chunk])
        left = probe_rows[chunk][probe_positions]
        right = index_rows[index_positions]
        within_radius = (
            np.bitwise_count((prints[left] ^ prints[right]).view(np.uint64)) <= radius
        )
        roots = merge_roots(
            roots, node_ids[left[within_radius]], node_ids[right[within_radius]]
        )
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"left": nodes[is_non_root], "right": nodes[roots[is_non_root]]})
