"""Bin packing for one bounded group of items: best-fit decreasing, followed by a swap-based local search."""

from bisect import bisect_left, insort

import numpy as np

from triplint.llm.tasks import expand_ranges

# The search stops after this many consecutive sweeps without improvement.
MAX_STALLED_SWEEPS = 4

_NO_ITEM = -1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, placing items longest first into the bin with the tightest fit."""
    bins = np.empty(len(lengths), np.int64)
    open_bins: list[tuple[int, int]] = []
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        index = bisect_left(open_bins, (length, 0))
        if index < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_id
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def improve_by_swaps(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> np.ndarray:
    """Return a packing that uses no more bins than the input, with consecutive bin ids starting from 0.

    Two underfull bins swap items (one for one, two for one, or one for none) whenever that increases the sum of their
    squared loads. This shifts load from lighter bins to heavier ones until a bin is emptied. The sum only increases,
    so the search terminates; it also stops at the lower bound on the bin count. The result is deterministic.
    """
    bins = bins.copy()
    lower_bound = max(
        -(-lengths.sum() // capacity), np.count_nonzero(2 * lengths > capacity)
    )
    rng = np.random.default_rng(0)
    stalled_sweeps = 0
    while stalled_sweeps < MAX_STALLED_SWEEPS:
        loads = np.bincount(bins, lengths).astype(np.int64)
        if np.count_nonzero(loads) <= lower_bound:
            break
        stalled_sweeps = (
            0
            if _run_swap_sweep(lengths, bins, loads, capacity, rng)
            else stalled_sweeps + 1
        )
    return np.unique(bins, return_inverse=True)[1]


def _run_swap_sweep(
    lengths: np.ndarray,
    bins: np.ndarray,
    loads: np.ndarray,
    capacity: int,
    rng: np.random.Generator,
) -> bool:
    """Propose a swap per candidate and apply the best ones on disjoint bins. Return whether any were applied."""
    items, bin_ids = _get_swap_candidates(
        lengths, bins, np.flatnonzero(loads[bins] < capacity)
    )
    counts = (items != _NO_ITEM).sum(axis=1)
    sizes = np.append(lengths, 0)[items].sum(axis=1)

    # Pair each outgoing candidate with a larger one, sampled from those that would fit in its place.
    by_size = np.argsort(sizes, kind="stable")
    cumulative_counts = np.cumsum(np.bincount(sizes, minlength=capacity + 1))
    starts = cumulative_counts[sizes]
    ends = cumulative_counts[sizes + capacity - loads[bin_ids]]
    sent = np.flatnonzero(starts < ends)
    received = by_size[rng.integers(starts[sent], ends[sent])]

    delta = sizes[received] - sizes[sent]
    gains = delta * (loads[bin_ids[sent]] - loads[bin_ids[received]] + delta)
    valid = np.flatnonzero(
        (gains > 0)
        & (bin_ids[sent] != bin_ids[received])
        & (counts[sent] + counts[received] <= 3)
    )
    by_gain = valid[np.argsort(-gains[valid], kind="stable")]

    modified_bins: set[int] = set()
    for outgoing, incoming in zip(sent[by_gain].tolist(), received[by_gain].tolist()):
        receiver = bin_ids[outgoing]
        donor = bin_ids[incoming]
        if receiver not in modified_bins and donor not in modified_bins:
            modified_bins |= {receiver, donor}
            bins[items[outgoing, : counts[outgoing]]] = donor
            bins[items[incoming, : counts[incoming]]] = receiver
    return bool(modified_bins)


def _get_swap_candidates(
    lengths: np.ndarray, bins: np.ndarray, movable: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the swap candidates (zero, one or two items, as padded rows of two item indices) and their bin ids.

    Items of equal length in the same bin are interchangeable, so at most two of them are considered.
    """
    movable = movable[np.lexsort((lengths[movable], bins[movable]))]
    is_redundant = np.zeros(len(movable), bool)
    is_redundant[2:] = (bins[movable[2:]] == bins[movable[:-2]]) & (
        lengths[movable[2:]] == lengths[movable[:-2]]
    )
    singles = movable[~is_redundant]
    bin_ids = bins[singles]

    next_indices = np.arange(1, len(singles) + 1)
    left, right = expand_ranges(
        next_indices, np.searchsorted(bin_ids, bin_ids, "right") - next_indices
    )
    open_bins = np.unique(bin_ids)
    items = [
        np.full((len(open_bins), 2), _NO_ITEM),
        np.column_stack([singles, np.full(len(singles), _NO_ITEM)]),
        np.column_stack([singles[left], singles[right]]),
    ]
    return np.concatenate(items), np.concatenate([open_bins, bin_ids, bin_ids[left]])
