"""Search texts for a bounded set of passages using SimHash over sliding windows of roughly each passage's length."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

from triplint.llm.near_duplicates import hash_features, shingles
from triplint.llm.pigeonhole import BITS, flip_masks
from triplint.llm.tasks import expand_ranges, slices_by_weight

_BLOCK_BITS = 16
_NUM_BLOCKS = BITS // _BLOCK_BITS
_BLOCK_OFFSETS = np.arange(_NUM_BLOCKS)[:, None] << _BLOCK_BITS

_SHORT_WORD_BYTES = 3

_WINDOWS_PER_BATCH = 1 << 13
_CANDIDATES_PER_BATCH = 1 << 19

_ASCII_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Spaces and punctuation from the Latin-1, General Punctuation and CJK Unicode blocks.
_OTHER_PUNCTUATION = re.compile("[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")


def plain_words(text: str | None) -> list[bytes]:
    """Split text into lowercase words without punctuation, so reformatted passages still match."""
    lowered = (text or "").lower()
    normalized = (
        lowered
        if lowered.isascii()
        else _OTHER_PUNCTUATION.sub(" ", lowered.replace("ß", "ss"))
    )
    return normalized.encode().translate(_ASCII_PUNCTUATION).split()


def word_features(words: Sequence[bytes]) -> np.ndarray:
    """Return a feature hash per word. Short words are hashed with the next word; a trailing short word is dropped.

    The most frequent words are short. Hashed alone, they would bias every SimHash and make unrelated windows similar.
    """
    hashes = hash_features(words)
    short_indices = np.flatnonzero(
        np.fromiter(map(len, words), np.int64)[:-1] <= _SHORT_WORD_BYTES
    )
    hashes[short_indices] += 3 * hashes[short_indices + 1]
    return hashes[:-1] if words and len(words[-1]) <= _SHORT_WORD_BYTES else hashes


def window_size(num_words: int) -> int:
    """Round a passage length down to three significant bits, keeping at least 80% and giving four sizes per doubling."""
    dropped_bits = max(num_words.bit_length() - 3, 0)
    return num_words >> dropped_bits << dropped_bits


def weighted_similarity(
    left: Sequence[bytes], right: Sequence[bytes], shingle_words: int
) -> float:
    """Compute the Jaccard similarity of two shingle multisets, weighted by length because longer words are rarer."""
    left_counts = Counter(shingles(left, shingle_words))
    right_counts = Counter(shingles(right, shingle_words))
    overlap = sum(
        len(shingle) * min(left_counts[shingle], right_counts[shingle])
        for shingle in left_counts.keys() & right_counts.keys()
    )
    return (
        overlap
        / (
            sum(map(len, chain(left_counts.elements(), right_counts.elements())))
            - overlap
        )
        if overlap
        else 0.0
    )


def window_fingerprints(
    hashes: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """For each window size, yield the SimHash of every sliding window. All sizes share one prefix sum of bit counts.

    Counters are packed into lanes of a 64-bit integer and summed in parallel (SWAR). Overflow between lanes cancels out
    when two prefix sums are subtracted, provided each lane is wide enough for a single window's count.
    """
    lane_dtype = np.min_scalar_type(max(sizes))
    hash_bits = np.zeros((len(hashes) + 1, BITS), lane_dtype)
    hash_bits[1:] = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
    prefix_sums = np.cumsum(hash_bits.view(np.uint64), axis=0)
    for size in sizes:
        yield np.packbits(
            (prefix_sums[size:] - prefix_sums[:-size]).view(lane_dtype) > size // 2
        ).view(np.uint64)


class MultiIndex:
    """Finds all indexed fingerprints within a Hamming radius using multi-index hashing.

    A match differs from the query by at most a quarter of the radius in at least one of its four bit blocks. Each
    fingerprint is indexed under every block value within that distance, so a search takes four table lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.prints, self.radius = fingerprints, radius
        keys = (_split_into_blocks(fingerprints) + _BLOCK_OFFSETS)[
            :, :, None
        ] ^ flip_masks(_BLOCK_BITS, radius // _NUM_BLOCKS)
        self.listed = (
            np.argsort(keys, axis=None) // keys.shape[2] % len(fingerprints)
        ).astype(np.int32)
        counts = np.bincount(keys.ravel(), minlength=_NUM_BLOCKS << _BLOCK_BITS)
        self.is_used = counts > 0
        self.bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (query index, stored fingerprint index) for pairs within the radius, once per matching block."""
        keys = np.add(_split_into_blocks(queries), _BLOCK_OFFSETS, order="C").ravel()
        hits = np.flatnonzero(self.is_used.take(keys))
        bucket_starts = self.bounds[keys[hits]]
        bucket_sizes = self.bounds[keys[hits] + 1] - bucket_starts
        for hit_slice in slices_by_weight(
            np.cumsum(bucket_sizes), _CANDIDATES_PER_BATCH
        ):
            hit_indices, positions = expand_ranges(
                bucket_starts[hit_slice], bucket_sizes[hit_slice]
            )
            query_indices = hits[hit_slice][hit_indices] % len(queries)
            candidate_indices = self.listed[positions]
            within_radius = (
                np.bitwise_count(
                    queries[query_indices] ^ self.prints[candidate_indices]
                )
                <= self.radius
            )
            yield from zip(
                query_indices[within_radius].tolist(),
                candidate_indices[within_radius].tolist(),
            )


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    """Return a matrix of block values with one row per block and one column per fingerprint."""
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T


class PassageIndex:
    """Indexes passage fingerprints by window size. Each passage is indexed at every offset where its window fits."""

    def __init__(self, passages: Sequence[str | None], radius: int):
        self.words = [plain_words(passage) for passage in passages]
        fingerprints: dict[int, list[np.ndarray]] = defaultdict(list)
        self.origins: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for passage_idx, words in enumerate(self.words):
            features = word_features(words)
            if size := window_size(len(features)):
                fingerprints[size] += window_fingerprints(features, [size])
                self.origins[size] += [
                    (passage_idx, offset) for offset in range(len(features) - size + 1)
                ]
        self.indexes = {
            size: MultiIndex(np.concatenate(arrays), radius)
            for size, arrays in fingerprints.items()
        }

    def matches(
        self, texts: Sequence[str | None], shingle_words: int, threshold: float
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, passage index, word offset, similarity) for each pair's best match, earliest on ties."""
        words = [plain_words(text) for text in texts]
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for text_idx, passage_idx, start in self._candidates(words):
            current_best = best.get((text_idx, passage_idx), (0.0, 0))
            if (1.0, -start) > current_best:
                passage = self.words[passage_idx]
                similarity = weighted_similarity(
                    passage,
                    words[text_idx][start : start + len(passage)],
                    shingle_words,
                )
                best[text_idx, passage_idx] = max(current_best, (similarity, -start))
        return (
            (*pair, -start, similarity)
            for pair, (similarity, start) in best.items()
            if similarity >= threshold
        )

    def _candidates(self, words: list[list[bytes]]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, passage index, word offset where the passage would start) for windows within the radius."""
        if not self.indexes or not words:
            return
        features = [word_features(text_words) for text_words in words]
        hashes = np.concatenate(features)
        text_offsets = np.cumsum([0, *map(len, features)]).tolist()
        text_indices = np.repeat(np.arange(len(words)), np.diff(text_offsets))
        for base in range(0, len(hashes), _WINDOWS_PER_BATCH):
            batch = hashes[base : base + _WINDOWS_PER_BATCH + max(self.indexes)]
            candidates = set()
            for (size, index), fingerprints in zip(
                self.indexes.items(), window_fingerprints(batch, list(self.indexes))
            ):
                for window, entry in index.search(fingerprints[:_WINDOWS_PER_BATCH]):
                    text_idx, (passage_idx, offset) = (
                        int(text_indices[base + window]),
                        self.origins[size][entry],
                    )
                    if base + window + size <= text_offsets[text_idx + 1]:
                        candidates.add(
                            (
                                text_idx,
                                passage_idx,
                                max(base + window - text_offsets[text_idx] - offset, 0),
                            )
                        )
            yield from sorted(candidates)
