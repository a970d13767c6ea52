"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures.

The signatures follow Ertl, "ProbMinHash - A Class of Locality-Sensitive Hash Algorithms for the
(Probability) Jaccard Similarity" (2020), using the variant that interleaves the elements.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pitwall.llm.batches import (
    GOLDEN_RATIO_64,
    PhraseHasher,
    WordSpans,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
    slice_by_size,
)

_HASH_BITS = np.uint64(48)
_HALF_WIDTH_BITS = np.uint64(32)
_EPSILON = 1e-9


class Shingles(NamedTuple):
    """Sorted distinct shingle hashes per text, weighted by their relative frequency in it."""

    offsets: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray


def build_weighted_shingles(texts: pa.Array, shingle_words: int) -> Shingles:
    """Build weighted shingles for up to 65,536 texts. Empty or too-short texts get one shingle."""
    words = WordSpans(texts)
    counts = np.maximum(words.counts - shingle_words + 1, 1)
    lengths = np.repeat(np.minimum(words.counts, shingle_words), counts)
    hashes = PhraseHasher(words)(concat_ranges(words.offsets[:-1], counts), lengths)
    key_prefixes = np.arange(len(texts), dtype=np.uint64) << _HASH_BITS
    keys = np.sort(
        np.repeat(key_prefixes, counts) | hashes >> (np.uint64(64) - _HASH_BITS)
    )
    run_starts = find_run_starts(keys)
    distinct_keys = keys[run_starts]
    offsets = np.append(
        np.searchsorted(distinct_keys, key_prefixes), len(distinct_keys)
    )
    sizes = np.diff(offsets)
    weights = np.diff(run_starts, append=len(keys)) / np.repeat(counts, sizes)
    return Shingles(offsets, distinct_keys - np.repeat(key_prefixes, sizes), weights)


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute a ProbMinHash signature with `size` registers for each text.

    The probability that two signatures match in a register equals the similarity of their texts.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Each arrival
    is assigned to a random register, which keeps the earliest shingle. A shingle is dropped once
    its time exceeds the largest register time of its text, since it can no longer update any.
    """
    n_texts = len(shingles.offsets) - 1
    min_times = np.full(n_texts * size, np.inf)
    signatures = np.zeros(n_texts * size, np.uint64)
    text_ids = np.repeat(np.arange(n_texts), np.diff(shingles.offsets))
    hashes = shingles.hashes
    rates = shingles.weights
    times = np.zeros(len(text_ids))
    n_draws = 0
    while len(hashes):
        draw_ids = np.arange(
            n_draws, n_draws := n_draws + 1 + n_draws // 4, dtype=np.uint64
        )
        random = mix64(hashes + (draw_ids[:, None] + np.uint64(1)) * GOLDEN_RATIO_64)
        arrivals = (
            -np.log(((random >> _HALF_WIDTH_BITS).view(np.int64) + 0.5) / 2**32) / rates
        )
        for row in arrivals:
            times = np.add(row, times, out=row)
        registers = (
            random.astype(np.uint32).astype(np.int64) * size >> 32
        ) + text_ids * size
        registers = registers.ravel()
        arrivals = arrivals.ravel()
        np.minimum.at(min_times, registers, arrivals)
        updates = np.flatnonzero(min_times[registers] == arrivals)
        signatures[registers[updates]] = hashes[updates % len(hashes)]
        active = np.flatnonzero(
            times < min_times.reshape(n_texts, size).max(axis=1)[text_ids]
        )
        hashes = hashes[active]
        rates = rates[active]
        times = times[active]
        text_ids = text_ids[active]
    return signatures.reshape(n_texts, size)


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of the signatures, salted by position, to a signed 64-bit key."""
    n_texts, size = signatures.shape
    salted = mix64(
        signatures + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return salted.reshape(n_texts, bands, size // bands).sum(axis=2).view(np.int64)


def probability_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """Compute the probability Jaccard similarity in O(n log n) time.

    This is the sum over shared i of 1 / sum_j max(x_j / x_i, y_j / y_i). `x` and `y` hold the
    weights of the shared shingles only. Each text's full set of weights must sum to 1.
    """
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


def may_reach_threshold(x, y, threshold: float):
    """Return whether the upper bound on two texts' similarity reaches `threshold`.

    `x` and `y` are arrays or columns of upper bounds on the fraction of each text's weight that
    is shared. See `SimilarityVerifier` for the bound.
    """
    return x * y >= (threshold - _EPSILON) * (x + y - x * y)


class SimilarityVerifier:
    """Exact similarity checks within a set of texts, with cheap prefilters that miss no match.

    If fractions a and b of two texts' weights are on shingles that the other lacks, then
    1 / similarity is at least 1 / (1 - a) + 1 / (1 - b) - 1. Shingles unique to one text give an
    initial lower bound on a and b, and a bitmap of the remaining shingles tightens it.
    """

    def __init__(self, texts: pa.Array, shingle_words: int, threshold: float):
        chunks = [
            build_weighted_shingles(texts[rows], shingle_words)
            for rows in slice_by_size(texts)
        ]
        offsets = sizes_to_offsets(
            np.concatenate([np.diff(chunk.offsets) for chunk in chunks])
        )
        weights = np.concatenate([chunk.weights for chunk in chunks])
        ids, is_shared = _index_duplicate_hashes(
            np.concatenate([chunk.hashes for chunk in chunks])
        )

        self._threshold = threshold
        self._needed = threshold - _EPSILON
        self._shared = np.add.reduceat(weights * is_shared, offsets[:-1])
        self._lightest = np.minimum.reduceat(weights, offsets[:-1])
        self._ids = ids[is_shared]
        self._weights = weights[is_shared]
        self._offsets = sizes_to_offsets(is_shared)[offsets]
        self._spread = np.zeros(ids.max() + 1)
        self.hopeful = self._shared >= self._needed

        bits = np.zeros((len(texts), 64 * (1 + len(ids) // len(texts) // 16)), bool)
        text_ids = np.repeat(np.arange(len(texts)), np.diff(self._offsets))
        bits[text_ids, self._ids % bits.shape[1]] = True
        self._bitmaps = np.packbits(bits, axis=1).view(np.uint64)

    def within_reach(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that the bounds cannot rule out as similar to text `query`."""
        candidates = candidates[
            may_reach_threshold(
                self._shared[query], self._shared[candidates], self._threshold
            )
        ]
        left = self._bitmaps[query]
        right = self._bitmaps[candidates]
        overlap_bounds = (
            self._shared[side]
            - self._lightest[side] * np.bitwise_count(unshared_bits).sum(axis=1)
            for side, unshared_bits in (
                (query, left & ~right),
                (candidates, right & ~left),
            )
        )
        return candidates[may_reach_threshold(*overlap_bounds, self._threshold)]

    def are_similar(self, left_id: int, right_id: int) -> bool:
        """Return whether the exact similarity of two texts reaches the threshold."""
        left, right = (slice(*self._offsets[i : i + 2]) for i in (left_id, right_id))
        self._spread[self._ids[left]] = self._weights[left]
        x = self._spread[self._ids[right]]
        y = self._weights[right]
        self._spread[self._ids[left]] = 0
        return probability_jaccard(x[x > 0], y[x > 0]) >= self._needed


def _index_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return dense ids for the duplicated hashes, and a mask of which hashes are duplicated."""
    sorted_hashes = np.sort(hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    lookup = np.append(
        duplicates[find_run_starts(duplicates)], np.uint64(1) << _HASH_BITS
    )
    ids = np.searchsorted(lookup, hashes)
    return ids.astype(np.int32), lookup[ids] == hashes
