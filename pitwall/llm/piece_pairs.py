"""Check which pieces of a BPE vocabulary can be adjacent in a canonical tokenization.

A sequence of pieces is the canonical BPE output if and only if re-encoding each adjacent pair from
its characters yields the same pair (Vieira et al., "Language Models over Canonical Byte-Pair
Encodings", 2025). A Viterbi search restricted to those transitions finds that sequence.
"""

import math
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np

from pitwall.llm.batches import GOLDEN_RATIO_64

_CACHE_BITS = 21


class PiecePairChecker:
    """Validates arrays of piece id pairs and memoizes the results in a fixed-size cache."""

    def __init__(self, pieces: Mapping[int, str], scores: Sequence[float]):
        self._pieces = pieces
        self._scores = dict(zip(pieces.values(), scores))

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each `right` piece can follow `left`. Unknown ids are always allowed."""
        keys = left.astype(np.int64) << 31 | right
        slots = keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _CACHE_BITS)
        entries = self._cache[slots.view(np.int64)]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            allowed = [
                self.stay_apart(*divmod(key, 1 << 31)) for key in unique_keys.tolist()
            ]
            self._cache[slots[misses]] = entries[misses] = (unique_keys << 1 | allowed)[
                inverse
            ]
        return entries & 1 == 1

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_cache"}

    def stay_apart(self, *ids: int) -> bool:
        """Return whether BPE-merging the pieces' characters, best score first, reproduces them."""
        pieces = [self._pieces.get(piece_id) for piece_id in ids]
        if None in pieces:
            return True
        symbols = list("".join(pieces))
        while True:
            scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores, default=-math.inf)) == -math.inf:
                return symbols == pieces
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    @cached_property
    def _cache(self) -> np.ndarray:
        return np.full(1 << _CACHE_BITS, np.iinfo(np.int64).min)
