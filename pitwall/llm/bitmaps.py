"""A fixed-size hash bitmap for lookups that every task needs, regardless of corpus size."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


@dataclass(frozen=True)
class Bitmap:
    """A single-hash Bloom filter: no false negatives, but more false positives as it fills."""

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, num_bits: int = BITS) -> "Bitmap":
        """Build a bitmap from a one-column DataFrame. `num_bits` must be a power of two >= 64."""
        bit_idx = F.pmod(hashes.columns[0], F.lit(num_bits))
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (bit_idx % 64).cast("int")
        )
        nonzero_words = (
            hashes.groupBy(F.shiftright(bit_idx, 6)).agg(F.bit_or(mask)).toArrow()
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words.view(np.uint64))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned hashes whose bit is set."""
        words = self.words[(hashes >> np.uint64(6)) % np.uint64(len(self.words))]
        return (words >> (hashes % np.uint64(64)) & np.uint64(1)).astype(bool)
