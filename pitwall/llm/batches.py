"""NumPy utilities for processing Arrow text batches in size-bounded slices."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21
# 2^64 divided by the golden ratio, and the multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_ROW_BYTES = 128


def slice_by_size(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of at most `limit` bytes (or list elements), plus up to one extra row."""
    length = pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    sizes = length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the size of their `text` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slice_by_size(batch["text"], limit)
        )
        pa.default_memory_pool().release_unused()


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of a text column and any extra columns.

    The UDF is marked nondeterministic only to stop Spark from evaluating it twice for a row.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_by_size(columns[0], limit)
        results = [
            func(*(column[row_slice] for column in columns)) for row_slice in slices
        ]
        # Arrow's pool retains freed memory, which would add to NumPy's next peak in usage.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()


def share(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast a value of bounded size and return a getter for use in tasks.

    Unlike a plain broadcast, this supports the package's classes on executors where it is not
    installed. Arrays in the value are read-only views of a single copy per worker.
    """
    buffers = []
    pickled = cloudpickle.dumps(value, protocol=5, buffer_callback=buffers.append)
    broadcast = spark.sparkContext.broadcast(
        {"pickled": pickled, "arrays": [*map(bytes, buffers)]}
    )

    def get_value() -> Any:
        payload = broadcast.value
        if "value" not in payload:
            payload["value"] = pickle.loads(
                payload["pickled"], buffers=payload["arrays"]
            )
        return payload["value"]

    return get_value


def concat_with_delimiters(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in `before` and `after`, and return the concatenated bytes and offsets."""
    wrapped = pc.binary_join_element_wise(
        before, texts.cast(pa.string()).fill_null(""), after, ""
    )
    _, offsets, data = wrapped.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(wrapped) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def sliding_8byte_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """View the 8-byte window at each position as one integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of n consecutive segments to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from row offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray | pa.Buffer) -> pa.Array:
    """Build an Arrow binary array from row offsets and bytes, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of words with per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


class WordSpans:
    """Byte spans of the words in a batch. Text i has the words `offsets[i]:offsets[i + 1]`."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = concat_with_delimiters(texts, before=" ")
        is_space = (self.data == 32) | (self.data - np.uint8(9) < 5)
        boundaries = np.flatnonzero(np.diff(is_space, append=True)) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)


class PhraseHasher:
    """Compute a 64-bit hash of any word n-gram in constant time using polynomial prefix sums."""

    def __init__(self, words: WordSpans):
        num_words = len(words.starts)
        inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
        self._sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            _hash_words(words) * np.cumprod(np.full(num_words, GOLDEN_RATIO_64)),
            out=self._sums[1:],
        )
        self._unshift = np.cumprod(np.full(num_words + 1, inverse))

    def __call__(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts]
        )


def _hash_words(words: WordSpans) -> np.ndarray:
    """Hash each word by summing its 8-byte chunk hashes, each salted with the remaining length."""
    chunks = sliding_8byte_view(words.data)

    def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
        return mix64(
            (chunks[starts] << excess_bits)
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    sizes = words.ends - words.starts
    hashes = hash_chunks(words.starts, sizes)
    long_word_idx = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(words.starts[word_idx] + offsets, sizes[word_idx] - offsets),
    )
    return hashes
