"""Exact n-gram counts using HAT-tries, with spills merged per prefix partition.

Every word starts one *path*: its language followed by the words from that position, up to the
maximum phrase length. Paths are padded with an end marker where their text segment ends. A phrase's
count is the sum of its subtree.

1. Sample the paths to find hot (skewed) prefixes. This affects only partitioning, never the counts.
2. Each task counts paths of word ids in a HAT-trie. When the trie is full, the whole subtree under
   each shortest non-hot prefix is spilled to a single partition, as part of a sorted run.
3. Each partition merges its runs, sums the subtrees and drops rare phrases. Hot prefixes span
   partitions, so their partial counts are always kept and are summed in a final aggregation.

Word ids are task-local and runs store words as text, so no vocabulary is collected or broadcast,
and hash collisions cannot affect the counts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import bitmaps
from pitwall.llm.batches import (
    GOLDEN_RATIO_64,
    PhraseHasher,
    WordSpans,
    to_binary_array,
    concat_with_delimiters,
    sizes_to_offsets,
    find_run_starts,
    mix64,
    share,
    split_batches,
)
from pitwall.llm.bitmaps import Bitmap
from pitwall.llm.hat_trie import HatTrie
from pitwall.runtime.scratch import scratch_scope, stage_with_metrics

UNKNOWN_LANGUAGE = "und"

# Segment and word delimiters. The end marker is a segment delimiter, so it can never be a word.
_STOPS = b".,;:!?\n\x0b\x0c\r"
_SPACES = b" \t"
_END = "."
_IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(_STOPS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(_STOPS + _SPACES))
# Paths sampled per partition, and the sample count (an eighth of that) at which a prefix is hot.
_DRAWN, _CROWDED = 256, 32


@dataclass(frozen=True)
class MemoryLimits:
    """Limits on memory use during phrase counting. None of them affects the results.

    Attributes:
        burst_keys: Number of distinct paths at which a HAT-trie container bursts.
        spill_keys: Number of distinct paths at which a task spills its trie.
        spill_bytes: Bytes of text after which the trie is spilled regardless of its size.
        partition_paths: Target number of paths per prefix partition.
        crowded_bits: Size of the hot prefix bitmap. A fuller bitmap has more false positives, so
            more prefixes are split across partitions.
    """

    burst_keys: int = 1 << 15
    spill_keys: int = 1 << 19
    spill_bytes: int = 1 << 24
    partition_paths: int = 1 << 19
    crowded_bits: int = bitmaps.BITS


def count_phrases(
    documents: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    limits: MemoryLimits = MemoryLimits(),
) -> DataFrame:
    """Return `lang`, `phrase` and `count` for the phrases of up to `max_words` words in `text`.

    Texts are lowercased (ASCII only), split into segments on punctuation and line breaks, and then
    into words on spaces and tabs. All occurrences within a segment count, including overlapping
    ones, and phrases below `min_count` are dropped. The empty phrase holds each language's total
    word count.

    A null language becomes 'und'. Null and empty texts contribute nothing, long texts are not
    truncated, and duplicate rows are all counted. Empty input gives empty output. Other columns are
    not read.
    """
    # Hex-encode the language so that it is always a single word.
    lang_tag = F.concat(F.lit("x"), F.hex(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))))
    texts = documents.select(lang_tag.alias("tag"), F.col("text").alias("text"))
    n_partitions, bitmap = _plan_partitions(texts, max_words, limits)
    get_hot_prefixes = share(texts.sparkSession, bitmap)

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, paths, counts in _count_paths(batches, max_words, limits):
            yield _partition_sorted_runs(
                words, paths, counts, get_hot_prefixes(), n_partitions
            )

    def merge(runs: pa.Table) -> pa.Table:
        return _aggregate_prefix_counts(
            *_merge_runs(runs, max_words), get_hot_prefixes(), min_count
        )

    return (
        texts.mapInArrow(spill, "partition bigint, paths binary, counts binary")
        .repartition(math.ceil(n_partitions / 2), "partition")
        .groupBy("partition")
        .applyInArrow(merge, "tag string, phrase string, count bigint")
        .groupBy(F.expr("string(unhex(substr(tag, 2))) AS lang"), "phrase")
        .agg(F.sum("count").alias("count"))
        .filter((F.col("count") >= min_count) | (F.col("phrase") == ""))
    )


def _plan_partitions(
    texts: DataFrame, max_words: int, limits: MemoryLimits
) -> tuple[int, Bitmap]:
    """Estimate the partition count and find the hot prefixes too large for a single partition."""
    sample_fraction = min(_DRAWN / limits.partition_paths, 1.0)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, paths = _extract_paths(batch, max_words)
            random_values = np.random.default_rng([len(paths), words.nbytes]).random(
                len(paths)
            )
            if len(sampled := paths[random_values < sample_fraction]):
                hashes = _hash_words(words.take(sampled.ravel())).reshape(sampled.shape)
                yield pa.record_batch(
                    {"prefix": _hash_prefixes(hashes).view(np.int64).ravel()}
                )

    with scratch_scope(texts.sparkSession):
        prefix_counts, metrics = stage_with_metrics(
            texts.mapInArrow(sample_prefixes, "prefix bigint")
            .groupBy("prefix")
            .count(),
            F.sum("count").alias("prefixes"),
        )
        hot_prefixes = prefix_counts.filter(F.col("count") >= _CROWDED).select("prefix")
        bitmap = Bitmap.of(hot_prefixes, limits.crowded_bits)
    estimated_paths = (metrics["prefixes"] or 0) / (1 + max_words) / sample_fraction
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(estimated_paths / limits.partition_paths), 2 * cores), bitmap


def _extract_paths(
    batch: pa.RecordBatch, max_words: int
) -> tuple[pa.Array, np.ndarray]:
    """Return a token array (end marker, language tags, words) and paths as indices into it."""
    data, offsets = concat_with_delimiters(pc.ascii_lower(batch["text"]), before=_END)
    is_word_byte = _IS_WORD_BYTE[data]
    boundaries = np.flatnonzero(np.diff(is_word_byte, append=False)) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    words = to_binary_array(sizes_to_offsets(ends - starts), data[is_word_byte]).view(
        pa.string()
    )

    delimiter_offsets = np.append(np.flatnonzero(_IS_PHRASE_DELIMITER[data]), len(data))
    segment_ends = np.searchsorted(starts, delimiter_offsets)
    word_indices = np.arange(len(starts))
    words_left = (
        np.repeat(segment_ends, np.diff(segment_ends, prepend=0)) - word_indices
    )
    paths = np.zeros((len(starts), 1 + max_words), np.int32)
    paths[:, 0] = np.repeat(
        np.arange(len(batch)) + 1, np.diff(np.searchsorted(starts, offsets))
    )
    for i in range(max_words):
        paths[:, 1 + i] = (word_indices + (1 + len(batch) + i)) * (words_left > i)
    return (
        pa.concat_arrays([pa.array([_END]), batch["tag"].cast(pa.string()), words]),
        paths,
    )


def _count_paths(
    batches: Iterable[pa.RecordBatch], max_words: int, limits: MemoryLimits
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Count paths in a trie, yielding its vocabulary, word id paths and counts at each spill."""
    slices = split_batches(batches, min(limits.spill_bytes, 1 << 20))
    while True:
        trie = HatTrie(1 + max_words, limits.burst_keys)
        vocabulary = pa.array([_END])
        bytes_read = 0
        for batch in slices:
            words, paths = _extract_paths(batch, max_words)
            # Ids are assigned in order of first appearance, so existing words keep their ids.
            encoded = pa.concat_arrays([vocabulary, words]).dictionary_encode()
            ids = encoded.indices.to_numpy()[len(vocabulary) :]
            vocabulary = encoded.dictionary
            trie.add(ids.view(np.uint32)[paths], np.ones(len(paths), np.int64))
            bytes_read += words.nbytes
            if len(trie) and (
                len(trie) >= limits.spill_keys or bytes_read >= limits.spill_bytes
            ):
                break
        if not len(trie):
            return
        paths, counts = map(np.concatenate, zip(*trie.subtrees()))
        del trie
        yield vocabulary, paths, counts


def _partition_sorted_runs(
    words: pa.Array,
    paths: np.ndarray,
    counts: np.ndarray,
    hot_prefixes: Bitmap,
    n_partitions: int,
) -> pa.RecordBatch:
    """Hash-partition a trie's subtrees into one row per partition, with paths in lexical order."""
    word_hashes = _hash_words(words)
    prefix_hashes = np.zeros(len(paths), np.uint64)
    active = np.arange(len(paths))
    for ids in paths.T:
        prefix_hashes[active] = _extended(
            prefix_hashes[active], word_hashes[ids[active]]
        )
        active = active[hot_prefixes.holds(prefix_hashes[active])]
    partition_ids = (mix64(prefix_hashes) % np.uint64(n_partitions)).astype(np.uint32)

    order = np.argsort(
        _to_sort_keys(np.column_stack([partition_ids, _rank_words(words)[paths]])),
        kind="stable",
    )
    bounds = np.append(find_run_starts(partition_ids[order]), len(order))
    delimited_words = pc.binary_join_element_wise(words, "", " ")
    _, offsets, text = delimited_words.take(paths.take(order, axis=0).ravel()).buffers()
    return pa.record_batch(
        {
            "partition": partition_ids[order[bounds[:-1]]].astype(np.int64),
            "paths": to_binary_array(
                np.frombuffer(offsets, np.int32)[bounds * paths.shape[1]], text
            ),
            "counts": to_binary_array(
                bounds * counts.itemsize, counts[order].view(np.uint8)
            ),
        }
    )


def _merge_runs(
    runs: pa.Table, max_words: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Merge a partition's runs and return the combined vocabulary, sorted paths and counts."""
    text, counts = (b"".join(runs[name].to_pylist()) for name in ("paths", "counts"))
    encoded = pc.split_pattern(pa.array([text]), b" ").values[:-1].dictionary_encode()
    words = encoded.dictionary.view(pa.string())
    paths = encoded.indices.to_numpy().reshape(-1, 1 + max_words)
    # NumPy's stable sort uses Timsort for byte strings, so the presorted runs are only merged.
    order = np.argsort(_to_sort_keys(_rank_words(words)[paths]), kind="stable")
    return words, paths.take(order, axis=0), np.frombuffer(counts, np.int64)[order]


def _aggregate_prefix_counts(
    words: pa.Array,
    paths: np.ndarray,
    counts: np.ndarray,
    hot_prefixes: Bitmap,
    min_count: int,
) -> pa.Table:
    """Sum sorted path counts by prefix, keeping language totals and frequent or hot prefixes."""
    word_hashes = _hash_words(words)
    prefix_hashes = np.zeros(len(paths), np.uint64)
    is_group_start = np.zeros(len(paths), bool)
    tables = []
    for depth, ids in enumerate(paths.T):
        prefix_hashes = _extended(prefix_hashes, word_hashes[ids])
        is_group_start[find_run_starts(ids)] = True
        starts = np.flatnonzero(is_group_start)
        totals = np.add.reduceat(counts, starts)
        keep_mask = (totals >= (min_count if depth else 1)) | hot_prefixes.holds(
            prefix_hashes[starts]
        )
        keep_mask &= ids[starts] != words.index(_END).as_py()
        tags, *word_columns = (
            words.take(column) for column in paths[starts[keep_mask], : depth + 1].T
        )
        phrases = (
            pc.binary_join_element_wise(*word_columns, " ")
            if depth
            else pa.repeat("", len(tags))
        )
        tables.append(
            pa.table({"tag": tags, "phrase": phrases, "count": totals[keep_mask]})
        )
    pa.default_memory_pool().release_unused()
    return pa.concat_tables(tables)


def _rank_words(words: pa.Array) -> np.ndarray:
    return pc.rank(words).to_numpy().astype(np.uint32)


def _to_sort_keys(rows: np.ndarray) -> np.ndarray:
    """Encode rows of 32-bit integers as byte strings with the same sort order."""
    return rows.astype(">u4", order="C").view(f"S{4 * rows.shape[1]}").ravel()


def _hash_words(words: pa.Array) -> np.ndarray:
    return PhraseHasher(WordSpans(words))(np.arange(len(words)), 1)


def _extended(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return mix64(prefix_hashes * GOLDEN_RATIO_64 + word_hashes)


def _hash_prefixes(word_hashes: np.ndarray) -> np.ndarray:
    prefix_hashes = [np.zeros(len(word_hashes), np.uint64)]
    for column in word_hashes.T:
        prefix_hashes.append(_extended(prefix_hashes[-1], column))
    return np.stack(prefix_hashes[1:])
