"""Deduplicate substrings across documents using prefix-partitioned suffix trees.

1. Compute each window's anchor (its minimizer, the smallest n-gram hash). Equal windows have equal
   anchors, so a window whose anchor is in no other document cannot be a duplicate and is skipped.
   The same pass samples prefixes, which only affects how the tree is partitioned.
2. Partition the remaining suffixes into groups by variable-length prefix, initially without their
   words. Each group finds the subtree roots, the windows at which maximal repeats start.
3. Repartition the suffixes under those roots, now with their words. Each group builds its subtrees
   and finds the deepest node that each leaf shares with an earlier document. A hot window (too
   frequent for one group) is salted across all groups, and only the earliest occurrences from each
   group are compared in a later pass.
4. Merge overlapping repeats into passages and remove them from the texts.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from pitwall.llm import suffix_tree
from pitwall.llm.batches import (
    PhraseHasher,
    WordSpans,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
    share,
    split_batches,
    make_text_udf,
)
from pitwall.llm.bitmaps import Bitmap
from pitwall.llm.tables import (
    DOCUMENT_KEY,
    pack_rows,
    matching,
    unpack_rows,
    left_join_results,
)
from pitwall.operators.relational import split_by_bloom_filter, union_all
from pitwall.runtime.scratch import stage, stage_with_metrics, stage_and_clean_up

_ANCHOR_WORDS = 10
_SAMPLE_STEP = 512
_MIN_OCCURRENCES = 4
# Number of groups whose earliest suffixes of a hot window merge into one group in the next pass.
_FAN_IN = 4096
_SPANS_SCHEMA = "array<struct<first: int, count: int>>"
_PACKED_BIN_SCHEMA = "bin int, records binary, labels binary"
_DOCUMENT_KEY_SCHEMA = "doc_order bigint, doc_digest bigint"


def dedup_substrings(
    documents: DataFrame, window: int = 50, group_suffixes: int = 1 << 19
) -> DataFrame:
    """Remove from `text` every span of `window` words also found in a document with a lower id.

    Adds `n_words`, `n_removed` and `removed`, which lists the maximal passages as (first word,
    count). Windows are matched on the original input, and whitespace between the remaining words is
    preserved. `group_suffixes` is the target suffix count per group and does not affect the result.

    Null text stays null. Documents with the same id are not deduplicated against each other, and
    null ids sort last. Long texts are not truncated. Duplicate rows get the same result, empty
    input gives empty output, and columns with the same name as an added column are replaced.
    """
    packed = pack_rows(documents)
    texts = packed.select(*DOCUMENT_KEY, "row.text")
    duplicates = stage_and_clean_up(
        documents.sparkSession,
        lambda: _find_duplicate_passages(texts, window, group_suffixes),
    )
    remove_udf = make_text_udf(
        _remove_passages, "text string, n_words bigint, n_removed bigint"
    )
    return unpack_rows(
        left_join_results(packed, duplicates)
        .withColumn("removed", F.coalesce("removed", F.array().cast(_SPANS_SCHEMA)))
        .withColumn("cut", remove_udf("row.text", "removed")),
        **{name: F.col("cut")[name] for name in ("text", "n_words", "n_removed")},
        removed=F.col("removed"),
    )


def _find_duplicate_passages(
    texts: DataFrame, window: int, group_suffixes: int
) -> DataFrame:
    """Return the maximal duplicate passages to remove from each document."""
    sketches = stage(
        texts.mapInArrow(
            lambda batches: (
                _extract_anchors_and_prefixes(batch, window)
                for batch in split_batches(batches)
            ),
            f"{_DOCUMENT_KEY_SCHEMA}, prefixes array<bigint>, "
            "anchors array<struct<anchor: bigint, first: int, count: int>>",
        )
    )
    candidates, metrics = stage_with_metrics(
        _find_candidate_windows(sketches), F.sum("suffixes").alias("all")
    )
    n_suffixes = metrics["all"] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    groups = max(math.ceil(n_suffixes / group_suffixes), 2 * parallelism)
    limit = max(n_suffixes / groups / _SAMPLE_STEP / 8, _MIN_OCCURRENCES)
    get_hot_prefixes = share(texts.sparkSession, _crowded_prefixes(sketches, limit))

    def partition_suffixes(
        spans: DataFrame, pack: Callable[..., pa.RecordBatch]
    ) -> DataFrame:
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pack(batch, window, get_hot_prefixes(), groups)
                for batch in split_batches(batches)
            )

        candidate_texts = split_by_bloom_filter(texts, spans, DOCUMENT_KEY)[
            0
        ].dropDuplicates(list(DOCUMENT_KEY))
        return candidate_texts.join(spans, list(DOCUMENT_KEY)).mapInArrow(
            pack_batches, _PACKED_BIN_SCHEMA
        )

    heads = partition_suffixes(candidates.drop("suffixes"), _partition_heads)
    packed_leaves = partition_suffixes(
        stage(_find_leaf_spans(heads, groups, group_suffixes // 4)), _partition_leaves
    )
    repeats, n_salts = [], groups
    while n_salts:
        n_salts = math.ceil(n_salts / _FAN_IN) if n_salts > 1 else 0
        results = stage(_search_subtrees(packed_leaves, window, groups, n_salts))
        repeats.append(results.filter("settled").drop("settled"))
        packed_leaves = results.filter("NOT settled").drop("settled")
    return _group_by_bin(union_all(repeats), groups).applyInArrow(
        lambda group: _merge_repeats(_unpack_records(group, suffix_tree.REPEAT_DTYPE)),
        f"{_DOCUMENT_KEY_SCHEMA}, removed {_SPANS_SCHEMA}",
    )


def _find_leaf_spans(heads: DataFrame, groups: int, subtree_words: int) -> DataFrame:
    """Return each document's suffixes under a subtree root, as the spans of windows they cover."""

    def find_roots(group: pa.Table) -> pa.Table:
        shared = suffix_tree.find_shared_windows(
            _unpack_records(group, suffix_tree.HEAD_DTYPE)
        )
        return pa.table(
            _pack_records(shared, suffix_tree.hash_document_keys(shared), groups)
        )

    def split_into_spans(group: pa.Table) -> pa.Table:
        shared = _sort_by_position(
            _unpack_records(group, suffix_tree.SHARED_WINDOW_DTYPE)
        )
        starts = suffix_tree.find_leaf_starts(shared, subtree_words)
        return _group_spans_by_document(
            shared[starts], np.diff(starts, append=len(shared)), "windows"
        )

    shared_windows = _group_by_bin(heads, groups).applyInArrow(
        find_roots, _PACKED_BIN_SCHEMA
    )
    return _group_by_bin(shared_windows, groups).applyInArrow(
        split_into_spans, f"{_DOCUMENT_KEY_SCHEMA}, windows {_SPANS_SCHEMA}"
    )


def _search_subtrees(
    packed_leaves: DataFrame, window: int, groups: int, n_salts: int
) -> DataFrame:
    """Search each group's subtrees, returning `settled` repeats and unresolved hot leaves.

    Unresolved leaves are salted across `n_salts` groups per window. Zero marks the final pass.
    """

    def search_group(group: pa.Table) -> pa.Table:
        leaves = _unpack_records(group, suffix_tree.LEAF_DTYPE)
        labels = _unpack_records(group, np.uint64, "labels")
        lengths = suffix_tree.Subtrees.build(leaves, labels, window).earlier_repeats(
            leaves
        )
        repeats = suffix_tree.make_records_at_positions(
            leaves, suffix_tree.REPEAT_DTYPE, length=lengths
        )[lengths > 0]
        results = {
            True: _pack_records(
                repeats, suffix_tree.hash_document_keys(repeats), groups
            )
        }
        if n_salts:
            earliest = leaves[leaves["is_crowded"] & (lengths == 0)]
            results[False] = _pack_records(
                earliest, suffix_tree.compute_salted_keys(earliest, n_salts), groups
            )
        return pa.Table.from_batches(
            rows.append_column("settled", pa.repeat(settled, len(rows)))
            for settled, rows in results.items()
        )

    return _group_by_bin(packed_leaves, groups).applyInArrow(
        search_group, f"{_PACKED_BIN_SCHEMA}, settled boolean"
    )


def _group_by_bin(packed: DataFrame, n_bins: int) -> GroupedData:
    """Group by bin, with one partition per bin so that each runs in its own task."""
    return packed.repartitionById(n_bins, "bin").groupBy("bin")


def _extract_anchors_and_prefixes(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return each text's anchors with the windows they cover, and a sample of its prefix hashes."""
    words = WordSpans(batch["text"])
    hasher = PhraseHasher(words)
    starts = words.offsets[:-1]
    counts = np.maximum(words.counts - window + 1, 0)
    row_ids = np.repeat(np.arange(len(batch)), counts)
    positions = concat_ranges(starts, counts)

    anchor_size = min(_ANCHOR_WORDS, window)
    min_hashes = hasher(np.arange(words.offsets[-1] - anchor_size + 1), anchor_size)
    width = anchor_size
    while width < window:
        step = min(width - anchor_size + 1, window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    min_hashes = min_hashes[positions]
    run_starts = find_run_starts(row_ids, min_hashes)
    anchors = pa.StructArray.from_arrays(
        [
            min_hashes[run_starts].view(np.int64),
            (positions[run_starts] - starts[row_ids[run_starts]]).astype(np.int32),
            np.diff(run_starts, append=len(positions)).astype(np.int32),
        ],
        ["anchor", "first", "count"],
    )

    salts = mix64(
        np.bitwise_xor(*(batch[name].to_numpy() for name in DOCUMENT_KEY)).view(
            np.uint64
        )
    )
    sample_hashes = mix64(
        (salts - starts.view(np.uint64))[row_ids] + positions.view(np.uint64)
    )
    sampled = np.flatnonzero(sample_hashes < np.uint64(2**64 // _SAMPLE_STEP))
    lengths = suffix_tree.prefix_lengths(window)
    prefixes = np.column_stack(
        [hasher(positions[sampled], length) for length in lengths]
    )
    offsets = sizes_to_offsets(counts)
    return pa.record_batch(
        {
            **{name: batch[name] for name in DOCUMENT_KEY},
            "prefixes": to_list_array(
                np.searchsorted(sampled, offsets) * prefixes.shape[1],
                prefixes.view(np.int64).ravel(),
            ),
            "anchors": to_list_array(np.searchsorted(run_starts, offsets), anchors),
        }
    )


def _find_candidate_windows(sketches: DataFrame) -> DataFrame:
    """Collect each document's spans of windows whose anchor also occurs in another document."""
    anchors = sketches.select(*DOCUMENT_KEY, F.inline("anchors"))
    anchor_flags = anchors.groupBy("anchor").agg(
        F.expr("min(doc_order) < max(doc_order) AS shared")
    )
    return (
        matching(
            anchors,
            stage(anchor_flags.filter("shared").select("anchor")),
            ["anchor"],
            "left_semi",
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("first", "count")).alias("windows"))
        .withColumn(
            "suffixes",
            F.expr("aggregate(windows, 0L, (total, run) -> total + run.count)"),
        )
    )


def _crowded_prefixes(sketches: DataFrame, limit: float) -> Bitmap:
    """Build a bitmap of the hot prefixes, those sampled more than `limit` times.

    False positives only cause a prefix to be split further.
    """
    counts = (
        sketches.select(F.explode("prefixes").alias("prefix")).groupBy("prefix").count()
    )
    return Bitmap.of(counts.filter(F.col("count") > limit).select("prefix"))


def _partition_heads(
    batch: pa.RecordBatch, window: int, crowded: Bitmap, groups: int
) -> pa.RecordBatch:
    """Assign each candidate window to a group, along with the hash of the preceding word."""
    words = WordSpans(batch["text"])
    hasher = PhraseHasher(words)
    row_ids, starts, counts = _flatten_spans(batch["windows"])
    row_ids = np.repeat(row_ids, counts)
    heads = _build_suffix_records(
        batch, row_ids, concat_ranges(starts, counts), suffix_tree.HEAD_DTYPE
    )
    positions = words.offsets[row_ids] + heads["word"]
    heads["window"] = hasher(positions, window)
    heads["before"] = hasher(positions - (heads["word"] > 0), 1)
    prefixes = suffix_tree.partition(heads, hasher, positions, window, crowded)
    return _pack_records(heads, _group_keys(heads, prefixes, groups), groups)


def _partition_leaves(
    batch: pa.RecordBatch, window: int, crowded: Bitmap, groups: int
) -> pa.RecordBatch:
    """Assign each span's first suffix to a group, with the hashes of the words after its window."""
    words = WordSpans(batch["text"])
    hasher = PhraseHasher(words)
    row_ids, starts, counts = _flatten_spans(batch["windows"])
    leaves = _build_suffix_records(batch, row_ids, starts, suffix_tree.LEAF_DTYPE)
    positions = words.offsets[row_ids] + starts
    leaves["window"], leaves["extra"] = hasher(positions, window), counts - 1
    labels = hasher(concat_ranges(positions + window, counts - 1), 1)
    prefixes = suffix_tree.partition(leaves, hasher, positions, window, crowded)
    return _pack_records(leaves, _group_keys(leaves, prefixes, groups), groups, labels)


def _build_suffix_records(
    batch: pa.RecordBatch, row_ids: np.ndarray, starts: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    suffixes = np.zeros(len(row_ids), dtype)
    for name in DOCUMENT_KEY:
        suffixes[name] = batch[name].to_numpy()[row_ids]
    suffixes["word"] = starts
    return suffixes


def _group_keys(suffixes: np.ndarray, prefixes: np.ndarray, groups: int) -> np.ndarray:
    return np.where(
        suffixes["is_crowded"],
        suffix_tree.compute_salted_keys(suffixes, groups),
        prefixes,
    )


def _flatten_spans(
    span_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten lists of (first, count) spans into arrays of row indices, starts and counts."""
    spans = span_lists.flatten()
    row_ids = np.repeat(
        np.arange(len(span_lists)), pc.list_value_length(span_lists).to_numpy()
    )
    return row_ids, spans.field("first").to_numpy(), spans.field("count").to_numpy()


def _pack_records(
    records: np.ndarray, keys: np.ndarray, n_bins: int, labels: np.ndarray | None = None
) -> pa.RecordBatch:
    """Pack records into one row per bin, which is much cheaper to shuffle than one per record."""
    bin_ids = (keys % np.uint64(n_bins)).astype(np.min_scalar_type(n_bins))
    order = np.argsort(bin_ids, kind="stable")
    starts = find_run_starts(bin_ids[order])
    offsets = np.append(starts, len(order))
    packed_labels = pa.repeat(b"", len(starts))
    if labels is not None:
        sizes = records["extra"][order]
        labels = labels[concat_ranges(sizes_to_offsets(records["extra"])[order], sizes)]
        packed_labels = to_binary_array(
            sizes_to_offsets(sizes)[offsets] * labels.itemsize, labels.view(np.uint8)
        )
    packed = to_binary_array(
        offsets * records.itemsize, np.take(records, order).view(np.uint8)
    )
    return pa.record_batch(
        {
            "bin": bin_ids[order[starts]].astype(np.int32),
            "records": packed,
            "labels": packed_labels,
        }
    )


def _unpack_records(
    packed: pa.Table, dtype: np.dtype | type, column: str = "records"
) -> np.ndarray:
    return np.frombuffer(b"".join(packed[column].to_pylist()), dtype)


def _sort_by_position(records: np.ndarray) -> np.ndarray:
    return np.take(
        records, np.lexsort([records[name] for name in ("word", *DOCUMENT_KEY)])
    )


def _group_spans_by_document(
    records: np.ndarray, counts: np.ndarray, column: str
) -> pa.Table:
    """Collect spans into one list per document. `records` holds their starts in position order."""
    doc_starts = find_run_starts(*(records[name] for name in DOCUMENT_KEY))
    fields = [records["word"].copy(), counts.astype(np.int32)]
    spans = pa.StructArray.from_arrays(fields, ["first", "count"])
    span_lists = to_list_array(np.append(doc_starts, len(records)), spans)
    return pa.table(
        {
            **{name: records[name][doc_starts] for name in DOCUMENT_KEY},
            column: span_lists,
        }
    )


def _merge_repeats(repeats: np.ndarray) -> pa.Table:
    """Merge adjacent or overlapping repeats into passages.

    Relies on end positions being non-decreasing within a document once sorted by start.
    """
    repeats = _sort_by_position(repeats)
    starts = repeats["word"]
    ends = repeats["word"] + repeats["length"]
    doc_starts = find_run_starts(*(repeats[name] for name in DOCUMENT_KEY))
    run_starts = np.union1d(doc_starts, np.flatnonzero(starts[1:] > ends[:-1]) + 1)
    counts = np.maximum.reduceat(ends, run_starts) - starts[run_starts]
    return _group_spans_by_document(repeats[run_starts], counts, "removed")


def _remove_passages(texts: pa.Array, removed: pa.ListArray) -> pa.Array:
    """Remove each passage and its trailing whitespace."""
    words = WordSpans(texts)
    row_ids, positions, counts = _flatten_spans(removed)
    positions = words.offsets[row_ids] + positions
    byte_starts = words.starts[positions]
    next_word_starts = np.append(words.starts, len(words.data))[positions + counts]
    sizes = np.minimum(next_word_starts, words.text_offsets[row_ids + 1]) - byte_starts
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.text_offsets[:-1]] = keep_mask[
        concat_ranges(byte_starts, sizes)
    ] = False

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, values, len(texts)).astype(np.int64)

    offsets = sizes_to_offsets(
        np.diff(words.text_offsets) - 1 - sum_per_text(sizes)
    ).astype(np.int32)
    deduped = pa.StringArray.from_buffers(
        len(texts), *map(pa.py_buffer, (offsets, words.data[keep_mask]))
    )
    return pa.StructArray.from_arrays(
        [
            pc.if_else(texts.is_valid(), deduped, None),
            words.counts,
            sum_per_text(counts),
        ],
        ["text", "n_words", "n_removed"],
    )
