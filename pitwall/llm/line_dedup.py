"""Deduplicate runs of lines across a corpus, keeping the first occurrence.

Each document is encoded as a sequence of line ids, and a suffix array over all sequences finds the
longest run starting at each line that also occurs earlier. A unique line cannot be part of a
duplicate run, so it only acts as a segment boundary and is never sorted. The text of affected
documents is shuffled once to remove the duplicates.
"""

from itertools import accumulate
from string import whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pitwall.llm.batches import to_list_array, sizes_to_offsets, make_text_udf
from pitwall.llm.suffix_array import find_longest_previous_matches
from pitwall.llm.tables import DOCUMENT_KEY, pack_rows, unpack_rows, left_join_results
from pitwall.operators.relational import skew_join
from pitwall.runtime.scratch import stage, stage_and_clean_up

_DEDUP_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("n_lines", pa.int64()), ("n_removed_lines", pa.int64())]
)


def dedup_lines(documents: DataFrame, min_chars: int = 0) -> DataFrame:
    """Remove duplicate runs of lines from `text`, and add `n_lines` and `n_removed_lines`.

    A run is a duplicate if it also starts in a document with a lower `doc_id` or earlier in the
    same document. Runs shorter than `min_chars` characters are kept; by default, even a single
    short duplicate line is removed. Lines are compared by a 64-bit hash after trimming whitespace.
    Blank lines are neither compared nor counted, and are kept or removed with the preceding line.

    Also adds `n_runs`, the number of maximal duplicate runs (which may overlap), and `longest_run`,
    the line count of the longest one. Both include runs below `min_chars`, and are 0 if there are
    no duplicates.

    Null text stays null. Documents with a null id sort last, and ties on id are broken by a hash of
    the text. Rows with the same id and text are treated as one document and get the same result.
    Long texts are not truncated, and empty input yields empty output. Existing columns with the
    same names as the added ones are replaced.
    """
    deduped = _with_dedup_result(documents, min_chars)
    return unpack_rows(
        deduped,
        **{field.name: F.col("cut")[field.name] for field in _DEDUP_RESULT_TYPE},
        n_runs=F.expr("coalesce(array_size(runs), 0L)"),
        longest_run=F.expr("coalesce(array_max(runs.matched), 0L)"),
    )


def drop_repeated_lines(documents: DataFrame, min_chars: int = 0) -> DataFrame:
    """Deduplicate like `dedup_lines`, but add no columns and drop rows with every line removed."""
    deduped = _with_dedup_result(documents, min_chars).filter(
        "cut.n_removed_lines < greatest(cut.n_lines, 1)"
    )
    return unpack_rows(deduped, text=F.col("cut.text"))


def _with_dedup_result(documents: DataFrame, min_chars: int) -> DataFrame:
    def dedup_batch(texts: pa.Array, runs: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), runs.to_pylist())
        return pa.array(
            [_remove_runs(text, doc_runs or [], min_chars) for text, doc_runs in pairs],
            _DEDUP_RESULT_TYPE,
        )

    packed = pack_rows(documents)
    runs = stage_and_clean_up(
        documents.sparkSession, lambda: _find_repeated_runs(packed)
    )
    dedup_udf = make_text_udf(
        dedup_batch, "text string, n_lines bigint, n_removed_lines bigint"
    )
    return left_join_results(packed, runs).withColumn(
        "cut", dedup_udf("row.text", "runs")
    )


def _find_repeated_runs(packed: DataFrame) -> DataFrame:
    """Return each document's maximal duplicate runs as start (`place`) and length (`matched`)."""
    sequences = stage(
        packed.select(
            *DOCUMENT_KEY,
            make_text_udf(_compute_line_ids, "array<bigint>")("row.text").alias(
                "lines"
            ),
        )
        .dropDuplicates(list(DOCUMENT_KEY))
        .orderBy(*DOCUMENT_KEY)
        .withColumn("sequence", F.monotonically_increasing_id())
    )
    lines = sequences.select("sequence", F.posexplode("lines").alias("place", "symbol"))
    repeated_symbols = lines.groupBy("symbol").count().filter("count > 1")
    desc_window = Window.partitionBy("sequence").orderBy(F.desc("place"))
    is_segment_end = ~F.lag("place").over(desc_window).eqNullSafe(F.col("place") + 1)
    symbols = (
        skew_join(lines, repeated_symbols, ["symbol"], "left_semi")
        .withColumn("end", F.when(is_segment_end, F.col("place") + 1))
        .withColumn("room", F.min("end").over(desc_window) - F.col("place"))
        .drop("end")
    )
    run_end = F.col("place") + F.col("matched")
    asc_window = Window.partitionBy("sequence").orderBy("place")
    return (
        find_longest_previous_matches(symbols)
        .withColumn("maximal", run_end > F.lag(run_end, 1, 0).over(asc_window))
        .filter("maximal")
        .groupBy("sequence")
        .agg(F.sort_array(F.collect_list(F.struct("place", "matched"))).alias("runs"))
        .join(sequences, "sequence")
        .select(*DOCUMENT_KEY, "runs")
    )


def _compute_line_ids(texts: pa.Array) -> pa.Array:
    ids_per_doc = [
        [
            xxh3_64_intdigest(line)
            for line in map(bytes.strip, text.split(b"\n"))
            if line
        ]
        for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
    ]
    flat_ids = np.array([line_id for ids in ids_per_doc for line_id in ids], np.uint64)
    return to_list_array(
        sizes_to_offsets([len(ids) for ids in ids_per_doc]), flat_ids.view(np.int64)
    )


def _remove_runs(text: str | None, runs: list[dict], min_chars: int) -> tuple:
    """Remove runs of at least `min_chars` characters; return (text, n_lines, n_removed_lines)."""
    lines = (text or "").split("\n")
    line_lengths = [len(line.strip(whitespace)) for line in lines]
    char_offsets = [0, *accumulate(filter(None, line_lengths))]
    removed_indices, prev_end = set(), 0
    for run in runs:
        start = run["place"]
        end = run["place"] + run["matched"]
        if char_offsets[end] - char_offsets[start] >= min_chars:
            removed_indices.update(range(max(start, prev_end), end))
            prev_end = end
    if removed_indices:
        line_numbers = accumulate(length > 0 for length in line_lengths)
        text = "\n".join(
            line
            for line, number in zip(lines, line_numbers)
            if number - 1 not in removed_indices
        )
    return text, len(char_offsets) - 1, len(removed_indices)
