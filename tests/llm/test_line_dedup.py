"""Tests for the line-level suffix array and deduplication of repeated runs of lines."""

import random
import re

from pitwall.llm import suffix_array
from pitwall.llm.line_dedup import dedup_lines, drop_repeated_lines
from pitwall.llm.suffix_array import find_longest_previous_matches
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df, to_sorted_tuples, rows_of


def brute_force_matches(sequences):
    """Yield each suffix's longest previous match by comparing it with every earlier suffix."""
    seen = []
    for seq_id, sequence in enumerate(sequences):
        for pos in range(len(sequence)):
            suffix = sequence[pos:]
            lengths = (
                [*(a == b for a, b in zip(suffix, prev)), False].index(False)
                for prev in seen
            )
            yield seq_id, pos, max(lengths, default=0)
            seen.append(suffix)


def test_longest_previous_matches_agree_with_brute_force(spark):
    rng = random.Random(2)
    sequences = [
        rng.choices([-5, 0, 7], [5, 3, 1], k=rng.randint(1, 24)) for _ in range(25)
    ]
    sequences += [sequences[3], [7] * 20, [0, 7] * 9, [*sequences[5], 1]]
    rows = [
        (seq_id, pos, symbol, len(sequence) - pos)
        for seq_id, sequence in enumerate(sequences)
        for pos, symbol in enumerate(sequence)
    ]
    symbols_df = make_df(
        spark, "sequence bigint, place bigint, symbol bigint, room bigint", rows
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = rows_of(find_longest_previous_matches(symbols_df, block_suffixes=8))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert actual == [match for match in brute_force_matches(sequences) if match[2]]


def test_run_removal_with_min_chars_matches_brute_force(spark):
    rng = random.Random(3)
    shared_lines = ["a", "bb", "ccc", "a long shared line"]
    documents = [
        [
            rng.choice([*shared_lines, f"own {doc_id} {i}"])
            for i in range(rng.randrange(1, 14))
        ]
        for doc_id in range(30)
    ]
    duplicate_positions = {
        (doc_id, i)
        for doc_id, start, match_length in brute_force_matches(documents)
        if len("".join(documents[doc_id][start : start + match_length])) >= 6
        for i in range(start, start + match_length)
    }
    expected_texts = {
        doc_id: "\n".join(
            line
            for i, line in enumerate(lines)
            if (doc_id, i) not in duplicate_positions
        )
        for doc_id, lines in enumerate(documents)
    }
    deduped_df = drop_repeated_lines(
        make_documents_df(spark, map("\n".join, documents)), min_chars=6
    )
    assert "" in expected_texts.values()
    assert rows_of(deduped_df) == [
        (doc_id, text) for doc_id, text in expected_texts.items() if text
    ]


def test_reports_maximal_run_count_and_longest_run(spark):
    texts = ["\n".join(lines) for lines in ("abcde", "xabcyde", "edcba", "bcydea", "")]
    deduped_df = dedup_lines(make_documents_df(spark, [*texts, None]))
    expected = [(0, 0, 0), (1, 2, 3), (2, 5, 1), (3, 2, 5), (4, 0, 0), (5, 0, 0)]
    assert rows_of(deduped_df, "doc_id", "n_runs", "longest_run") == expected


def test_keeps_only_first_occurrence_of_short_line(spark):
    # Synthetic pages: all share a footer, and the last two also share a single-character line.
    bodies = [f"page {i}" for i in range(20)]
    texts = [f"{body}\nAll rights reserved." for body in bodies]
    texts[-2:] = [f"*\n{text}" for text in texts[-2:]]
    expected = list(
        enumerate([texts[0], *bodies[1:-2], f"*\n{bodies[-2]}", bodies[-1]])
    )
    documents_df = make_documents_df(spark, texts)
    assert rows_of(dedup_lines(documents_df).select("doc_id", "text")) == expected
    assert rows_of(drop_repeated_lines(documents_df)) == expected


def test_handles_edge_case_rows(spark):
    line = "this line is long enough to be cut when it repeats"
    first_row = (1, f"{line}\nYes.")
    rows = [first_row, first_row, (2, "Yes."), (3, f"{line}\n" * 9)]
    rows += [(None, f"\nown\n  {line}\r\n\nYes.\nend")]
    long_text = "\n".join(map(str, range(50_000)))
    unchanged_rows = list(enumerate([*EDGE_CASE_TEXTS, long_text], 10))
    deduped_rows = dedup_lines(
        with_conflicting_columns(make_documents_df(spark, rows + unchanged_rows))
    ).collect()
    expected = [
        (*first_row, 0),
        (*first_row, 0),
        (None, "\nown\nend", 2),
        (2, "", 1),
        (3, "", 9),
    ]
    expected += [(*row, 0) for row in unchanged_rows]
    actual = [(row.doc_id, row.text, row.n_removed_lines) for row in deduped_rows]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert_columns_preserved(deduped_rows)


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []


def test_per_level_name_lookups_use_sort_merge_joins(spark, monkeypatch, capsys):
    original_fold = suffix_array._fold_intervals

    def explain_and_fold(suffix_array_df, *args):
        suffix_array_df.explain()
        return original_fold(suffix_array_df, *args)

    monkeypatch.setattr(suffix_array, "_fold_intervals", explain_and_fold)
    symbols_df = spark.range(8).selectExpr(
        "0L sequence", "id place", "7L symbol", "8 - id room"
    )
    assert rows_of(find_longest_previous_matches(symbols_df)) == [
        (0, pos, 8 - pos) for pos in range(1, 8)
    ]
    join_strategies = re.findall(r"(\w+Join) \[[ab]#", capsys.readouterr().out)
    assert join_strategies == ["SortMergeJoin"] * 6
