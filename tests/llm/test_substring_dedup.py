"""Tests for substring deduplication with partitioned suffix trees."""

import random
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm import substring_dedup, suffix_tree
from pitwall.llm.batches import PhraseHasher, WordSpans
from pitwall.llm.bitmaps import Bitmap
from pitwall.llm.substring_dedup import dedup_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_sorted_tuples


def reference_substring_dedup(rows, window):
    def enumerate_ngrams(words):
        return enumerate(
            tuple(words[i : i + window]) for i in range(len(words) - window + 1)
        )

    ranked = [
        (float("inf") if doc_id is None else doc_id, doc_id, text)
        for doc_id, text in rows
    ]
    min_ranks = {}
    for rank, _, text in ranked:
        for _, ngram in enumerate_ngrams(words_of(text)):
            min_ranks[ngram] = min(rank, min_ranks.get(ngram, rank))
    for rank, doc_id, text in ranked:
        words = words_of(text)
        starts = [i for i, ngram in enumerate_ngrams(words) if min_ranks[ngram] < rank]
        removed = {i + offset for i in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def summary(rows):
    return to_sorted_tuples(
        (r.doc_id, r.n_words, r.n_removed, words_of(r.text)) for r in rows
    )


@pytest.mark.parametrize("window", [1, 7, 50])
def test_dedup_matches_reference(spark, window):
    rng = random.Random(window)
    word_pool = generate_text(0, 400).split()
    texts = []
    for seed in range(1, 60):
        starts = [rng.randrange(330) for _ in range(3)]
        shared_passages = [
            " ".join(word_pool[start : start + rng.randrange(40, 70)])
            for start in starts
        ]
        texts.append(
            f" {generate_text(seed, rng.randrange(3))}\n".join(shared_passages)
        )
    texts += [f"{generate_text(seed, 5)} {'echo ' * 300}" for seed in range(60)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    deduped_df = dedup_substrings(
        make_documents_df(spark, rows), window, group_suffixes=500
    )
    assert summary(deduped_df.collect()) == to_sorted_tuples(
        reference_substring_dedup(rows, window)
    )


def test_dedup_handles_edge_case_rows_and_preserves_whitespace(spark):
    passage = generate_text(1, 50)
    rows = [
        (1, passage),
        (1, passage),
        (1, f"same id {passage}"),
        (None, f"{passage} no id"),
    ]
    rows += [
        (2, f"a\tb\n{passage}\n c  d"),
        (2, f"a\tb\n{passage}\n c  d"),
        (3, passage[:-1]),
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (20, generate_text(2, 40_000)),
        (21, generate_text(2, 40_001)),
    ]
    deduped_rows = dedup_substrings(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert summary(deduped_rows) == to_sorted_tuples(
        reference_substring_dedup(rows, 50)
    )
    assert {(row.text, *row.removed) for row in deduped_rows if row.doc_id == 2} == {
        ("a\tb\nc  d", (2, 50))
    }
    assert [row.text for row in deduped_rows if row.doc_id == 10] == [None]
    assert_columns_preserved(deduped_rows)


@pytest.mark.parametrize("texts", [[], ["too short", None]])
def test_dedup_removes_nothing_from_empty_or_short_input(spark, texts):
    deduped_rows = dedup_substrings(make_documents_df(spark, texts)).collect()
    assert [row.n_removed for row in deduped_rows] == [0] * len(texts)


def test_skewed_prefixes_are_extended_and_skewed_windows_are_salted(spark):
    hasher = PhraseHasher(
        WordSpans(pa.array(["b x", "b y", "a x", "a y", *["a z"] * 4]))
    )
    starts = np.arange(0, 16, 2)
    leaves = np.zeros(8, suffix_tree.LEAF_DTYPE)
    leaves["doc_order"] = range(8)
    hashes = np.array([hasher(starts, 1)[2], hasher(starts, 2)[4]]).view(np.int64)
    skewed_prefixes = Bitmap.of(spark.createDataFrame(pa.table({"prefix": hashes})))
    prefixes = suffix_tree.partition(
        leaves, hasher, starts, 2, skewed_prefixes
    ).tolist()
    assert [prefixes.index(prefix) for prefix in prefixes] == [0, 0, 2, 3, 4, 4, 4, 4]
    assert np.flatnonzero(leaves["is_crowded"]).tolist() == [4, 5, 6, 7]
    assert [
        len(set(suffix_tree.compute_salted_keys(leaves[4:], n))) for n in (10**6, 1)
    ] == [4, 1]


def test_saturated_skew_bitmap_and_extra_passes_do_not_change_results(
    spark, monkeypatch
):
    saturated_bitmap = Bitmap(np.full(1, 2**64 - 1, np.uint64))
    monkeypatch.setattr(
        substring_dedup, "_crowded_prefixes", lambda *_: saturated_bitmap
    )
    monkeypatch.setattr(substring_dedup, "_FAN_IN", 5)
    rows = [
        (200 - n, f"{generate_text(n, 5)} {generate_text(n % 3, 55)}")
        for n in range(200)
    ]
    deduped_df = dedup_substrings(make_documents_df(spark, rows))
    assert summary(deduped_df.collect()) == to_sorted_tuples(
        reference_substring_dedup(rows, 50)
    )


@pytest.mark.parametrize("window", [2, 5])
def test_dedup_matches_reference_for_branching_and_nested_repeats(spark, window):
    rng = random.Random(window)
    word_lists = [rng.choices("abcdefgh", k=40)]
    for _ in range(80):
        words = list(rng.choice(word_lists))
        words[rng.randrange(len(words))] = rng.choice("abcdefgh")
        word_lists.append(words[rng.randrange(2) :] + rng.choices("abcdefgh", k=2))
    rows = [(rng.randrange(60), " ".join(words)) for words in word_lists]
    deduped_df = dedup_substrings(
        make_documents_df(spark, rows), window, group_suffixes=200
    )
    assert summary(deduped_df.collect()) == to_sorted_tuples(
        reference_substring_dedup(rows, window)
    )


@pytest.mark.parametrize("seed", range(20))
def test_internal_nodes_match_common_prefixes_of_leaf_pairs(seed):
    rng, window = random.Random(seed), 50
    paths = [
        tuple(rng.choices(range(3), k=rng.randint(1, 6))) for _ in range(1 + 3 * seed)
    ]
    leaves = np.zeros(len(paths), suffix_tree.LEAF_DTYPE)
    leaves["doc_order"] = doc_orders = [rng.randrange(8) for _ in paths]
    leaves["window"], leaves["extra"] = zip(
        *((path[0], len(path) - 1) for path in paths)
    )
    labels = np.array([word for path in paths for word in path[1:]], np.uint64)
    tree = suffix_tree.Subtrees.build(leaves, labels, window)

    def depth(prefix):
        return len(prefix) and window - 1 + len(prefix)

    common_prefixes = {(), *map(commonprefix, combinations(paths, 2))}
    assert sorted(tree.depths) == sorted(map(depth, common_prefixes))
    for path, doc_order, repeat_length in zip(
        paths, doc_orders, tree.earlier_repeats(leaves)
    ):
        earlier_paths = [
            other
            for other, other_order in zip(paths, doc_orders)
            if other_order < doc_order
        ]
        assert repeat_length == max(
            (depth(commonprefix([path, other])) for other in earlier_paths), default=0
        )


def test_maximal_repeat_is_a_single_full_length_node(spark, monkeypatch):
    def group_without_merging(repeats):
        repeats = substring_dedup._sort_by_position(repeats)
        return substring_dedup._group_spans_by_document(
            repeats, repeats["length"], "removed"
        )

    monkeypatch.setattr(substring_dedup, "_merge_repeats", group_without_merging)
    passage = [f"w{n}" for n in range(900)]
    sizes = (300, 900, 120, 700, 49)
    texts = [
        " ".join([f"a{n}", *passage[:size], f"z{n}"]) for n, size in enumerate(sizes)
    ]
    deduped_rows = (
        dedup_substrings(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.removed for row in deduped_rows] == [
        [],
        [(1, 300)],
        [(1, 120)],
        [(1, 700)],
        [],
    ]


def test_labels_of_frequent_windows_are_truncated_to_limit_subtree_size():
    shared_windows = np.zeros(20, suffix_tree.SHARED_WINDOW_DTYPE)
    shared_windows["is_root"][[0, 10, 11]] = True
    shared_windows["copies"] = [*[25] * 10, 0, 0, *[2] * 8]
    assert suffix_tree.find_leaf_starts(shared_windows, 100).tolist() == [
        0,
        4,
        8,
        10,
        11,
        12,
    ]
