"""Tests for ProbMinHash signatures and near-duplicate clustering."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm import near_dedup
from pitwall.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from pitwall.llm.prob_minhash import (
    SimilarityVerifier,
    compute_signatures,
    build_weighted_shingles,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_sorted_tuples, rows_of


def reference_similarity(left_text, right_text):
    x, y = (
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in map(words_of, (left_text, right_text))
    )
    x, y = np.array([[x[shingle], y[shingle]] for shingle in x | y]).T
    return sum(1 / np.maximum(x / a, y / b).sum() for a, b in zip(x, y) if a and b)


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "other",
    [
        generate_text(0, 80),
        generate_text(0, 100) + " la" * 60,
        generate_text(1, 100),
        "la la la la la",
    ],
)
def test_signature_collision_rate_approximates_similarity(other):
    base_text = generate_text(0, 100) + " la" * 20
    base_sig, other_sig = compute_signatures(
        build_weighted_shingles(pa.array([base_text, other]), 5), 8000
    )
    assert np.mean(base_sig == other_sig) == pytest.approx(
        reference_similarity(base_text, other), abs=0.02
    )
    assert (
        compute_signatures(build_weighted_shingles(pa.array([other]), 5), 8000)
        == other_sig
    ).all()


def test_verification_is_exact_and_pruning_has_no_false_negatives():
    rng = random.Random(4)
    texts = [
        apply_random_edits(generate_text(0, 70), n % 3, rng) + " la" * rng.randrange(25)
        for n in range(40)
    ]
    verifier = SimilarityVerifier(pa.array(texts), 5, 0.8)
    for i, j in combinations(range(len(texts)), 2):
        is_similar = reference_similarity(texts[i], texts[j]) >= 0.8 - 1e-9
        assert verifier.are_similar(i, j) == is_similar
        if is_similar:
            assert verifier.hopeful[i] and j in verifier.within_reach(i, np.array([j]))


@pytest.mark.parametrize("block_bytes", [4000, 1 << 22])
def test_clusters_are_connected_components_of_similar_pairs(spark, block_bytes):
    rng = random.Random(5)
    texts = [
        apply_random_edits(generate_text(0, 100), rng.randrange(1, 4), rng)
        for _ in range(50)
    ]
    texts += [
        f"{generate_text(1, 60)} {generate_text(seed, rng.randrange(4, 16))}"
        for seed in range(10, 40)
    ]
    texts += [generate_text(seed, 60) for seed in (50, 51, 52, 52, 52)]
    for _ in range(15):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    rng.shuffle(texts)
    expected = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if reference_similarity(texts[i], texts[j]) >= 0.8 - 1e-9:
            min_label, max_label = sorted([expected[i], expected[j]])
            expected = [
                min_label if label == max_label else label for label in expected
            ]
    config = SimilarityConfig(block_bytes=block_bytes)
    clusters = rows_of(near_duplicate_classes(make_documents_df(spark, texts), config))
    assert clusters == [
        (n, label, expected.count(label)) for n, label in enumerate(expected)
    ]


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    null_id_row = (None, generate_text(1, 30))
    duplicate_row = (20, generate_text(2, 30))
    long_row = (31, generate_text(3, 50_000))
    longer_row = (30, generate_text(3, 52_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        null_id_row,
        duplicate_row,
        duplicate_row,
        (None, duplicate_row[1]),
        long_row,
        longer_row,
    ]
    deduped_rows = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    expected = [
        (0, None),
        *list(enumerate(EDGE_CASE_TEXTS))[3:],
        null_id_row,
        duplicate_row,
        longer_row,
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in deduped_rows
    ) == to_sorted_tuples(expected)
    assert_columns_preserved(deduped_rows)


def test_templated_pages_just_below_threshold_are_pruned_before_tiled_verification(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = near_dedup._verify

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", count_and_verify)
    template = generate_text(0, 92, 10**5)
    rows = [
        (n, " ".join([template, *(f"own{n}.{k}" for k in range(12))]))
        for n in range(600)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 600), (None, "no id"), (None, "no id")]
    config = SimilarityConfig(block_bytes=20_000)
    clusters_df = near_duplicate_classes(
        with_conflicting_columns(make_documents_df(spark, rows)), config
    )
    expected_duplicates = [(None, None, 2)] * 2 + [(n, 600, 3) for n in (600, 601, 602)]
    assert rows_of(clusters_df.filter("class_size > 1")) == expected_duplicates
    assert candidate_counts[1] < 100


def test_handles_empty_input(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).collect() == []
