"""Tests for the quality heuristics and the n-gram likelihood ratio."""

import math
import random
from collections import Counter

import pytest

from pitwall.llm import quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import make_df, to_sorted_tuples, rows_of

NEUTRAL_RATIOS = quality.NgramRatios((0.0,) * 8)


def reference_quality_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_quality_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é<", " ", " ", " ", "\n", "\t", "\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        "a " * 50_000,
        "a b c d e " * 2 + generate_text(1, 40, 10**5),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(150)]
    scored_df = quality.score_quality(make_documents_df(spark, texts), NEUTRAL_RATIOS)
    columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    expected = [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert rows_of(scored_df, "doc_id", *columns) == to_sorted_tuples(expected)
    assert_no_python_udfs(scored_df)


def test_score_is_mean_log_ratio_of_trusted_and_raw_multinomials(spark):
    raw_df = make_documents_df(spark, ["a", "b", "b", "b"])
    trusted_df = make_documents_df(spark, ["a"])
    ratios = quality.fit_ratios(
        raw_df, trusted_df, buckets=1000, raw_share=0.5, prior_ngrams=0
    )
    scores = dict(
        quality.score_quality(raw_df, ratios).select("text", "log_ratio").collect()
    )
    expected = {"a": math.log(0.5 + 0.5 * (1 / 2) / (2 / 1008)), "b": math.log(0.5)}
    assert scores == pytest.approx(expected, abs=1e-4)


def test_log_ratio_uses_unigrams_and_bigrams_including_punctuation(spark):
    def extract_ngrams(text):
        tokens = text.replace(",", " , ").split()
        return [*tokens, *zip(tokens, [*tokens[1:], None])]

    texts = ["a b a", "b a, b", "b b c", "a b"]
    buckets = 1 << 14
    raw_counts, trusted_counts = (
        Counter(sum(map(extract_ngrams, corpus), [])) for corpus in (texts, texts[:2])
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + buckets)
        return math.log(
            0.01
            + 0.99
            * (trusted_counts[ngram] / raw_prob + 3)
            / (trusted_counts.total() + 3)
        )

    documents_df = make_documents_df(spark, texts)
    ratios = quality.fit_ratios(
        documents_df, documents_df.filter("doc_id < 2"), buckets, prior_ngrams=3
    )
    scores = dict(
        quality.score_quality(documents_df, ratios)
        .select("text", "log_ratio")
        .collect()
    )
    expected = {
        text: sum(map(log_ratio, extract_ngrams(text))) / len(extract_ngrams(text))
        for text in texts
    }
    assert scores == pytest.approx(expected, abs=1e-4)


def test_drops_low_quality_text_and_keeps_unlabelled_clean_text(spark):
    clean_texts = [generate_text(seed, 400) for seed in range(300)]
    noisy_texts = [
        generate_text(seed, 400).replace(" ", noise)
        for seed in range(15)
        for noise in ("$$$ ", " | ")
    ]
    documents_df = make_documents_df(spark, clean_texts + noisy_texts)
    label_rows = [
        *((doc_id, 1) for doc_id in range(150)),
        (0, 1),
        (300, 0),
        (None, 1),
        (301, None),
    ]
    labels_df = make_df(spark, "doc_id bigint, quality bigint", label_rows)
    ratios = quality.fit_ratios(
        documents_df, quality.select_trusted_documents(documents_df, labels_df)
    )
    assert rows_of(quality.drop_low_quality(documents_df, ratios)) == list(
        enumerate(clean_texts)
    )


def test_falls_back_to_heuristics_without_trusted_documents(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        quality.score_quality(empty_df, quality.fit_ratios(empty_df, empty_df)).count()
        == 0
    )
    documents_df = make_documents_df(
        spark, [(None, generate_text(1, 50)), (1, None), (2, "short"), (2, "short")]
    )
    ratios = quality.fit_ratios(documents_df, empty_df)
    scored_rows = quality.score_quality(
        with_conflicting_columns(documents_df), ratios
    ).collect()
    actual = to_sorted_tuples(
        (row.doc_id, row.kept, row.log_ratio) for row in scored_rows
    )
    assert actual == [(None, True, 0), (1, False, 0), (2, False, 0), (2, False, 0)]
    assert_columns_preserved(scored_rows)
