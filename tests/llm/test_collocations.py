"""Tests for phrase counting and collocation mining against naive reference implementations."""

import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm import collocations, definitions, phrase_counts, queries
from pitwall.llm.collocations import mine_collocations
from pitwall.llm.hat_trie import HatTrie
from pitwall.llm.phrase_counts import MemoryLimits, count_phrases
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import make_arrow_table, assert_same_rows, make_df, rows_of

DOCUMENTS_SCHEMA = "lang string, text string"
TINY_SIZES = MemoryLimits(
    burst_keys=16, spill_keys=200, spill_bytes=2000, partition_paths=300
)


def corpus():
    rows = [
        (lang, generate_text(seed, 300, 12))
        for seed, lang in enumerate(["en", "en", "", "d e", None])
    ]
    rows += [
        ("und", "New York City, new york. NEW\tyork; École école\x0ba\x01 a\x01 b")
    ] * 5
    rows += [("en", "la " * 400), ("few", "two words")]
    return rows + [(None, text) for text in EDGE_CASE_TEXTS] * 3


def reference_ngram_counts(rows, max_n=4):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_n, len(words)) + 1):
                    counts[lang, tuple(words[start:end])] += 1
    return counts


def reference_collocations(counts, min_count, top_k):
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= min_count
    }
    scored_rows = []
    for (lang, words), freq in candidates.items():
        phrase = " ".join(words)
        if not any(
            other_lang == lang
            and other_words != words
            and f" {phrase} " in f" {' '.join(other_words)} "
            for (other_lang, other_words), other_freq in candidates.items()
            if 100 * other_freq >= 80 * freq
        ):
            split_points = range(1, len(words))
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]]) for k in split_points
            ]
            left, right = min(
                split_counts, key=lambda pair: 2_000_000 * freq // sum(pair)
            )
            score = 2_000_000 * freq // (left + right)
            scored_rows.append(
                (lang, phrase, freq, left, right, counts[lang, ()], score)
            )
    scored_rows.sort(key=lambda row: (-row[6], -row[2], row[1].encode()))
    ranks = Counter()
    for lang, *rest in scored_rows:
        ranks[lang] += 1
        if ranks[lang] <= top_k:
            yield lang, ranks[lang], *rest


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.lists(st.tuples(*[st.integers(0, 5)] * 3), max_size=60)),
    st.integers(2, 20),
)
def test_trie_counts_match_counter_for_any_burst_threshold(batches, burst_keys):
    trie = HatTrie(3, burst_keys)
    for keys in batches:
        trie.add(np.array(keys, np.uint32).reshape(-1, 3), np.ones(len(keys), np.int64))
    entries = [
        (tuple(key), n)
        for keys, counts in trie.subtrees()
        for key, n in zip(keys, counts)
    ]
    assert sorted(entries) == sorted(
        Counter(key for keys in batches for key in keys).items()
    )
    assert len(trie) == len(entries)


def test_trie_height_grows_only_for_frequent_prefixes():
    token_ids = np.arange(1000, dtype=np.uint32)
    heights = []
    for prefix_ids in (token_ids, np.full_like(token_ids, 7)):
        trie = HatTrie(3, burst_keys=32)
        trie.add(
            np.column_stack([prefix_ids, token_ids, token_ids]), np.ones(1000, np.int64)
        )
        heights.append(trie.height)
    assert heights == [1, 2]


@pytest.mark.parametrize(
    "sizes",
    [MemoryLimits(), TINY_SIZES, MemoryLimits(partition_paths=300, crowded_bits=64)],
)
def test_counts_are_exact_regardless_of_memory_limits(spark, sizes):
    counts_df = count_phrases(
        make_df(spark, DOCUMENTS_SCHEMA, corpus()).repartition(3), 4, 3, sizes
    )
    expected = [
        (lang, " ".join(words), count)
        for (lang, words), count in reference_ngram_counts(corpus()).items()
        if count >= 3 or not words
    ]
    assert rows_of(counts_df) == sorted(expected)


def test_skewed_prefix_is_spread_across_partitions(spark):
    rows = [("x", f"my id is u{i}") for i in range(3000)]
    limits = MemoryLimits(partition_paths=300)
    texts_df = make_df(spark, "tag string, text string", rows)
    num_partitions, hot_prefixes = phrase_counts._plan_partitions(texts_df, 4, limits)
    batches = make_arrow_table({"tag": "string", "text": "string"}, rows).to_batches()
    (path_counts,) = phrase_counts._count_paths(batches, 4, limits)
    runs = phrase_counts._partition_sorted_runs(
        *path_counts, hot_prefixes, num_partitions
    )
    assert max(len(counts) // 8 for counts in runs["counts"].to_pylist()) < 400


def test_collocations_match_reference_implementation(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    documents_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, corpus()).repartition(3)
    )
    result_df = mine_collocations(documents_df, min_count=3, top=60, sizes=TINY_SIZES)
    assert rows_of(result_df) == sorted(
        reference_collocations(reference_ngram_counts(corpus()), 3, 60)
    )


def test_scores_are_exact_when_products_overflow_int64(spark, monkeypatch):
    counts = {
        ("a",): 2**62 + 1,
        ("b",): 2**62 + 2,
        ("a", "b"): 2**62,
        ("a", "b", "a"): 2**61,
    }
    counts |= {("b", "a"): 2**61 + 1, (): 2**63 - 1}
    rows = [("en", " ".join(words), count) for words, count in counts.items()]
    counts_df = make_df(spark, "lang string, phrase string, count bigint", rows)
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    expected = reference_collocations(
        {("en", words): n for words, n in counts.items()}, 30, 2000
    )
    assert rows_of(mine_collocations(counts_df)) == sorted(expected)


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " ., ")]])
def test_corpus_without_words_has_no_collocations(spark, rows):
    assert mine_collocations(make_df(spark, DOCUMENTS_SCHEMA, rows)).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.sql(definitions.PHRASE_COLLOCATIONS_SQL)
    result_df = queries.phrase_collocations(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert (rows := result_df.collect())
    assert_same_rows(rows, expected.fetchall())
