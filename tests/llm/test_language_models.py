"""Tests for the context-mixing language model and the unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm import bit_mixer
from pitwall.llm.context_mixing import ContextModel, fit_context_model, score_texts
from pitwall.llm.unigrams import count_unigrams, score_unigrams
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def model(spark):
    train_df = make_documents_df(
        spark,
        [*EDGE_CASE_TEXTS[:5], *(generate_text(seed, 300) for seed in range(150))],
    )
    return fit_context_model(train_df, table_bits=21, shard_events=8000)


def tokenize_lowercase(text):
    return [word.encode().lower() for word in words_of(text)]


def reference_events(text):
    history, word_offset = b"\t" * 5, 0
    for byte in b" ".join(tokenize_lowercase(text)) + b"\n":
        history = history[-5:] + bytes([byte])
        yield min(word_offset, 15) << 48 | int.from_bytes(history, "big")
        word_offset = 0 if byte <= 32 else word_offset + 1


def reference_hash_slot(event, mask, prefix, num_slots):
    value = (event & mask) + mask * 0x9E3779B97F4A7C15
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        value %= 2**64
        value = (value ^ value >> shift) * multiplier
    return ((value >> 33) * (num_slots - 256) >> 31) + prefix


def reference_bit_contexts(text, num_slots):
    """Yield (bit, position in byte, bit prefix, hash slots) for each bit of the text."""
    masks = bit_mixer._CONTEXT_MASKS.tolist()
    for event in reference_events(text):
        for bit_pos in range(8):
            prefix, bit = divmod((event & 255 | 256) >> 7 - bit_pos, 2)
            yield bit, bit_pos, prefix, [
                reference_hash_slot(event, mask, prefix, num_slots) for mask in masks
            ]


def test_score_matches_bitwise_reference_implementation(spark):
    train_texts = [None, *(generate_text(seed, 60) for seed in range(8))]
    num_slots = 1 << 18
    model = fit_context_model(make_documents_df(spark, train_texts, 1), table_bits=18)
    counts = Counter(
        (slot, bit)
        for text in train_texts
        for bit, _, _, slots in reference_bit_contexts(text, num_slots)
        for slot in slots
    )

    def iter_log10_probs(text):
        for bit, bit_pos, prefix, slots in reference_bit_contexts(text, num_slots):
            logits = [
                math.log((counts[slot, 1] + 0.05) / (counts[slot, 0] + 0.05))
                for slot in slots
            ]
            count_bucket = min(
                (counts[slots[4], 0] + counts[slots[4], 1]).bit_length(), 9
            )
            mixed_logit = np.clip(
                np.dot(model.mixer.weights[8 * count_bucket + bit_pos], logits), -12, 12
            )
            corrections = model.mixer.corrections.reshape(256, -1)[prefix]
            calibrated_logit = mixed_logit + np.interp(
                mixed_logit, range(-12, 13), corrections
            )
            yield -math.log10(
                1 + math.exp(-calibrated_logit if bit else calibrated_logit)
            )

    texts = ["", "Never SEEN é", generate_text(3, 60), generate_text(99, 60)]
    for row in score_texts(make_documents_df(spark, texts, 1), model).collect():
        assert row.score == pytest.approx(sum(iter_log10_probs(row.text)), rel=1e-4)


def test_events_are_independent_of_chunk_boundaries(monkeypatch):
    texts = [
        *EDGE_CASE_TEXTS[:5],
        "Some  Words\nand averyveryverylongwordindeed",
        generate_text(0, 50),
    ]
    monkeypatch.setattr(bit_mixer, "_CHUNK_BYTES", 7)
    events, text_indices = map(np.concatenate, zip(*bit_mixer.events(pa.array(texts))))
    expected = [
        (event, i) for i, text in enumerate(texts) for event in reference_events(text)
    ]
    assert list(zip(events.tolist(), text_indices.tolist())) == expected


def test_next_byte_probabilities_sum_to_one(model):
    for event in reference_events("de ki unseen"):
        candidate_events = np.uint64(event & ~255) + np.arange(256, dtype=np.uint64)
        code_lengths = bit_mixer.compute_code_lengths(
            model.table, model.mixer, candidate_events
        )
        assert np.exp2(-code_lengths).sum() == pytest.approx(1, abs=1e-4)


def test_trained_mixer_outperforms_averaging_and_separates_text_from_noise(
    spark, model
):
    held_out_text = generate_text(999, 3000)
    documents_df = make_documents_df(
        spark, [held_out_text, "".join(random.Random(0).sample(held_out_text, 3000))]
    )

    def compute_bits_per_byte(context_model):
        return dict(
            score_texts(documents_df, context_model)
            .select("doc_id", "bits_per_byte")
            .collect()
        )

    trained_bpb = compute_bits_per_byte(model)
    baseline_bpb = compute_bits_per_byte(
        ContextModel(model.table, bit_mixer.Mixer.untrained())
    )
    word_probs = 1 / np.arange(1, 2001) / np.sum(1 / np.arange(1, 2001))
    entropy = -np.sum(word_probs * np.log2(word_probs)) * 3000 / len(held_out_text)
    assert 0.97 * entropy < trained_bpb[0] < min(1.12 * entropy, baseline_bpb[0])
    assert trained_bpb[1] > 3 * trained_bpb[0]


def test_score_sums_byte_log_probs_for_edge_case_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 20_000)),
        *[(7, "De ki")] * 5000,
    ]
    scored_rows = score_texts(
        with_conflicting_columns(make_documents_df(spark, rows, 1)), model
    ).collect()
    assert len(scored_rows) == len(rows)
    for text, score, n_bytes in {
        (row.text, row.score, row.n_bytes) for row in scored_rows
    }:
        events = np.array(list(reference_events(text)), np.uint64)
        bits = bit_mixer.compute_code_lengths(model.table, model.mixer, events).sum()
        assert (score, n_bytes) == pytest.approx(
            (-bits * math.log10(2), len(events)), rel=1e-5
        )
    assert_columns_preserved(scored_rows, replaced=["score"])


def test_untrained_model_scores_eight_bits_per_byte(spark):
    empty_df = make_documents_df(spark, [])
    untrained_model = fit_context_model(empty_df, table_bits=18)
    assert (
        score_texts(make_documents_df(spark, ["a b"]), untrained_model)
        .first()
        .bits_per_byte
        == 8
    )
    assert score_texts(empty_df, untrained_model).collect() == []


@pytest.mark.parametrize(
    ("frequent_words", "trained"), [(0, 20), (30, 20), (10**6, 20), (30, 0)]
)
def test_unigram_scores_match_additive_smoothing_formula(
    spark, frequent_words, trained
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "DE de Dé"), *[(7, "ki ki")] * 2]
    rows += [(seed, generate_text(seed, 100)) for seed in range(10, 30)]
    counts = Counter(
        token
        for _, text in rows[:trained]
        for token in [*tokenize_lowercase(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*tokenize_lowercase(text), None]]
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), np.count_nonzero(token_counts), score)
        )

    unigrams = count_unigrams(make_documents_df(spark, rows[:trained]))
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    scored_rows = score_unigrams(documents_df, unigrams, frequent_words).collect()
    assert unigrams.tokens == counts.total()
    assert_same_rows(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in scored_rows], expected
    )
    assert_columns_preserved(scored_rows)
