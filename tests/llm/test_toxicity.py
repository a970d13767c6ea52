"""Tests for toxicity features and the calibrated tree model. Insults and their obfuscations are synthetic."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from pitwall.llm.toxic_features import FEATURES, extract_dense_features
from pitwall.llm.toxicity import _learn_lexicons, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, rows_of

LABELS_SCHEMA = "doc_id bigint, toxic bigint"


def text_of(doc_id):
    """Generate a document's text, inserting two insults if its ID is a multiple of five."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.randrange(20, 200)).split()
    for insult in rng.sample(
        ["glorbix", "Snarfoid,", "ZWEEZIL"], 2 * (doc_id % 5 == 0)
    ):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*label_rows, (0, 1), (1, None), (None, 1), (-1, 0), (10**9, 1)],
    )
    documents_df = make_documents_df(spark, [*map(text_of, range(600)), (-1, None)])
    return fit_toxicity(
        with_conflicting_columns(documents_df), labels_df, max_examples=500, n_trees=5
    )


def test_dense_features_match_hand_computed_values():
    texts = pa.array(["YOU are a gl0rbix! Glorbish?", "glorbix", None])
    rows = extract_dense_features(texts, {"glorb": 2.0, "glorbix ": 3.0})
    sentence_features, word_features, null_features = (
        dict(zip(FEATURES, row)) for row in rows
    )
    assert sentence_features == pytest.approx(
        {
            "log_words": 1.609438,
            "strongest_term": 3,
            "term_weight": 5,
            "distinct_terms": 2,
            "term_density": 2 / 5,
            "weighted_term_density": 1,
            "second_person_density": 1 / 5,
            "second_person_proximity": (1 / 3 + 1 / 4) / 2,
            "capital_rate": 4 / 29,
            "punctuation_rate": 2 / 29,
            "obfuscation_rate": 1 / 5,
        }
    )
    assert word_features["second_person_proximity"] == 0
    assert not any(null_features.values())
    assert not extract_dense_features(pa.array([""]), {}).any()


def test_lexicon_contains_all_discriminative_stems_with_expected_log_odds(spark):
    rng = random.Random(0)
    insults = " ".join("".join(rng.choices("cfghjqvwxyz", k=8)) for _ in range(9000))
    examples = [(f"{insults} {generate_text(n, 50)}", n, True) for n in range(3)]
    examples += [
        (f"{insults[:900]} {generate_text(n, 50)}", n, False) for n in range(2)
    ]
    doc_freqs = {True: Counter(), False: Counter()}
    for text, _, is_toxic in examples:
        prefixes = {
            word[:n] for word in text.split() for n in (3, 4, 5, 7) if len(word) >= n
        }
        doc_freqs[is_toxic].update(prefixes | {f"{word} " for word in text.split()})
    expected = {
        stem: math.log((n_toxic + 1) / (doc_freqs[False][stem] + 1) * n_toxic)
        for stem, n_toxic in doc_freqs[True].items()
        if n_toxic >= 3 and n_toxic >= 0.7 * (n_toxic + doc_freqs[False][stem])
    }
    lexicons = _learn_lexicons(
        make_df(spark, "text string, fold bigint, toxic boolean", examples)
    )
    assert len(expected) > 25_000
    assert lexicons[-1] == pytest.approx(expected)
    assert lexicons[0] == {}


def test_classifies_unseen_texts(spark, model):
    rows = [(doc_id, text_of(doc_id)) for doc_id in range(1000, 1300)]
    rows += [(2000, f"{generate_text(1, 50)} gl0rb1x s.n.a.r.f.o.i.d")]
    rows += [(2005, f"{generate_text(2, 60_000)} glorbix zweezil")]
    scored_df = score_toxicity(make_documents_df(spark, rows), model)
    assert rows_of(scored_df, "doc_id", "predicted") == [
        (n, int(n % 5 == 0)) for n, _ in rows
    ]


def test_edge_case_rows_get_low_scores(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (None, "fine")]
    scored_rows = score_toxicity(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    ).collect()
    assert [0 <= row.score < 0.5 for row in scored_rows] == [True] * len(rows)
    assert_columns_preserved(scored_rows, replaced=["score"])
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labelled", "score"), [([], 0), ([(0, 0)], 0), ([(0, 1), (1, 1)], 2 / 3)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labelled, score):
    documents_df = make_documents_df(spark, ["one", "two"])
    constant_model = fit_toxicity(documents_df, make_df(spark, LABELS_SCHEMA, labelled))
    assert (
        rows_of(score_toxicity(documents_df, constant_model), "score") == [(score,)] * 2
    )
