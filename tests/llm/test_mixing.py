"""Tests for raking (iterative proportional fitting) of token weights and weighted sampling."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm.mixing import Marginal, assign_mix, sample_mix, topic
from tests.llm.corpora import (
    assert_no_python_udfs,
    assert_columns_preserved,
    with_conflicting_columns,
)
from tests.support import make_df, rows_of

SCHEMA = "doc_id bigint, text string, source string, lang string"


def corpus(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(6000):
        source = rng.choice("aaaaaabbbc")
        lang = rng.choice(["en", "en", "en", "de"] if source == "a" else ["en", "de"])
        first_word = rng.choice(["Copyright", "Once", "Once"])
        rows.append((doc_id, first_word + " word" * rng.randrange(10), source, lang))
    return make_df(spark, SCHEMA, rows)


def compute_token_shares(rows, axis, weight_col):
    totals = Counter()
    for row in rows:
        totals[row.cell[axis]] += row.n_tokens * row[weight_col]
    return {value: tokens / totals.total() for value, tokens in totals.items()}


def test_weights_satisfy_all_marginals_and_match_reference_raking(spark):
    targets = {
        "source": {"a": 0.4, "b": 0.4, "c": 0.2},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"legal": 0.2, "general": 0.8},
    }
    axis_cols = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic()}
    marginals = {
        axis: Marginal(axis_cols[axis], shares) for axis, shares in targets.items()
    }
    mix_df = assign_mix(corpus(spark), marginals, keep_share=0.3)
    rows = mix_df.collect()
    for axis, shares in targets.items():
        assert compute_token_shares(rows, axis, "probability") == pytest.approx(
            shares, rel=2e-3
        )
        assert compute_token_shares(rows, axis, "sampled") == pytest.approx(
            shares, abs=0.04
        )

    tokens = np.array([row.n_tokens for row in rows])
    weights = np.ones(len(rows))
    for axis, shares in [*targets.items()] * 20:
        for value, share in shares.items():
            mask = np.array([row.cell[axis] == value for row in rows])
            weights[mask] *= share * 0.3 * tokens.sum() / (weights * tokens)[mask].sum()
    assert [row.probability for row in rows] == pytest.approx(
        weights.tolist(), rel=5e-3
    )
    assert_no_python_udfs(mix_df)


def test_rare_source_is_fully_sampled_and_sampling_is_partition_independent(spark):
    marginals = {"source": Marginal(F.col("source"))}
    rows = assign_mix(corpus(spark), marginals, keep_share=0.5).collect()
    assert all(row.sampled for row in rows if row.source == "c")
    shares = compute_token_shares(rows, "source", "probability")
    assert shares["a"] == pytest.approx(shares["b"])
    expected_tokens = sum(row.n_tokens * row.probability for row in rows)
    assert expected_tokens == pytest.approx(sum(row.n_tokens for row in rows) / 2)
    resampled_df = sample_mix(corpus(spark).repartition(7), marginals, keep_share=0.5)
    assert rows_of(resampled_df) == sorted(
        tuple(row)[:4] for row in rows if row.sampled
    )


def test_handles_edge_case_rows(spark):
    duplicate_row = (1, "a b", None, None)
    rows = [
        duplicate_row,
        duplicate_row,
        (None, "w " * 100_000, "big", "en"),
        (2, None, "mute"),
        (3, "x", "bad"),
    ]
    marginals = {
        "source": Marginal(F.col("source"), {"bad": 0}),
        "lang": Marginal(F.col("lang"), exponent=1),
    }
    documents_df = with_conflicting_columns(make_df(spark, SCHEMA, rows))
    mix_rows = assign_mix(documents_df, marginals, keep_share=1).collect()
    outcome_counts = Counter(
        (row.source, round(row.probability, 3), row.sampled) for row in mix_rows
    )
    assert outcome_counts == {
        (None, 1, True): 2,
        ("big", 1, True): 1,
        ("mute", 0, False): 1,
        ("bad", 0, False): 1,
    }
    assert_columns_preserved(mix_rows, replaced=["cell", "probability"])
    assert assign_mix(make_df(spark, SCHEMA, []), marginals).count() == 0


def test_infeasible_marginals_are_logged_or_raise_in_strict_mode(spark, caplog):
    rows = [(doc_id, "word", *("ax", "by")[doc_id % 2]) for doc_id in range(100)]
    marginals = {
        "source": Marginal(F.col("source"), {"a": 3, "b": 1}),
        "lang": Marginal(F.col("lang"), {"x": 1, "y": 3}),
    }
    mix_rows = assign_mix(
        make_df(spark, SCHEMA, rows), marginals, keep_share=0.4
    ).collect()
    assert compute_token_shares(mix_rows, "lang", "probability") == pytest.approx(
        {"x": 0.25, "y": 0.75}
    )
    assert "cannot all be met" in caplog.text
    assert mix_rows[0].target_share.source == pytest.approx(
        1 - mix_rows[0].achieved_share.source
    )
    assert mix_rows[0].target_share.lang == pytest.approx(
        mix_rows[0].achieved_share.lang
    )
    with pytest.raises(ValueError, match="cannot all be met"):
        sample_mix(make_df(spark, SCHEMA, rows), marginals, keep_share=0.4, strict=True)


def test_slowly_converging_marginals_are_satisfied(spark):
    rows = [(0, "word", "a", "x"), (1, "word", "a", "y"), (2, "word", "b", "y")]
    marginals = {
        "source": Marginal(F.col("source"), {"a": 0.52, "b": 0.48}),
        "lang": Marginal(F.col("lang")),
    }
    mix_rows = assign_mix(
        make_df(spark, SCHEMA, rows), marginals, keep_share=0.5, strict=True
    ).collect()
    shares = compute_token_shares(mix_rows, "source", "probability")
    assert shares == pytest.approx({"a": 0.52, "b": 0.48}, rel=1e-3)
