"""Tests for document fingerprints, computed as sums of paragraph hash vectors."""

import hashlib

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitwall.llm import fingerprints
from pitwall.llm.fingerprints import fingerprint
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    assert_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\n\na\n",
        "a\nb\na",
        "a\na\nb",
        "ab",
        "a\n" * 65_536,
        "one",
    ]
    result_df = fingerprints.with_fingerprints(
        with_conflicting_columns(make_documents_df(spark, texts))
    )
    rows = result_df.collect()
    multisets = [
        tuple(sorted(filter(None, (row.text or "").split("\n")))) for row in rows
    ]
    digests = [row.fingerprint for row in rows]
    assert len(set(multisets)) == len(set(digests)) == len(set(zip(multisets, digests)))
    assert dict(zip(multisets, digests))[()] == "0" * 512
    assert_columns_preserved(rows)
    assert_no_python_udfs(result_df)


def test_fingerprint_equals_sum_of_paragraph_hash_vectors(spark):
    def hash_component(paragraph, lane):
        seed = xxh64_intdigest(lane.to_bytes(4, "little"), 42)
        bits = xxh64_intdigest(hashlib.sha256(paragraph.encode()).digest(), seed) >> 48
        return bits - 2**16 * (bits >= 2**15)

    documents_df = make_documents_df(spark, [*EDGE_CASE_TEXTS, "a\nb\n\na\né"])
    for row in fingerprints.with_fingerprints(documents_df).collect():
        paragraphs = [line for line in (row.text or "").split("\n") if line]
        sums = (
            sum(hash_component(p, lane) for p in paragraphs) % 2**32
            for lane in range(64)
        )
        assert row.fingerprint == "".join(f"{total:08x}" for total in sums)


def test_incremental_insert_and_delete_match_full_recompute(spark):
    cases = [
        ("a\nb", "c", "a\nc\nb"),
        (None, "x\ny", "y\nx"),
        ("a", "a", "a\na"),
        ("a", None, "a"),
    ]
    edits_df = make_df(spark, "before string, part string, after string", cases)
    before = fingerprint("before")
    after = fingerprint("after")
    matches_df = edits_df.select(
        fingerprints.insert_paragraphs(before, "part") == after,
        fingerprints.delete_paragraphs(after, "part") == before,
    )
    assert matches_df.collect() == [(True, True)] * len(cases)


@pytest.mark.parametrize("common", [0, 10, 30, 40])
def test_similarity_approximates_paragraph_jaccard_index(spark, common):
    def make_text(trial, start):
        return "\n".join(f"paragraph {trial} {i}" for i in range(start, start + 40))

    rows = [(make_text(trial, 0), make_text(trial, 40 - common)) for trial in range(50)]
    pairs_df = make_df(spark, "a string, b string", rows)
    similarity = fingerprints.estimate_similarity(fingerprint("a"), fingerprint("b"))
    low, mean, high = pairs_df.agg(
        F.min(similarity), F.avg(similarity), F.max(similarity)
    ).first()
    assert mean == pytest.approx(common / (80 - common), abs=0.05)
    assert 0 <= low <= high <= 1


def test_handles_empty_text_and_empty_input(spark):
    pairs_df = make_df(spark, "a string, b string", [(None, ""), ("", "word")])
    assert pairs_df.select(
        fingerprints.estimate_similarity(fingerprint("a"), fingerprint("b"))
    ).collect() == [
        (1.0,),
        (0.0,),
    ]
    assert fingerprints.with_fingerprints(make_documents_df(spark, [])).count() == 0
