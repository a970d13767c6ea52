"""Tests comparing product quantization and its pivot search with brute-force search."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm import queries
from pitwall.llm.pivots import (
    choose_pivots,
    find_nearest_entries,
    compute_pivot_distances,
)
from pitwall.llm.vector_codes import compress_vectors
from tests.llm.corpora import assert_columns_preserved, with_conflicting_columns
from tests.support import to_sorted_tuples, rows_of

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def embeddings(rows):
    return pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows], EMBEDDINGS_SCHEMA
    )


def find_nearest_codeword(subvector, codebook):
    """Return the squared distance to the nearest codeword and its index."""
    return min(
        (sum((x - y) ** 2 for x, y in zip(subvector, codeword)), i)
        for i, codeword in enumerate(codebook)
    )


def reference_codes(table):
    valid_rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]], row["label"])
        for row in table.to_pylist()
        if row["embedding"]
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    subvector_dim = len(valid_rows[0][1]) // 16
    flat_codebooks = []
    nearest = []
    for start in range(0, 16 * subvector_dim, subvector_dim):
        subvectors = [
            vector[start : start + subvector_dim] for _, vector, _ in valid_rows
        ]
        codebook = subvectors[:64]
        for _ in range(2):
            assignments = [
                find_nearest_codeword(subvector, codebook)[1]
                for subvector in subvectors
            ]
            for index in set(assignments):
                members = [
                    subvector
                    for subvector, cluster in zip(subvectors, assignments)
                    if cluster == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        flat_codebooks += [component for codeword in codebook for component in codeword]
        nearest.append(
            [find_nearest_codeword(subvector, codebook) for subvector in subvectors]
        )
    digest = hashlib.sha256(",".join(map(str, flat_codebooks)).encode()).hexdigest()
    encoded_rows, error_by_label = [], Counter()
    for (vec_id, _, label), matches in zip(valid_rows, zip(*nearest)):
        errors, indexes = zip(*matches)
        encoded_rows.append((vec_id, bytes(indexes).hex(), sum(errors), label))
        error_by_label[label] += sum(errors)
    return to_sorted_tuples(
        (*row, error_by_label[label], digest) for *row, label in encoded_rows
    )


def search(subvectors, codewords, n_pivots):
    pivots = choose_pivots(codewords, n_pivots)
    pivot_distances = compute_pivot_distances(
        subvectors, pivots
    ), compute_pivot_distances(codewords, pivots)
    return find_nearest_entries(
        subvectors, pivot_distances[0], codewords, pivot_distances[1]
    )


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 999), st.sampled_from([2, 100, 2**29, 2**62]), st.integers(1, 6))
def test_search_finds_first_nearest_codeword_at_any_magnitude(
    seed, magnitude, n_pivots
):
    rng = np.random.default_rng(seed)
    points = rng.integers(-magnitude, magnitude, (4, 2, 3))[rng.integers(0, 4, 50)]
    subvectors, codewords = np.split(points + rng.integers(-2, 3, points.shape), [30])
    nearest = search(subvectors, codewords, n_pivots)
    for row, subspace in np.ndindex(30, 2):
        expected = find_nearest_codeword(
            subvectors[row, subspace].tolist(), codewords[:, subspace].tolist()
        )
        assert (
            nearest.distances[row, subspace],
            nearest.entries[row, subspace],
        ) == expected


def test_pivots_prune_over_90_percent_of_distance_evaluations():
    points = np.random.default_rng(0).normal(0, 32, (564, 16, 4)).astype(np.int64)
    assert search(points[64:], points[:64], 5).evaluations < 0.1 * 500 * 16 * 64


def test_embedding_codes_match_reference_k_means(spark, sample_dir):
    expected = reference_codes(pq.read_table(f"{sample_dir}/embeddings.parquet"))
    assert rows_of(queries.embedding_codes(spark, sample_dir)) == expected


def test_edge_cases_ties_and_duplicates_match_reference_k_means(spark, tmp_path):
    vectors = (np.random.default_rng(1).integers(-3, 3, (150, 32)) / 300).tolist()
    rows = [(149 - n, vector, [None, 1, 2][n % 3]) for n, vector in enumerate(vectors)]
    rows += [
        rows[-1],
        (None, vectors[5], None),
        (500, [3e5] * 32, 7),
        (-1, None, 1),
        (-2, [], 1),
    ]
    rows += [
        (-3, [invalid, *vectors[0][1:]], 1)
        for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    (tmp_path / "embeddings.parquet").mkdir()
    for shard in range(3):
        pq.write_table(
            embeddings(rows[shard::3]), tmp_path / f"embeddings.parquet/{shard}.parquet"
        )
    assert rows_of(queries.embedding_codes(spark, str(tmp_path))) == reference_codes(
        embeddings(rows)
    )


def test_small_input_round_trips_and_mismatched_dimensions_are_dropped(spark):
    rows = [(1, [0.5, -0.25, 1.0, 0.0]), (2, [1.0] * 6), (3, [0.0, 2.0, -1.0, 0.75])]
    rows += [(0, [1.0] * 3)]
    embeddings_df = with_conflicting_columns(spark.createDataFrame(embeddings(rows)))
    encoded_df, codebooks = compress_vectors(
        embeddings_df.selectExpr("*", "'old' AS code"), n_parts=2
    )
    assert rows_of(encoded_df, "vec_id", codebooks.decode("code"), "error") == [
        (1, (0.5, -0.25, 1.0, 0.0), 0),
        (3, (0.0, 2.0, -1.0, 0.75), 0),
    ]
    assert_columns_preserved(encoded_df.collect())


def test_quantization_error_is_null_on_int64_overflow(spark):
    embeddings_df = spark.createDataFrame(
        embeddings([(1, [3e38]), (2, [-3e38]), (3, [-1 / 256])])
    )
    encoded_df, codebooks = compress_vectors(embeddings_df, n_parts=1, n_entries=1)
    assert rows_of(encoded_df, "vec_id", "error") == [(1, None), (2, None), (3, 0)]
    assert codebooks.entries.tolist() == [[[-1]]]


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_input_without_valid_vectors_returns_no_codes(spark, tmp_path, rows):
    pq.write_table(embeddings(rows), tmp_path / "embeddings.parquet")
    assert queries.embedding_codes(spark, str(tmp_path)).collect() == []
