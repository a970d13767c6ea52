"""Tests for persisting codebooks and using them to encode new vectors."""

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm.vector_codes import Codebooks, compress_vectors, encode_vectors
from tests.llm.corpora import assert_columns_preserved, with_conflicting_columns
from tests.support import rows_of


def make_embeddings_df(spark, vectors):
    embeddings = pa.array(vectors, pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": embeddings})
    )


def test_saved_codebooks_match_brute_force_on_training_and_new_vectors(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(120, 8))
    train_df = make_embeddings_df(spark, vectors[:60].tolist())
    encoded_df, codebooks = compress_vectors(train_df, n_parts=4, n_entries=9, scale=2)
    codebooks.save(spark, str(tmp_path / "books"))
    loaded_codebooks = Codebooks.load(spark, str(tmp_path / "books"))

    subvectors = np.floor(2 * vectors).astype(int).reshape(-1, 4, 1, 2)
    distances = ((subvectors - codebooks.entries) ** 2).sum(axis=3)
    expected = [
        (
            vec_id,
            bytes(vec_distances.argmin(axis=1).tolist()),
            vec_distances.min(axis=1).sum(),
        )
        for vec_id, vec_distances in enumerate(distances)
    ]
    assert (
        rows_of(
            encode_vectors(
                make_embeddings_df(spark, vectors.tolist()), loaded_codebooks
            )
        )
        == expected
    )
    assert rows_of(encoded_df) == expected[:60]


def test_encode_handles_invalid_vectors_empty_input_and_empty_codebooks(spark):
    codebooks = Codebooks(np.array([[[0], [2]], [[0], [5]]]), scale=1)
    invalid_vectors = [None, [], [1, None], [1, float("nan")], [1, 2, 3, 4]]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, [[1, 4], [1, 4], *invalid_vectors])
    )
    encoded_rows = encode_vectors(embeddings_df, codebooks).collect()
    assert sorted((row.vec_id, list(row.code), row.error) for row in encoded_rows) == [
        (0, [0, 1], 2),
        (1, [0, 1], 2),
    ]
    assert_columns_preserved(encoded_rows)
    assert encode_vectors(embeddings_df.limit(0), codebooks).collect() == []
    with pytest.raises(ValueError):
        encode_vectors(embeddings_df, Codebooks(np.zeros((2, 0, 0), np.int64), scale=1))
