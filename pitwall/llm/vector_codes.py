"""Product quantization of vectors to one byte per subvector, using exact integer arithmetic.

Vectors are scaled to integers and split into equal-length subvectors, and one codebook per subspace
is trained with k-means over all vectors. Distances from each subvector to a few fixed pivots are
precomputed and staged; later passes use them to prune most centroids (see `pivots`). Tasks compute
partial sums per centroid, so the driver collects one row per centroid and no vector is shuffled.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.batches import (
    to_binary_array,
    to_list_array,
    slice_by_size,
    make_text_udf,
)
from pitwall.llm.columns import quoted_col
from pitwall.llm.pivots import (
    NearestResult,
    choose_pivots,
    find_nearest_entries,
    compute_pivot_distances,
    upcast_to_avoid_overflow,
)
from pitwall.llm.tables import unpack_rows
from pitwall.runtime.scratch import stage

_COMPONENTS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (`entries`) shaped (subspace, entry, component), in units of 1 / `scale`."""

    entries: np.ndarray
    scale: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new directory as a single Parquet row."""
        shape = list(self.entries.shape)
        components = self.entries.ravel()
        table = pa.table(
            {"shape": [shape], "components": [components], "scale": [self.scale]}
        )
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load codebooks written by `save`."""
        row = spark.read.parquet(path).first()
        return cls(np.array(row.components, np.int64).reshape(row.shape), row.scale)

    def decode(self, code: Column | str) -> Column:
        """Reconstruct the approximate vector from its code."""
        lookup = F.from_json(
            F.lit(json.dumps(self.entries.tolist())), "array<array<array<long>>>"
        )
        centroids = F.transform(
            F.regexp_extract_all(F.hex(code), F.lit("(..)")),
            lambda hex_byte, subspace: lookup[subspace][
                F.conv(hex_byte, 16, 10).cast("int")
            ],
        )
        return F.transform(
            F.flatten(centroids), lambda component: component / self.scale
        )


def compress_vectors(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    n_parts: int = 16,
    n_entries: int = 64,
    n_iterations: int = 2,
    scale: int = 256,
    n_pivots: int = 5,
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks and replace each vector with its binary `code` and squared `error`.

    Returns the encoded DataFrame and the codebooks. Each component x is quantized to
    floor(`scale` * x). Centroids are initialized from the `n_entries` rows with the lowest ids.
    Each iteration sets every centroid to the floored mean of its assigned subvectors; ties go to
    the first centroid, and empty clusters keep theirs. `n_pivots` does not affect the result.

    Rows are dropped if the vector is null, empty or not divisible into `n_parts`, contains a null
    or non-finite component, or differs in length from the first row's. Null ids sort last, and rows
    with the same id are ordered by vector. Duplicate rows are all trained on and all retained.
    Fewer than `n_entries` rows produce smaller codebooks, and empty input produces empty ones.
    Components are clamped to the int64 range, and an error that overflows it is null. Existing
    `code` and `error` columns are overwritten.
    """
    if not 1 <= n_entries <= 256:
        raise ValueError(f"A byte tells 1 to 256 entries apart, not {n_entries}.")
    vectors = _quantize_vectors(df, id_column, vector_column, n_parts, scale)
    vectors, seeds = _filter_and_select_seeds(vectors, n_entries)
    if not seeds:
        null_cols = {
            "code": F.lit(None).cast("binary"),
            "error": F.lit(None).cast("long"),
        }
        return unpack_rows(vectors, **null_cols), Codebooks(
            np.zeros((n_parts, 0, 0), np.int64), scale
        )

    centroids = np.array(seeds, np.int64).reshape(len(seeds), n_parts, -1)
    pivots = choose_pivots(centroids, n_pivots)
    staged = stage(
        vectors.select("row", "components", _pivot_distances(pivots).alias("to_pivots"))
    )
    for _ in range(n_iterations):
        centroids = _update_centroids(staged, _Search.among(centroids, pivots))
    encoded = staged.select(
        "row", _encode_components(_Search.among(centroids, pivots)).alias("coded")
    )
    return (
        unpack_rows(encoded, code=F.col("coded.code"), error=F.col("coded.error")),
        Codebooks(centroids.transpose(1, 0, 2), scale),
    )


def encode_vectors(
    df: DataFrame,
    codebooks: Codebooks,
    vector_column: str = "embedding",
    n_pivots: int = 5,
) -> DataFrame:
    """Compute `code` and `error` for new rows from trained codebooks, in one pass with no shuffle.

    Invalid rows, ties and duplicates are handled as in `compress_vectors`, but the codebooks set
    the expected vector length. Empty input yields empty output; empty codebooks raise ValueError.
    """
    if not codebooks.entries.size:
        raise ValueError("These codebooks were learned from no vectors.")
    n_parts, _, sub_dim = codebooks.entries.shape
    centroids = codebooks.entries.transpose(1, 0, 2)
    pivots = choose_pivots(centroids, n_pivots)
    encoded = (
        _quantize_vectors(df, vector_column, vector_column, n_parts, codebooks.scale)
        .filter(F.size("components") == n_parts * sub_dim)
        .withColumn("to_pivots", _pivot_distances(pivots))
        .select(
            "row", _encode_components(_Search.among(centroids, pivots)).alias("coded")
        )
    )
    return unpack_rows(encoded, code=F.col("coded.code"), error=F.col("coded.error"))


@dataclass(frozen=True)
class _Search:
    """Centroids for one pass, shaped (entry, subspace, component), and their pivot distances."""

    entries: np.ndarray
    to_pivots: np.ndarray

    @classmethod
    def among(cls, centroids: np.ndarray, pivots: np.ndarray) -> "_Search":
        return cls(centroids, compute_pivot_distances(centroids, pivots))

    def __call__(
        self, components: pa.Array, pivot_distances: pa.Array
    ) -> NearestResult:
        subvectors = _reshape_like(components, self.entries)
        distances = _reshape_like(pivot_distances, self.to_pivots)
        return find_nearest_entries(subvectors, distances, self.entries, self.to_pivots)


def _quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, n_parts: int, scale: int
) -> DataFrame:
    vector = quoted_col(vector_column).cast("array<double>")
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    other_cols = [quoted_col(name) for name in df.columns if name != vector_column]
    return df.filter(
        is_finite & (F.size(vector) > 0) & (F.size(vector) % n_parts == 0)
    ).select(
        quoted_col(id_column).alias("id"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("components"),
        F.struct(*other_cols).alias("row"),
    )


def _filter_and_select_seeds(
    vectors: DataFrame, n_seeds: int
) -> tuple[DataFrame, list[list[int]]]:
    """Return the vectors with the same length as the first, and the first `n_seeds` of them."""
    ordered = vectors.orderBy(F.asc_nulls_last("id"), "components").select("components")
    seeds = [row.components for row in ordered.take(n_seeds)]
    if not seeds:
        return vectors, seeds
    filtered = vectors.filter(F.size("components") == len(seeds[0]))
    return (
        (filtered, seeds)
        if len(set(map(len, seeds))) == 1
        else _filter_and_select_seeds(filtered, n_seeds)
    )


def _reshape_like(list_array: pa.Array, reference: np.ndarray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, *reference.shape[1:])


def _pivot_distances(pivots: np.ndarray) -> Column:
    def compute_distances(components: pa.Array) -> pa.Array:
        distances = compute_pivot_distances(_reshape_like(components, pivots), pivots)
        distances_per_row = pivots.shape[0] * pivots.shape[1]
        return to_list_array(
            np.arange(len(components) + 1) * distances_per_row, distances.ravel()
        )

    return make_text_udf(compute_distances, "array<float>", _COMPONENTS_PER_BATCH)(
        "components"
    )


def _update_centroids(vectors: DataFrame, search: _Search) -> np.ndarray:
    """Recompute each centroid as the floored mean of its assigned subvectors."""
    n_entries, n_parts, sub_dim = search.entries.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_entries * n_parts, sub_dim), object)
        counts = np.zeros(n_entries * n_parts, np.int64)
        for batch in batches:
            for row_slice in slice_by_size(batch["components"], _COMPONENTS_PER_BATCH):
                nearest = search(*batch[row_slice].columns).entries
                cluster_ids = (nearest * n_parts + np.arange(n_parts)).ravel()
                (subvectors,) = upcast_to_avoid_overflow(
                    _reshape_like(batch["components"][row_slice], search.entries)
                )
                slice_sums = np.zeros(sums.shape, subvectors.dtype)
                np.add.at(slice_sums, cluster_ids, subvectors.reshape(-1, sub_dim))
                sums += slice_sums.astype(object)
                counts += np.bincount(cluster_ids, minlength=len(counts))
        nonempty_ids = np.flatnonzero(counts)
        decimal_sums = pa.array(
            map(Decimal, sums[nonempty_ids].ravel()), pa.decimal128(38)
        )
        partial_sums = to_list_array(
            np.arange(len(nonempty_ids) + 1) * sub_dim, decimal_sums
        )
        yield pa.record_batch(
            {"cell": nonempty_ids, "parts": counts[nonempty_ids], "sums": partial_sums}
        )

    sums_expr = f"array({', '.join(f'sum(sums[{i}])' for i in range(sub_dim))})"
    totals = (
        vectors.select("components", "to_pivots")
        .mapInArrow(
            aggregate_partition, "cell bigint, parts bigint, sums array<decimal(38)>"
        )
        .groupBy("cell")
        .agg(F.sum("parts"), F.expr(sums_expr))
    )
    centroids = search.entries.reshape(-1, sub_dim).copy()
    for cluster_id, count, component_sums in totals.collect():
        centroids[cluster_id] = [int(total) // count for total in component_sums]
    return centroids.reshape(search.entries.shape)


def _encode_components(search: _Search) -> Column:
    def encode(components: pa.Array, pivot_distances: pa.Array) -> pa.Array:
        nearest = search(components, pivot_distances)
        offsets = np.arange(len(components) + 1) * nearest.entries.shape[1]
        errors = nearest.distances.sum(axis=1)
        overflows = errors > np.iinfo(np.int64).max
        return pa.StructArray.from_arrays(
            [
                to_binary_array(offsets, nearest.entries.astype(np.uint8).ravel()),
                pa.array(
                    np.where(overflows, 0, errors).astype(np.int64), mask=overflows
                ),
            ],
            ["code", "error"],
        )

    return make_text_udf(encode, "code binary, error long", _COMPONENTS_PER_BATCH)(
        "components", "to_pivots"
    )
