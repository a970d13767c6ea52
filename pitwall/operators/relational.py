"""Relational helpers: top-N per key, skew joins, Bloom filtering and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MAX_PARTITIONS = 10_000_000


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[Column | str],
    order_by: Sequence[Column | str],
    keep: int = 1,
) -> DataFrame:
    """Return the first `keep` rows per key according to `order_by`.

    Spark applies the limit within each input partition before the shuffle, so a hot key is already
    reduced when it reaches its task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(f"_place <= {keep}").drop("_place")
    )


def skew_join(
    df: DataFrame, agg_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `agg_df`, which was just grouped by `on`, to a DataFrame whose join keys may be skewed.

    Adaptive query execution splits a skewed join only if it shuffles both sides for that join, and
    it would reuse the partitioning of `agg_df` instead. A no-op coalesce hides that partitioning,
    and costs nothing when Spark finds `agg_df` small enough to broadcast.
    """
    return df.join(agg_df.coalesce(_MAX_PARTITIONS), list(on), how)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], num_words: int = 1 << 19
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `keys_df` and rows that cannot.

    The Bloom filter is a bitmap of key hashes, so the key types must match on both sides. It holds
    at most `num_words` 64-bit words regardless of the key count, so it is safe to broadcast; more
    keys only raise the false positive rate.
    """
    bit_index = F.pmod(F.xxhash64(*on), F.lit(64 * num_words))
    word_index = F.shiftright(bit_index, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    is_set = (word_index == F.col("sieve_word")) & (
        mask.bitwiseAND(F.col("sieve_bits")) != 0
    )
    bitmap = F.broadcast(bitmap)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
