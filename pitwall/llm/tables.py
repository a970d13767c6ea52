"""Document keys and helpers for joining narrow result tables with minimal shuffling of text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.relational import split_by_bloom_filter

DOCUMENT_KEY = ("doc_order", "doc_digest")
MAX_DOC_ORDER = 2**63 - 1


def pack_rows(documents: DataFrame) -> DataFrame:
    """Pack each row into a `row` struct to avoid column name collisions, and add `DOCUMENT_KEY`.

    A document is identified by its `doc_id` and `text`, so rows that match on both are the same
    document. Documents are ordered by id, with nulls last, and then by a hash of the text.
    """
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ORDER)).alias(
            "doc_order"
        ),
        F.xxhash64("text").alias("doc_digest"),
        F.struct("*").alias("row"),
    )


def unpack_rows(packed: DataFrame, **columns: Column) -> DataFrame:
    """Reverse `pack_rows`. Each of `columns` replaces the column of that name or is appended."""
    field_names = {name.lower(): name for name in packed.schema["row"].dataType.names}
    fields = {
        lower_name: F.col("row")[name].alias(name)
        for lower_name, name in field_names.items()
    }
    fields |= {name: column.alias(name) for name, column in columns.items()}
    return packed.select(*fields.values())


def matching(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a wide table to a narrow lookup, shuffling only the rows that pass a Bloom filter."""
    return split_by_bloom_filter(df, lookup, on)[0].join(lookup, list(on), how)


def left_join_results(packed: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join staged results, unique on `DOCUMENT_KEY`. Most unmatched rows skip the shuffle."""
    candidates, unmatched = split_by_bloom_filter(packed, results, DOCUMENT_KEY)
    return candidates.join(results, list(DOCUMENT_KEY), "left").unionByName(
        unmatched, allowMissingColumns=True
    )
