"""Homomorphic document fingerprints, computed as the sum of paragraph hash vectors.

Each paragraph's SHA-256 seeds a vector of 64 signed 16-bit integers, and a fingerprint is the sum
of those vectors modulo 2^32, following Bellare and Micciancio, "A New Paradigm for Collision-free
Hashing" (1997). The result depends on paragraph multiplicity but not order, and can be updated
incrementally when a paragraph is inserted or deleted. Because the sums rarely overflow, they are
also a random projection of the paragraph counts, which allows similarity estimation. The hash
resists accidental collisions but not adversarial ones.

All functions use built-in column expressions. A fingerprint is a string of 512 hexadecimal digits.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.columns import let, text_or_empty

LANES = 64

_LANE_DIGITS = 8
_MODULUS = 16**_LANE_DIGITS


def fingerprint(text: Column | str) -> Column:
    """Fingerprint the non-empty lines of a text. Null or empty text yields all zeros."""
    paragraphs = F.array_remove(F.split(text_or_empty(text), "\n"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def sum_lane(seeds: Column, lane: Column) -> Column:
        return F.aggregate(
            seeds,
            F.lit(0).cast("long"),
            lambda acc, seed: acc + F.shiftright(F.xxhash64(lane, seed), 48),
        )

    lanes = F.sequence(F.lit(0), F.lit(LANES - 1))
    return _lanes_to_hex(
        let(
            digests,
            lambda seeds: F.transform(lanes, lambda lane: sum_lane(seeds, lane)),
        )
    )


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """Add or replace the `fingerprint` column, computed independently from each row's full `text`.

    Null or empty text yields all zeros. Duplicate rows are kept; empty input yields empty output.
    """
    return documents.withColumn("fingerprint", fingerprint("text"))


def insert_paragraphs(base_fingerprint: Column, paragraphs: Column | str) -> Column:
    """Return a document's fingerprint after inserting `paragraphs` at any position."""
    return _combine_fingerprints(
        base_fingerprint, fingerprint(paragraphs), lambda base, added: base + added
    )


def delete_paragraphs(base_fingerprint: Column, paragraphs: Column | str) -> Column:
    """Return a document's fingerprint after deleting `paragraphs`."""
    return _combine_fingerprints(
        base_fingerprint, fingerprint(paragraphs), lambda base, removed: base - removed
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs shared by two texts from their fingerprints.

    Returns the Tanimoto coefficient of the two vectors, from 0 to 1, with 1 for equal fingerprints.
    The standard error is about 0.07. The result is null if either fingerprint is null.
    """

    def compute_tanimoto(pairs: Column) -> Column:
        def sum_terms(term: Callable[[Column, Column], Column]) -> Column:
            return F.aggregate(
                pairs, F.lit(0.0), lambda acc, x: acc + term(x["a"], x["b"])
            )

        dot_product = F.greatest(sum_terms(lambda a, b: a * b), F.lit(0.0))
        return dot_product / sum_terms(lambda a, b: a * a + b * b - a * b)

    lane_pairs = F.zip_with(
        _hex_to_lanes(left),
        _hex_to_lanes(right),
        lambda a, b: F.struct(a.cast("double").alias("a"), b.cast("double").alias("b")),
    )
    return F.when(left == right, 1.0).otherwise(let(lane_pairs, compute_tanimoto))


def _combine_fingerprints(
    left: Column, right: Column, operation: Callable[[Column, Column], Column]
) -> Column:
    return _lanes_to_hex(
        F.zip_with(_hex_to_lanes(left), _hex_to_lanes(right), operation)
    )


def _lanes_to_hex(lanes: Column) -> Column:
    hex_lanes = F.transform(
        lanes, lambda x: F.lpad(F.hex(F.pmod(x, _MODULUS)), _LANE_DIGITS, "0")
    )
    return F.lower(F.array_join(hex_lanes, ""))


def _hex_to_lanes(hex_string: Column) -> Column:
    """Decode a hexadecimal fingerprint into signed 32-bit lanes."""
    return F.transform(
        F.regexp_extract_all(hex_string, F.lit(f".{{{_LANE_DIGITS}}}"), 0),
        lambda lane: F.shiftright(
            F.shiftleft(F.conv(lane, 16, 10).cast("long"), 32), 32
        ),
    )
