"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str = "text") -> Column:
    """Split text on ASCII whitespace. Null text returns an empty array."""
    return F.array_remove(
        F.split(F.regexp_replace(text_or_empty(text), "[\t-\r]", " "), " "), ""
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def held_out(num_buckets: int) -> Column:
    """Flag one of `num_buckets` hash buckets of `doc_id` as the holdout set, excluding null IDs."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_buckets
    ).eqNullSafe(0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `body` and its nested lambdas reference it."""
    return F.transform(F.array(value), body)[0]


def quoted_col(name: str) -> Column:
    """Reference a column whose name may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing existing columns with the same names.

    The struct is evaluated once per row: a later filter on a field is not pushed down into it.
    """
    field_names = {
        name.lower() for name in df.select(struct_col).schema[0].dataType.names
    }
    other_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*other_cols, F.inline(F.array(struct_col)))
