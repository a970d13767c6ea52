"""Validate and parse JSON in string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reader options that turn off Spark's extensions to JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(json_col: str) -> Column:
    """Check whether a column contains exactly one well-formed JSON value. Never returns null.

    Spark's parsers ignore trailing content after the first value, so the text is wrapped before
    validation. Only a single value is valid both as an object member and as the contents of a
    one-element array. Both checks scan the tokens without materializing the value.
    """
    as_object = F.concat(F.lit('{"value":'), json_col, F.lit(',"closed":true}'))
    as_array = F.concat(F.lit("["), json_col, F.lit("]"))
    is_valid_object = F.from_json(as_object, "closed boolean", STRICT_JSON_OPTIONS)[
        "closed"
    ]
    return F.coalesce(
        is_valid_object & (F.json_array_length(as_array) == 1), F.lit(False)
    )


def first_non_whitespace_char(json_col: str) -> Column:
    """Return the first character after JSON whitespace, to distinguish objects from arrays."""
    return F.regexp_extract(json_col, r"\A[ \t\r\n]*+(.)", 1)


def parse_json_records(json_col: Column | str, record_schema: str) -> Column:
    """Parse a JSON array into an array of `record_schema` structs.

    Spark returns null for the whole array if any element is not an object. In that case, fall back
    to per-element parsing, so invalid elements become null and the rest keep their positions.
    """
    parsed = F.from_json(json_col, f"array<{record_schema}>")
    fallback = F.transform(
        F.from_json(json_col, "array<string>"),
        lambda element: F.from_json(element, record_schema),
    )
    return F.coalesce(parsed, fallback)
