"""Parse raw feed strings into typed values. Invalid input becomes null and never fails a job.

Each function takes a column name or a SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode whitespace character, plus the separators U+001C to U+001F.
_WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"

_TRIMMED_TEXT_PATTERN = rf"(?s)[^{_WHITESPACE_CHARS}](?:.*[^{_WHITESPACE_CHARS}])?"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PADDED_DECIMAL_PATTERN = (
    rf"\A[{_WHITESPACE_CHARS}]*+({_DECIMAL_PATTERN})[{_WHITESPACE_CHARS}]*+\z"
)
_YEAR_FIRST_PATTERN = r"\A((?!0000)[0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})\z"
_DAY_FIRST_PATTERN = r"\A([0-9]{1,2})([-/])([0-9]{1,2})\2((?!0000)[0-9]{4})\z"


def clean_text(expr: str) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return F.expr(f"nullif(regexp_extract({expr}, r'{_TRIMMED_TEXT_PATTERN}', 0), '')")


def clean_number(expr: str) -> Column:
    """Parse a finite number in ASCII decimal or scientific notation."""
    return finite_or_null(_to_double_sql(expr))


def clean_number_list(array_expr: str) -> Column:
    """Apply `clean_number` to every element of an array."""
    return F.expr(
        f"transform({array_expr}, text -> {_finite_or_null_sql(_to_double_sql('text'))})"
    )


def finite_or_null(expr: str) -> Column:
    """Replace infinite and NaN doubles with null."""
    return F.expr(_finite_or_null_sql(expr))


def clean_integer(expr: str) -> Column:
    """Parse a number and truncate toward zero ('-2.9' becomes -2). Null on 64-bit overflow."""
    return _truncate(_to_double_sql(expr))


def clean_date(expr: str) -> Column:
    """Parse a valid year-month-day or day-month-year date separated by '-' or '/'."""
    trimmed = clean_text(expr)
    return (
        F.when(
            trimmed.rlike(_YEAR_FIRST_PATTERN),
            F.regexp_replace(trimmed, _YEAR_FIRST_PATTERN, "$1-$3-$4"),
        )
        .when(
            trimmed.rlike(_DAY_FIRST_PATTERN),
            F.regexp_replace(trimmed, _DAY_FIRST_PATTERN, "$4-$3-$1"),
        )
        .try_cast("date")
    )


def seconds_to_milliseconds(seconds: str) -> Column:
    """Convert seconds to milliseconds, truncating the floating-point product: 64.002 -> 64001."""
    return _truncate(f"({seconds}) * 1000")


def _to_double_sql(expr: str) -> str:
    """Build a validated cast to double, since a plain cast also accepts '1d' and '0x1p3'."""
    validated = f"regexp_extract({expr}, r'{_PADDED_DECIMAL_PATTERN}', 1)"
    # Fast path: most values contain only digits and a decimal point, so they skip the full regex.
    return (
        f"try_cast(if(regexp_like({expr}, '[^0-9.]'), {validated}, {expr}) AS double)"
    )


def _finite_or_null_sql(expr: str) -> str:
    return f"if(abs({expr}) < double('inf'), {expr}, NULL)"


def _truncate(expr: str) -> Column:
    # The cast saturates 2**63 to the maximum bigint. No other double truncates to that value.
    return F.expr(f"nullif(try_cast({expr} AS bigint), {2**63 - 1})")
