"""Column expressions for the warehouse's YYYYMMDD date keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date range around a race for which weather is requested.
DAYS_BEFORE_RACE = 3
DAYS_AFTER_RACE = 1


def date_key(date_col: Column) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return F.replace(date_col.cast("string"), F.lit("-")).cast("bigint")


def format_date_key(key_col: str) -> Column:
    """Format an eight-character date key as YYYY-MM-DD without validating the date."""
    digits = F.col(key_col).cast("string")
    return F.when(
        F.length(digits) == 8, F.regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3")
    )


def weekend_window(key_col: str) -> dict[str, Column]:
    """Return a race weekend's `start_date` and `end_date` as strings, null for an invalid date."""
    race_date = format_date_key(key_col).try_cast("date")
    return {
        "start_date": F.date_sub(race_date, DAYS_BEFORE_RACE).cast("string"),
        "end_date": F.date_add(race_date, DAYS_AFTER_RACE).cast("string"),
    }
