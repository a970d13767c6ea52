"""Value profiling for the results feed: each raw value, its frequency and its cleaned form.

Values are aggregated first, so each distinct value is cleaned only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.cleaning import (
    clean_date,
    clean_integer,
    clean_number,
    clean_text,
)
from pitwall.functions.dates import date_key
from pitwall.sources.results_feed import raw_calendar, raw_results

TEXT_FIELDS = (
    "Driver.driverId",
    "Driver.givenName",
    "Driver.familyName",
    "Constructor.name",
    "status",
)
NUMBER_FIELDS = ("grid", "position", "points")


def texts(responses: DataFrame) -> DataFrame:
    """Profile the distinct raw keys, names and statuses in the results."""
    return _count_raw_values(raw_results(responses), TEXT_FIELDS).select(
        "field",
        "raw_value",
        clean_text("raw_value").alias("clean_value"),
        "value_count",
    )


def profile_numbers(responses: DataFrame) -> DataFrame:
    """Profile the distinct raw grid, position and points values in the results."""
    return _count_raw_values(raw_results(responses), NUMBER_FIELDS).select(
        "field",
        "raw_value",
        clean_number("raw_value").alias("as_double"),
        clean_integer("raw_value").alias("as_integer"),
        "value_count",
    )


def profile_dates(responses: DataFrame) -> DataFrame:
    """Profile the distinct raw race dates in the calendars."""
    return _count_raw_values(raw_calendar(responses), ("date",)).select(
        "raw_value", date_key(clean_date("raw_value")).alias("date_key"), "value_count"
    )


def _count_raw_values(elements: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    return (
        elements.select(*(f"element.{path}" for path in fields))
        .unpivot([], None, "field", "raw_value")
        .filter("raw_value IS NOT NULL")
        .groupBy("field", "raw_value")
        .agg(F.count("*").alias("value_count"))
    )
