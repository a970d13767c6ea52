"""Parsers for the results feed: nested JSON documents of calendars, single races and results.

Each parser takes the current responses of the racing feeds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.cleaning import (
    clean_date,
    clean_integer,
    clean_number,
    clean_text,
)
from pitwall.functions.dates import date_key
from pitwall.functions.json_text import parse_json_records
from pitwall.sources.responses import explode_elements
from pitwall.warehouse.tables import ROUND_KEY

# JSON paths of the feed's arrays, and the schemas used to parse their elements.
RACES_PATH = "$.MRData.RaceTable.Races"
RESULTS_PATH = "$.MRData.RaceTable.Races[0].Results"
RACE_SCHEMA = """struct<
    season: string, round: string, raceName: string, date: string,
    Circuit: struct<circuitName: string, Location: struct<lat: string, long: string>>
>"""
RESULT_SCHEMA = """struct<
    grid: string, position: string, points: string, status: string,
    Driver: struct<
        driverId: string, code: string, givenName: string, familyName: string, nationality: string
    >,
    Constructor: struct<constructorId: string, name: string, nationality: string>
>"""


def raw_calendar(current: DataFrame) -> DataFrame:
    """Return one row per calendar race, as a raw `element` struct."""
    return explode_elements(
        current, "calendar", _parse_records(RACES_PATH, RACE_SCHEMA)
    )


def raw_results(current: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per result of each response's first race, as a raw `element` struct."""
    return explode_elements(
        current, "results", _parse_records(RESULTS_PATH, RESULT_SCHEMA), keep_empty
    )


def calendar(current: DataFrame) -> DataFrame:
    """Return one cleaned row per calendar race, with season and round taken from the payload."""
    return raw_calendar(current).select(
        "response_id",
        "pos",
        "series_id",
        clean_integer("element.season").alias("season"),
        clean_integer("element.round").alias("round"),
        clean_text("element.raceName").alias("race_name"),
        date_key(clean_date("element.date")).alias("race_date"),
        clean_text("element.Circuit.circuitName").alias("circuit_name"),
        *_coordinates(),
    )


def results(current: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one cleaned result per car, with season and round taken from the request."""
    return raw_results(current, keep_empty).select(
        "response_id",
        "pos",
        *ROUND_KEY,
        clean_text("element.Driver.driverId").alias("api_driver_id"),
        clean_text("element.Driver.code").alias("driver_code"),
        clean_text("element.Driver.givenName").alias("forename"),
        clean_text("element.Driver.familyName").alias("surname"),
        clean_text("element.Driver.nationality").alias("driver_nationality"),
        clean_text("element.Constructor.constructorId").alias("api_constructor_id"),
        clean_text("element.Constructor.name").alias("constructor_name"),
        clean_text("element.Constructor.nationality").alias("constructor_nationality"),
        clean_integer("element.grid").alias("grid"),
        clean_integer("element.position").alias("position"),
        clean_number("element.points").alias("points"),
        clean_text("element.status").alias("status"),
    )


def filter_complete_keys(results_df: DataFrame) -> DataFrame:
    """Drop results with a null season, round, driver ID or constructor ID."""
    return results_df.dropna(
        subset=["season", "round", "api_driver_id", "api_constructor_id"]
    )


def circuit_coordinates(current: DataFrame) -> DataFrame:
    """Return the coordinates of the first race in each single-race response, if both are valid."""
    return (
        explode_elements(current, "race", _parse_records(RACES_PATH, RACE_SCHEMA))
        .filter("pos = 0")
        .select("response_id", *ROUND_KEY, *_coordinates())
        .dropna(subset=["latitude", "longitude"])
    )


def _parse_records(path: str, schema: str) -> Column:
    return parse_json_records(F.get_json_object("body", path), schema)


def _coordinates() -> list[Column]:
    return [
        clean_number("element.Circuit.Location.lat").alias("latitude"),
        clean_number("element.Circuit.Location.long").alias("longitude"),
    ]
