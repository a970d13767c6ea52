"""Queries over the landed responses in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.runtime.scratch import new_scratch_folder
from pitwall.sources import landing, results_feed, timing_feed, weather_feed
from pitwall.sources.inventory import summarize_responses
from pitwall.sources.responses import Feeds, Responses
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import FEED_RESPONSES


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the responses as JSON Lines, then read them back and summarize them."""
    folder = new_scratch_folder(spark, "landing")
    landing.write_landing(Warehouse.open(spark, data_dir).read(FEED_RESPONSES), folder)
    return summarize_responses(Responses.of_racing(landing.read_landing(spark, folder)))


def scan_race_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, date and circuit of each race in the calendars."""
    return results_feed.calendar(_current(spark, data_dir))


def scan_race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's race result: driver, constructor, positions and points."""
    return results_feed.results(_current(spark, data_dir))


def scan_circuit_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the circuit coordinates from each single-race response."""
    return results_feed.circuit_coordinates(_current(spark, data_dir))


def scan_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reported race weekends ranked by date, including those with no round number."""
    return timing_feed.listed_meetings(_current(spark, data_dir))


def meeting_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each race weekend in the timing feed to its round number within the season."""
    return timing_feed.meetings(_current(spark, data_dir))


def scan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meeting's sessions, flagging only races and qualifying as `wanted`."""
    return timing_feed.sessions(_current(spark, data_dir))


def scan_session_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver of each car in each session."""
    return timing_feed.rosters(_current(spark, data_dir))


def scan_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reported laps, including invalid ones."""
    return timing_feed.laps(_current(spark, data_dir))


def valid_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid laps, with times in milliseconds."""
    return timing_feed.parse_valid_laps(_current(spark, data_dir))


def scan_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reported stints (runs on one set of tyres)."""
    return timing_feed.stints(_current(spark, data_dir))


def scan_track_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trackside weather samples."""
    return timing_feed.track_samples(_current(spark, data_dir))


def session_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's mean track temperature, humidity and wind speed."""
    return timing_feed.track_weather(_current(spark, data_dir))


def nest_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per car and session, with its laps and stints as nested arrays."""
    return timing_feed.car_records(_current(spark, data_dir))


def scan_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hour for each requested location and date range."""
    return weather_feed.hours(Feeds.open(spark, data_dir).weather.current())


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feeds.open(spark, data_dir).racing.current()
