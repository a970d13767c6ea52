"""Data quality checks for the responses and warehouse in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.relational import union_all
from pitwall.quality import completeness, constraints, spellings
from pitwall.runtime.concurrency import map_concurrently
from pitwall.runtime.scratch import new_scratch_folder
from pitwall.sources import rejects, results_feed, timing_feed
from pitwall.sources.responses import Feeds
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    FEED_RESPONSES,
    REJECTED_RECORDS,
    UNREADABLE_RESPONSES,
    WEATHER_RESPONSES,
)


def current_responses(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Return the outcome of every landed response and quarantine the unreadable ones."""
    feeds = Feeds.open(spark, data_dir)
    responses_by_table = {
        FEED_RESPONSES.name: feeds.racing,
        WEATHER_RESPONSES.name: feeds.weather,
    }

    def get_outcomes(table_name: str) -> DataFrame:
        metadata_columns = {
            "table_name": F.lit(table_name),
            "request": F.to_json("request"),
        }
        return responses_by_table[table_name].outcomes().withColumns(metadata_columns)

    outcomes = union_all(map_concurrently(spark, get_outcomes, responses_by_table))
    unreadable = outcomes.filter("failure IS NOT NULL")
    _quarantine(spark, quarantine_dir).append_absent(UNREADABLE_RESPONSES, unreadable)
    return outcomes.select("table_name", "response_id", "outcome")


def rejected_records(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid results and laps, and return them with their rejection reasons."""
    responses = _current(spark, data_dir)
    roster_cars = timing_feed.rosters(responses).select(*timing_feed.CAR_KEY).distinct()
    invalid_records = rejects.invalid_results(
        results_feed.results(responses)
    ).unionByName(rejects.invalid_laps(timing_feed.laps(responses, roster_cars)))
    quarantine = _quarantine(spark, quarantine_dir)
    quarantine.append_absent(REJECTED_RECORDS, invalid_records)
    return quarantine.read(REJECTED_RECORDS).drop("season", "round", "record")


def clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw and cleaned text values in the results."""
    return spellings.texts(_current(spark, data_dir))


def clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw and parsed numeric values in the results."""
    return spellings.profile_numbers(_current(spark, data_dir))


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw and parsed dates in the calendars."""
    return spellings.profile_dates(_current(spark, data_dir))


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows with a null key, a duplicate key or an orphaned foreign key."""
    return constraints.check_constraints(Warehouse.open(spark, data_dir))


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the current feed and stored rounds that will not be reloaded."""
    results = results_feed.results(_current(spark, data_dir))
    return completeness.reconcile_results(Warehouse.open(spark, data_dir), results)


def round_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meeting's round number in the timing feed with the calendar's."""
    responses = _current(spark, data_dir)
    return completeness.round_alignment(
        timing_feed.meetings(responses), results_feed.calendar(responses)
    )


def race_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data completeness metrics for each race."""
    return completeness.race_coverage(Warehouse.open(spark, data_dir))


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feeds.open(spark, data_dir).racing.current()


def _quarantine(spark: SparkSession, quarantine_dir: str | None) -> Warehouse:
    return Warehouse(spark, quarantine_dir or new_scratch_folder(spark, "quarantine"))
