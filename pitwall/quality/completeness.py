"""Completeness checks for missing, partially loaded or misattributed race data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.cleaning import clean_date
from pitwall.functions.dates import date_key, format_date_key
from pitwall.operators.relational import skew_join, first_per_key, union_all
from pitwall.plans import cursors
from pitwall.plans.results import ResultsLoad
from pitwall.runtime.scratch import stage
from pitwall.sources import results_feed
from pitwall.warehouse.lookups import with_driver_key, with_name
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    CIRCUITS,
    LAP_TIMES,
    PROGRESS_LOG,
    RACE_RESULTS,
    RACE_SESSIONS,
    RACE_WEATHER,
    RACES,
    ROUND_KEY,
)

# Maximum number of days between the start of a race weekend and race day.
DAYS_TO_RACE = 3

# Columns compared when reconciling stored results with the feed.
RESULT_VALUE_COLUMNS = ("grid", "position", "points", "status")


def processed_races(warehouse: Warehouse) -> DataFrame:
    """Return the stored races behind the results cursor, which the load will not reprocess."""
    races = cursors.passed(
        warehouse.read(RACES), warehouse.read(PROGRESS_LOG), ResultsLoad.source
    )
    return races.select("race_id", *ROUND_KEY)


def diff_results(warehouse: Warehouse, results: DataFrame) -> DataFrame:
    """Return mismatched pairs of `feed` and `stored` results for the `processed_races`.

    `finding` is 'missing' for a result only in the feed, 'withdrawn' for one only in the warehouse,
    and 'changed' otherwise. Each row includes its race's `response_id` and `has_keyless`, which is
    true if that response contains results with null keys. Races without feed results are excluded.
    """
    join_keys = ["race_id", "api_driver_id"]
    feed_results = stage(results.join(processed_races(warehouse), list(ROUND_KEY)))
    deduped = first_per_key(
        results_feed.filter_complete_keys(feed_results), join_keys, ResultsLoad.arrival
    )
    in_scope = warehouse.read(RACE_RESULTS).join(feed_results, "race_id", "left_semi")
    stored = with_driver_key(with_name(in_scope, warehouse, "status"), warehouse)
    responses = feed_results.groupBy("race_id").agg(
        F.expr("max(response_id) AS response_id"),
        F.expr(
            "any(api_driver_id IS NULL OR api_constructor_id IS NULL) AS has_keyless"
        ),
    )
    values_match = " AND ".join(
        f"feed.{name} <=> stored.{name}" for name in RESULT_VALUE_COLUMNS
    )
    finding = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("feed").isNull(), "withdrawn")
        .when(~F.expr(values_match), "changed")
    )
    return (
        deduped.selectExpr(*join_keys, "struct(*) AS feed")
        .join(stored.selectExpr(*join_keys, "struct(*) AS stored"), join_keys, "full")
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
        .join(responses, "race_id")
    )


def reconcile_results(warehouse: Warehouse, results: DataFrame) -> DataFrame:
    """Return the mismatches from `diff_results` with their stored and feed position and points."""
    return diff_results(warehouse, results).selectExpr(
        "race_id",
        "api_driver_id",
        "finding",
        "stored.position AS stored_position",
        "feed.position AS feed_position",
        "stored.points AS stored_points",
        "feed.points AS feed_points",
    )


def round_alignment(meetings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare each meeting's round with the round of the first calendar race that weekend.

    Meetings are exploded to one row per day of the weekend, turning a range join into an equi-join.
    """
    join_keys = ["series_id", "season", "race_date"]
    races = (
        calendar.filter("round IS NOT NULL")
        .groupBy(*join_keys)
        .agg(F.min("round").alias("listed"))
    )
    meeting_days = (
        meetings.withColumn("start", clean_date("left(date_start, 10)"))
        .withColumn("days_later", F.expr(f"explode(sequence(0, {DAYS_TO_RACE}))"))
        .withColumn("race_date", date_key(F.date_add("start", "days_later")))
    )
    alignment_status = (
        F.when(F.col("calendar_round").isNull(), "unmatched")
        .when(F.col("calendar_round") == F.col("timing_round"), "aligned")
        .otherwise("shifted")
    )
    return (
        skew_join(meeting_days, races, join_keys, "left")
        .groupBy(
            "series_id", "season", "meeting_key", F.col("round").alias("timing_round")
        )
        .agg(
            F.expr(
                "min_by(listed, if(listed IS NULL, NULL, days_later)) AS calendar_round"
            )
        )
        .withColumn("verdict", alignment_status)
    )


def race_coverage(warehouse: Warehouse) -> DataFrame:
    """Count each race's records from every feed, and the drivers present in only one feed."""
    races = warehouse.read(RACES).select(
        "race_id", format_date_key("race_date").alias("race_day")
    )
    sessions = warehouse.read(RACE_SESSIONS).select("session_id", "race_id")
    lap_counts = warehouse.read(LAP_TIMES).groupBy("session_id", "driver_id").count()
    driver_records = union_all(
        [
            lap_counts.join(sessions, "session_id").selectExpr(
                "race_id", "driver_id", "count AS laps"
            ),
            warehouse.read(RACE_RESULTS).selectExpr(
                "race_id", "driver_id", "1 AS results"
            ),
        ]
    )
    driver_counts = driver_records.groupBy("race_id", "driver_id").agg(
        F.expr("sum(results) AS result_count"),
        F.expr("sum(laps) AS lap_count"),
        F.expr("if(count(laps) = 0, sum(results), 0) AS drivers_without_laps"),
        F.expr("if(count(results) = 0, 1, 0) AS drivers_without_result"),
    )
    weather_counts = (
        warehouse.read(RACE_WEATHER)
        .groupBy("race_id", F.substring("obs_time", 1, 10).alias("day"))
        .agg(F.count("*").alias("weather_hours"))
        .join(races, "race_id")
        .withColumn("race_day_hours", F.expr("if(day = race_day, weather_hours, 0)"))
    )
    counts = union_all(
        [
            driver_counts,
            weather_counts,
            sessions.selectExpr("race_id", "1 AS session_count"),
        ]
    )
    count_columns = (
        "result_count",
        "session_count",
        "lap_count",
        "weather_hours",
        "race_day_hours",
        "drivers_without_laps",
        "drivers_without_result",
    )
    totals = counts.groupBy("race_id").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return races.select("race_id").join(totals, "race_id", "left").fillna(0)


def race_overview(warehouse: Warehouse) -> DataFrame:
    """Return each race with its circuit, `race_coverage` counts and an aggregate per fact table."""
    sessions = warehouse.read(RACE_SESSIONS).select("session_id", "race_id")
    laps = (
        warehouse.read(LAP_TIMES)
        .groupBy("session_id")
        .agg(F.sum("lap_time_ms").alias("ms"))
    )
    aggregations = {
        "sum(points) AS total_points": warehouse.read(RACE_RESULTS),
        "sum(ms) AS total_lap_ms": laps.join(sessions, "session_id"),
        "avg(temperature_c) AS avg_temperature_c": warehouse.read(RACE_WEATHER),
    }
    races = with_name(warehouse.read(RACES), warehouse, "race_name")
    races = races.join(warehouse.read(CIRCUITS), "circuit_id", "left")
    for agg_expr, facts in aggregations.items():
        races = races.join(
            facts.groupBy("race_id").agg(F.expr(agg_expr)), "race_id", "left"
        )
    return races.join(race_coverage(warehouse), "race_id").select(
        *ROUND_KEY,
        *("race_name", "race_date", "circuit_name", "latitude", "longitude"),
        *(
            "result_count",
            "session_count",
            "lap_count",
            "weather_hours",
            "drivers_without_result",
        ),
        *("total_points", "total_lap_ms", "avg_temperature_c"),
    )
