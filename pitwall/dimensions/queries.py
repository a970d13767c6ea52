"""Queries that merge all feed data into each dimension, on a working copy of a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.dimensions import candidates, members
from pitwall.dimensions.circuits import (
    insert_new_circuits,
    merged_circuits,
    store_circuits,
)
from pitwall.operators.relational import union_all
from pitwall.runtime.concurrency import run_concurrently
from pitwall.runtime.scratch import stage
from pitwall.sources import results_feed, timing_feed
from pitwall.sources.responses import Feeds
from pitwall.warehouse.lookups import read_sessions_with_race, with_name
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    LOOKUP_NAMES,
    RACE_SESSIONS,
    RACES,
    ROUND_KEY,
    Table,
)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new names from the feeds into the five lookup dictionaries and count their uses."""
    endpoints = ("calendar", "results", "meetings", "sessions", "drivers", "stints")
    responses = Feeds.open(spark, data_dir).racing.at(*endpoints).current_by_endpoint()
    labels = members.labels(
        results_feed.results(responses).selectExpr(
            "stack(2, driver_nationality, status, constructor_nationality) AS (nationality, status)"
        ),
        results_feed.calendar(responses),
        timing_feed.meetings(responses).selectExpr("meeting_name AS race_name"),
        timing_feed.sessions(responses).filter("wanted"),
        timing_feed.rosters(responses).selectExpr("country_code AS nationality"),
        timing_feed.stints(responses),
    )
    counts = labels.groupBy("kind", "name").agg(F.count("*").alias("uses"))
    warehouse, counts = _copy_and_stage(
        Warehouse.open(spark, data_dir), [LOOKUP_NAMES], counts
    )
    is_new = _build_is_new_expr(warehouse, LOOKUP_NAMES)
    warehouse.insert(LOOKUP_NAMES, warehouse.absent(LOOKUP_NAMES, counts))
    return (
        warehouse.read(LOOKUP_NAMES)
        .join(counts, ["kind", "name"], "left")
        .selectExpr("kind", "name", "name_id", is_new, "coalesce(uses, 0) AS use_count")
    )


def build_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new drivers from the results feed and return the full driver dimension."""
    incoming = candidates.extract_result_drivers(
        results_feed.results(_current(spark, data_dir))
    )
    return _merge_with_nationality(
        Warehouse.open(spark, data_dir), DRIVERS, incoming
    ).select(
        *DRIVERS.natural_key,
        "driver_id",
        "code",
        "forename",
        "surname",
        "nationality",
        "is_new",
    )


def build_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new constructors from the results feed and return the full constructor dimension."""
    incoming = candidates.extract_result_constructors(
        results_feed.results(_current(spark, data_dir))
    )
    return _merge_with_nationality(
        Warehouse.open(spark, data_dir), CONSTRUCTORS, incoming
    ).select(
        *CONSTRUCTORS.natural_key, "constructor_id", "name", "nationality", "is_new"
    )


def upsert_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert circuits from both feeds, update stored coordinates and report each row's action."""
    warehouse = Warehouse.open(spark, data_dir).working_copy([CIRCUITS])
    merged = merged_circuits(
        warehouse.read(CIRCUITS), _races(_current(spark, data_dir))
    )
    actions = store_circuits(warehouse, merged).select("circuit_id", "action")
    return (
        warehouse.read(CIRCUITS)
        .join(actions, "circuit_id", "left")
        .fillna("inserted", "action")
        .select(*merged.columns)
    )


def build_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new races from the calendar and timing feed and return all races with their origin."""
    base_warehouse = Warehouse.open(spark, data_dir)
    new_races = members.unseen(base_warehouse, RACES, _races(_current(spark, data_dir)))
    warehouse, new_races = _copy_and_stage(
        base_warehouse, [LOOKUP_NAMES, CIRCUITS, RACES], new_races
    )
    _insert_new_races(warehouse, new_races)
    return (
        with_name(warehouse.read(RACES), warehouse, "race_name")
        .join(warehouse.read(CIRCUITS), "circuit_id", "left")
        .join(new_races.select(*ROUND_KEY, "origin"), list(ROUND_KEY), "left")
        .fillna("stored", "origin")
        .select(
            *ROUND_KEY, "race_id", "race_name", "race_date", "circuit_name", "origin"
        )
    )


def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new race and qualifying sessions with their track weather and return all sessions."""
    responses = _current(spark, data_dir)
    selected_sessions = timing_feed.sessions(responses).filter("wanted")
    warehouse, scheduled = _copy_and_stage(
        Warehouse.open(spark, data_dir),
        [LOOKUP_NAMES, CIRCUITS, RACES, RACE_SESSIONS],
        timing_feed.meetings(responses).join(
            selected_sessions, list(timing_feed.MEETING_KEY)
        ),
    )
    is_new = _build_is_new_expr(warehouse, RACE_SESSIONS)
    new_races = members.unseen(
        warehouse, RACES, candidates.extract_meeting_races(scheduled)
    )
    _insert_new_races(warehouse, new_races, scheduled)
    sessions = candidates.extract_scheduled_sessions(
        scheduled, timing_feed.track_weather(responses)
    )
    members.insert_new_members(warehouse, RACE_SESSIONS, sessions)
    return read_sessions_with_race(warehouse).selectExpr(
        *ROUND_KEY,
        "session_type",
        "session_id",
        "track_temp",
        "humidity",
        "wind_speed",
        is_new,
    )


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feeds.open(spark, data_dir).racing.current()


def _races(responses: DataFrame) -> DataFrame:
    calendar_races = candidates.extract_calendar_races(results_feed.calendar(responses))
    return union_all(
        [
            calendar_races,
            candidates.extract_meeting_races(timing_feed.meetings(responses)),
        ]
    )


def _copy_and_stage(
    warehouse: Warehouse, tables: Sequence[Table], df: DataFrame
) -> tuple[Warehouse, DataFrame]:
    results = run_concurrently(
        warehouse.spark, lambda: warehouse.working_copy(tables), lambda: stage(df)
    )
    return tuple(results)


def _insert_new_races(
    warehouse: Warehouse, races: DataFrame, *extra_name_dfs: DataFrame
) -> None:
    """Insert new races, first inserting the lookup names and circuits they reference."""
    run_concurrently(
        warehouse.spark,
        lambda: members.insert_new_names(warehouse, races, *extra_name_dfs),
        lambda: insert_new_circuits(warehouse, races),
    )
    members.insert_new_members(warehouse, RACES, races)


def _merge_with_nationality(
    base_warehouse: Warehouse, table: Table, incoming: DataFrame
) -> DataFrame:
    new_members = members.unseen(base_warehouse, table, incoming)
    warehouse, new_members = _copy_and_stage(
        base_warehouse, [LOOKUP_NAMES, table], new_members
    )
    is_new = _build_is_new_expr(warehouse, table)
    members.insert_new_names(warehouse, new_members)
    members.insert_new_members(warehouse, table, new_members)
    return with_name(warehouse.read(table), warehouse, "nationality").selectExpr(
        "*", is_new
    )


def _build_is_new_expr(warehouse: Warehouse, table: Table) -> str:
    return f"{table.id} > {warehouse.highest_id(table)} AS is_new"
