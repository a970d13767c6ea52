"""Backfill dates, coordinates and weather for races skipped by the weather load.

Loads never update a race once it is inserted. A race created by the timing feed has no date or
circuit coordinates, so the weather cursor skips it even though a calendar may have those values.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.dimensions import candidates
from pitwall.dimensions.circuits import merged_circuits, store_circuits
from pitwall.operators.relational import first_per_key
from pitwall.plans.weather import WeatherLoad, with_requests
from pitwall.runtime.scratch import scratch_scope, stage, stage_with_metrics
from pitwall.sources import listings
from pitwall.sources.manifest import TrackedFeeds
from pitwall.sources.responses import WEATHER_REQUEST_KEY, Feeds
from pitwall.warehouse.facts import read_facts_for_parents
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import CIRCUITS, RACE_WEATHER, RACES, ROUND_KEY, Table

log = logging.getLogger(__name__)

# One row per race found without a date or coordinates, with its old values and the calendar's.
# Weather rows with ids above `last_weather_id` are new. `outcome` is null until the repair ends.
RACE_REPAIRS = Table(
    "race_repairs",
    {
        **dict.fromkeys(
            ("race_id", *ROUND_KEY, "old_race_date", "old_circuit_id"), "bigint"
        ),
        "race_date": "bigint",
        "circuit_name": "string",
        "latitude": "double",
        "longitude": "double",
        "last_weather_id": "bigint",
        "outcome": "string",
    },
    natural_key=("race_id",),
    numbered=False,
)


def repair_races(warehouse: Warehouse, feeds: Feeds | TrackedFeeds) -> int:
    """Backfill missing race dates and coordinates; return the number of hourly weather rows added.

    Each race gets the first non-null date among its calendar entries and the circuit of the first
    entry with coordinates. Its `outcome` is 'loaded', 'no_response' (weather not yet fetched) or
    'unrepaired'. Later runs retry the last two. Existing weather rows and cursors are unchanged.
    """
    with scratch_scope(warehouse.spark):
        _plan_repairs(
            warehouse,
            feeds.at("calendar").flattened(listings.CALENDAR_PARSERS)["calendar"],
        )
        repairs, metrics = stage_with_metrics(
            warehouse.read(RACE_REPAIRS).filter("outcome IS DISTINCT FROM 'loaded'"),
            F.expr("count_if(outcome IS NULL) AS open"),
        )
        if metrics["open"]:
            _apply_repairs(warehouse, repairs.filter("outcome IS NULL"))
        races = warehouse.read(RACES).join(repairs, "race_id", "left_semi")
        targets = stage(with_requests(races, warehouse.read(CIRCUITS)))
        load = WeatherLoad(warehouse, feeds, only_rounds=targets, fixed_targets=targets)
        new_weather, metrics = stage_with_metrics(
            load.backlog(load.offered(), load.stored()), F.count("*").alias("hours")
        )
        if metrics["hours"]:
            load.write_facts(new_weather)
        _record_outcomes(load, repairs)
        return metrics["hours"]


def repair_summary(warehouse: Warehouse) -> DataFrame:
    """Return the current state of each race in `RACE_REPAIRS`, with its `new_hours` of weather."""
    repairs = warehouse.read(RACE_REPAIRS)
    new_weather_counts = (
        read_facts_for_parents(
            warehouse,
            RACE_WEATHER,
            repairs.select("race_id", *ROUND_KEY, "last_weather_id"),
        )
        .filter("weather_id > last_weather_id")
        .groupBy("race_id")
        .count()
    )
    return (
        repairs.select("race_id", "outcome")
        .join(warehouse.read(RACES), "race_id")
        .join(warehouse.read(CIRCUITS), "circuit_id", "left")
        .join(new_weather_counts, "race_id", "left")
        .selectExpr(
            *("race_id", "race_date", "circuit_name", "latitude", "longitude"),
            *("zeroifnull(count) AS new_hours", "outcome"),
        )
    )


def pending_weather_requests(warehouse: Warehouse) -> DataFrame:
    """Return the pending weather requests for repaired races, each with its count of `races`."""
    pending_repairs = warehouse.read(RACE_REPAIRS).filter("outcome = 'no_response'")
    races = warehouse.read(RACES).join(pending_repairs, "race_id", "left_semi")
    requests = with_requests(races, warehouse.read(CIRCUITS))
    return requests.groupBy(*WEATHER_REQUEST_KEY).agg(F.count("*").alias("races"))


def _plan_repairs(warehouse: Warehouse, calendar: DataFrame) -> None:
    """Plan repairs for newly skipped races; reopen finished ones if the calendar now has values."""
    location = "struct(circuit_name, latitude, longitude)"
    has_location = (
        "circuit_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    calendar_races = candidates.extract_calendar_races(calendar)
    calendar_values = calendar_races.groupBy(*ROUND_KEY).agg(
        F.expr("min_by(race_date, if(race_date IS NULL, NULL, arrival)) AS date"),
        F.expr(f"min_by({location}, if({has_location}, arrival, NULL)) AS place"),
    )
    races = warehouse.read(RACES)
    old_values = races.selectExpr(
        "race_id", "race_date AS old_race_date", "circuit_id AS old_circuit_id"
    )
    prior_repairs = warehouse.read(RACE_REPAIRS).selectExpr(
        "race_id", "struct(outcome) AS earlier"
    )
    has_update = "race_date IS NOT NULL OR place IS NOT NULL"
    planned_repairs, metrics = stage_with_metrics(
        with_requests(races, warehouse.read(CIRCUITS))
        .filter("skip_reason IS NOT NULL")
        .drop("latitude", "longitude")
        .join(old_values, "race_id")
        .join(calendar_values, list(ROUND_KEY), "left")
        .join(prior_repairs, "race_id", "left")
        .withColumn(
            "race_date", F.expr("nvl2(start_date, NULL, nullif(date, old_race_date))")
        )
        .withColumn("place", F.expr("if(skip_reason = 'no_date', NULL, place)"))
        .filter(f"earlier IS NULL OR earlier.outcome IS NOT NULL AND ({has_update})")
        .withColumn(
            "last_weather_id", F.lit(warehouse.highest_id(RACE_WEATHER)).cast("long")
        )
        .selectExpr("*", "place.*", "string(NULL) AS outcome"),
        F.count("*").alias("races"),
    )
    if metrics["races"]:
        warehouse.upsert(RACE_REPAIRS, planned_repairs)


def _apply_repairs(warehouse: Warehouse, repairs: DataFrame) -> None:
    """Merge the calendar's circuits, then upsert the races with their new circuit ids and dates."""
    updates = repairs.withColumn("arrival", F.struct("season", "round", "series_id"))
    merged = merged_circuits(warehouse.read(CIRCUITS), updates)
    store_circuits(warehouse, merged.filter("action != 'unchanged'"))

    circuits = warehouse.read(CIRCUITS).selectExpr(
        "circuit_name", "circuit_id AS new_circuit_id"
    )
    updates = updates.join(circuits, "circuit_name", "left")
    updates = updates.selectExpr(
        "race_id", "race_date AS new_race_date", "new_circuit_id"
    )
    update_columns = ("race_date", "circuit_id")
    changed_races, metrics = stage_with_metrics(
        warehouse.read(RACES)
        .join(first_per_key(updates, ["race_id"], ["new_circuit_id"]), "race_id")
        .filter(
            " OR ".join(
                f"NOT coalesce(new_{name}, {name}) <=> {name}"
                for name in update_columns
            )
        )
        .withColumns(
            {name: F.coalesce(f"new_{name}", name) for name in update_columns}
        ),
        F.count("*").alias("races"),
    )
    if metrics["races"]:
        warehouse.upsert(RACES, changed_races)


def _record_outcomes(load: WeatherLoad, repairs: DataFrame) -> None:
    outcome = (
        F.when(F.col("skip_reason").isNotNull(), "unrepaired")
        .when(F.col("endpoint").isNotNull(), "no_response")
        .otherwise("loaded")
    )
    pending_requests = (
        load.unanswered().select(*WEATHER_REQUEST_KEY, "endpoint").distinct()
    )
    race_outcomes = load.targets.join(
        pending_requests, list(WEATHER_REQUEST_KEY), "left"
    )
    race_outcomes = race_outcomes.select("race_id", outcome.alias("outcome"))
    race_outcomes, metrics = stage_with_metrics(
        repairs.withColumnRenamed("outcome", "earlier").join(race_outcomes, "race_id"),
        F.expr("count_if(NOT outcome <=> earlier) AS changed"),
        F.expr("count_if(outcome = 'no_response') AS waiting"),
    )
    if metrics["changed"]:
        load.warehouse.upsert(
            RACE_REPAIRS, race_outcomes.filter("NOT outcome <=> earlier")
        )
    if metrics["waiting"]:
        log.warning(
            "The weather of %d repaired races is still to be fetched.",
            metrics["waiting"],
        )
