"""The three large fact tables: how they are laid out, and reading parts of them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.relational import split_by_bloom_filter
from pitwall.runtime.scratch import stage_with_metrics
from pitwall.warehouse.key_ranges import build_range_filter
from pitwall.warehouse.lookups import (
    read_sessions_with_race,
    with_driver_key,
    with_name,
)
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    CONSTRUCTORS,
    LAP_TIMES,
    RACE_RESULTS,
    RACES,
    ROUND_KEY,
    Table,
)

# Half a megabyte of bitmap tells a few hundred thousand races or sessions from the others.
BITMAP_FILTER_WORDS = 1 << 16
_SMALL_PARENT_THRESHOLD = 4096


def cluster_for_write(table: Table, facts: DataFrame) -> DataFrame:
    """Arrange facts for writing, with those of one race or session together and in key order.

    Reports can then total them before any shuffle. Rebalancing splits a hot session over several
    files and merges small ones.
    """
    return facts.hint("rebalance", table.natural_key[0]).sortWithinPartitions(
        *table.natural_key
    )


def read_facts_for_parents(
    warehouse: Warehouse, table: Table, parents: DataFrame
) -> DataFrame:
    """Read the facts of a few races, sessions or responses, each beside its row in `parents`.

    The parents' `series_id` and `season` decide which partitions are opened, and the ranges of
    their ids which files and pages of those are read. Staging gives the parents a true size, so
    that the facts are not shuffled when the parents are few. When they are many, the ranges let
    most facts through, so a sieve keeps those of other parents out of the shuffle.
    """
    key = [name for name in table.natural_key if name in parents.columns]
    parents, found = stage_with_metrics(
        parents,
        F.expr(f"collect_set({table.partition}) AS wanted"),
        F.count("*").alias("parents"),
    )
    facts = warehouse.read(table, found["wanted"])
    facts = (
        facts.filter(build_range_filter(parents, key[0]))
        if found["wanted"]
        else facts.limit(0)
    )
    if found["parents"] > _SMALL_PARENT_THRESHOLD:
        keys = parents.select(*(F.col(name).cast(table.columns[name]) for name in key))
        facts, _ = split_by_bloom_filter(facts, keys, key, BITMAP_FILTER_WORDS)
    return facts.join(
        parents.drop(*(name for name in table.columns if name not in key)), key
    )


def read_facts_since(warehouse: Warehouse, table: Table, last_id: int) -> DataFrame:
    """Read the results, laps or weather hours inserted after the one with `last_id`."""
    facts = warehouse.read(table).filter(F.col(table.id) > last_id)
    if table is RACE_RESULTS:
        return _denormalize_results(warehouse, facts)
    if table is LAP_TIMES:
        return _denormalize_laps(warehouse, facts)
    return facts.drop(table.id)


def compute_session_totals(warehouse: Warehouse) -> DataFrame:
    """Total each session's laps, drivers and time, as a checksum of the lap table."""
    per_driver = (
        warehouse.read(LAP_TIMES)
        .groupBy("session_id", "driver_id")
        .agg(F.count("*").alias("laps"), F.sum("lap_time_ms").alias("time"))
    )
    return (
        per_driver.join(read_sessions_with_race(warehouse), "session_id")
        .groupBy(*ROUND_KEY, "session_type")
        .agg(
            F.sum("laps").alias("lap_count"),
            F.count_distinct("driver_id").alias("driver_count"),
            F.sum("time").alias("total_ms"),
        )
    )


def _denormalize_results(warehouse: Warehouse, results: DataFrame) -> DataFrame:
    teams = warehouse.read(CONSTRUCTORS).select("constructor_id", "api_constructor_id")
    return (
        with_driver_key(with_name(results, warehouse, "status"), warehouse)
        .join(warehouse.read(RACES), "race_id")
        .join(teams, "constructor_id")
        .select(
            *ROUND_KEY,
            "api_driver_id",
            "api_constructor_id",
            "grid",
            "position",
            "points",
            "status",
        )
    )


def _denormalize_laps(warehouse: Warehouse, laps: DataFrame) -> DataFrame:
    return (
        with_driver_key(with_name(laps, warehouse, "compound"), warehouse)
        .join(read_sessions_with_race(warehouse), "session_id")
        .select(
            *ROUND_KEY,
            "session_type",
            "api_driver_id",
            "lap_number",
            "lap_time_ms",
            "sector1_ms",
            "sector2_ms",
            "sector3_ms",
            "compound",
            "fresh_tyre",
        )
    )
