"""Deduplicate drivers that have a separate row from each feed.

A driver first seen in the timing feed gets a fallback row, then a second row from the results feed.
Their laps and results end up with different driver ids, so reports cannot join them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.matching.drivers import FALLBACK_PREFIX
from pitwall.operators.relational import skew_join, union_all
from pitwall.runtime.scratch import scratch_scope, stage_with_metrics
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    DRIVERS,
    LAP_TIMES,
    RACE_RESULTS,
    RACE_SESSIONS,
    Table,
)

# Audit log of deleted duplicate drivers, with the merge target and the number of reassigned laps.
DRIVER_MERGES = Table(
    "driver_merges",
    {
        "driver_id": "bigint",
        "merged_into": "bigint",
        "series_id": "bigint",
        "api_driver_id": "string",
        "moved_laps": "bigint",
    },
    natural_key=("driver_id",),
    numbered=False,
)


def merge_drivers(warehouse: Warehouse) -> int:
    """Merge the duplicates from `find_split_drivers` and return the number of drivers deleted.

    Merges are logged to `DRIVER_MERGES`, then laps are reassigned, and fallback rows are deleted
    last. Reassigned laps keep their ids, so no lap is lost, duplicated or orphaned at any step.
    """
    with scratch_scope(warehouse.spark):
        _plan_merges(warehouse)
        merges = warehouse.read(DRIVER_MERGES).select("driver_id", "merged_into")
        fallback_drivers, metrics = stage_with_metrics(
            warehouse.read(DRIVERS).join(merges, "driver_id"),
            F.count("*").alias("drivers"),
        )
        if metrics["drivers"]:
            laps = warehouse.read(LAP_TIMES).join(fallback_drivers, "driver_id")
            warehouse.upsert(
                LAP_TIMES, laps.withColumn("driver_id", F.col("merged_into"))
            )
            warehouse.delete(DRIVERS, fallback_drivers)
        return metrics["drivers"]


def find_split_drivers(warehouse: Warehouse) -> DataFrame:
    """Return the fallback drivers with no results and exactly one match (`merged_into`).

    A match is a results feed driver with the same series, code and case-insensitive surname.
    Matches are counted before the join, so ambiguous names produce no pairs.
    """
    join_keys = ["series_id", "code", "surname"]
    drivers = warehouse.read(DRIVERS).withColumn("surname", F.lower("surname"))
    is_fallback = F.col("api_driver_id").startswith(FALLBACK_PREFIX)
    merge_targets = (
        drivers.filter(~is_fallback)
        .groupBy(*join_keys)
        .agg(F.min("driver_id").alias("merged_into"), F.count("*").alias("namesakes"))
        .filter("namesakes = 1")
    )
    ids_with_results = warehouse.read(RACE_RESULTS).select("driver_id").distinct()
    return skew_join(drivers.filter(is_fallback), merge_targets, join_keys).join(
        ids_with_results, "driver_id", "anti"
    )


def merge_summary(warehouse: Warehouse) -> DataFrame:
    """Count each driver's merges, reassigned laps, total laps, and races with laps and a result."""
    lap_counts = warehouse.read(LAP_TIMES).groupBy("driver_id", "session_id").count()
    linked_races = (
        lap_counts.join(warehouse.read(RACE_SESSIONS), "session_id")
        .select("driver_id", "race_id")
        .intersect(warehouse.read(RACE_RESULTS).select("driver_id", "race_id"))
    )
    merges = warehouse.read(DRIVER_MERGES)
    counts = [
        merges.selectExpr(
            "merged_into AS driver_id", "1L AS merged_drivers", "moved_laps"
        ),
        lap_counts.selectExpr("driver_id", "count AS lap_count"),
        linked_races.selectExpr("driver_id", "1L AS linked_races"),
    ]
    count_columns = ("merged_drivers", "moved_laps", "lap_count", "linked_races")
    totals = (
        union_all(counts)
        .groupBy("driver_id")
        .agg(*(F.sum(c).alias(c) for c in count_columns))
    )
    return (
        warehouse.read(DRIVERS)
        .select("driver_id")
        .join(totals, "driver_id", "left")
        .fillna(0)
    )


def _plan_merges(warehouse: Warehouse) -> None:
    new_merges, metrics = stage_with_metrics(
        warehouse.absent(DRIVER_MERGES, find_split_drivers(warehouse)),
        F.count("*").alias("pairs"),
    )
    if metrics["pairs"]:
        fallback_laps = warehouse.read(LAP_TIMES).join(
            new_merges, "driver_id", "left_semi"
        )
        lap_counts = fallback_laps.groupBy("driver_id").agg(
            F.count("*").alias("moved_laps")
        )
        warehouse.append(
            DRIVER_MERGES, new_merges.join(lap_counts, "driver_id", "left").fillna(0)
        )
