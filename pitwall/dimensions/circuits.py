"""Circuit dimension loads. This is the only mutable dimension: coordinates can be updated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.runtime.scratch import stage_with_metrics
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import CIRCUITS, ROUND_KEY

_HAS_COORDINATES = "latitude IS NOT NULL AND longitude IS NOT NULL"


def merged_circuits(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge race candidates into existing circuits by name and tag each row with an `action`.

    The latest complete coordinate pair takes precedence, even over existing values. If there is
    none, an existing circuit is unchanged, and a new circuit uses its first candidate's
    coordinates, even if they are incomplete.
    """
    coords = F.struct("latitude", "longitude")
    candidate_coords = (
        candidates.filter("circuit_name IS NOT NULL")
        .groupBy("circuit_name")
        .agg(
            F.max_by(coords, F.when(F.expr(_HAS_COORDINATES), F.col("arrival"))).alias(
                "last_complete"
            ),
            F.min_by(coords, "arrival").alias("first_seen"),
        )
    )
    is_new = F.col("circuit_id").isNull()
    merged_coords = F.coalesce(
        "last_complete", F.when(is_new, F.col("first_seen")), coords
    )
    action = (
        F.when(is_new, "inserted")
        .when(merged_coords != coords, "updated")
        .otherwise("unchanged")
    )
    return existing.join(candidate_coords, "circuit_name", "full").select(
        "circuit_name",
        "circuit_id",
        merged_coords["latitude"].alias("latitude"),
        merged_coords["longitude"].alias("longitude"),
        action.alias("action"),
    )


def backfill_circuit_coordinates(
    existing: DataFrame, races: DataFrame, coordinates: DataFrame
) -> DataFrame:
    """Backfill missing coordinates from each circuit's earliest race in `races` that has them.

    The `action` is 'complete' if no backfill was needed, otherwise 'filled' or 'missing'.
    """
    arrival_order = F.struct("season", "round", "series_id", "response_id")
    candidate_coords = (
        races.join(coordinates, list(ROUND_KEY))
        .groupBy("circuit_id")
        .agg(F.min_by(F.struct("latitude", "longitude"), arrival_order).alias("offer"))
    )
    action = (
        F.when(F.expr(_HAS_COORDINATES), "complete")
        .when(F.col("offer").isNotNull(), "filled")
        .otherwise("missing")
    )
    return (
        existing.join(candidate_coords, "circuit_id", "left")
        .withColumn("action", action)
        .selectExpr(
            "circuit_id",
            "circuit_name",
            "if(action = 'filled', offer.latitude, latitude) AS latitude",
            "if(action = 'filled', offer.longitude, longitude) AS longitude",
            "action",
        )
    )


def store_circuits(warehouse: Warehouse, merged: DataFrame) -> DataFrame:
    """Write the inserts and updates from `merged_circuits` and return the full staged result."""
    merged, counts = stage_with_metrics(
        merged,
        F.expr("count_if(action = 'inserted') AS inserted"),
        F.expr("count_if(action = 'updated') AS updated"),
    )
    if counts["inserted"]:
        warehouse.insert(CIRCUITS, merged.filter("action = 'inserted'"))
    if counts["updated"]:
        warehouse.upsert(CIRCUITS, merged.filter("action = 'updated'"))
    return merged


def insert_new_circuits(warehouse: Warehouse, candidates: DataFrame) -> int:
    """Insert new circuits from race candidates, skipping updates, and return the insert count."""
    merged = merged_circuits(warehouse.read(CIRCUITS), candidates)
    return warehouse.insert(CIRCUITS, merged.filter("action = 'inserted'"))
