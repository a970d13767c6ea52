"""Race result reports. Any result with a position is included, even if the car retired."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.ranking import with_rank
from pitwall.runtime.scratch import stage
from pitwall.warehouse.lookups import with_driver_key, with_name
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import CONSTRUCTORS, DRIVERS, RACE_RESULTS, RACES

# Inclusive position cutoffs for a podium and a points finish.
PODIUM_PLACES = 3
POINTS_PLACES = 10


def classified_results(warehouse: Warehouse) -> DataFrame:
    """Read the results that have a finishing position."""
    return warehouse.read(RACE_RESULTS).filter("position IS NOT NULL")


def grid_vs_finish(warehouse: Warehouse) -> DataFrame:
    """Return the positions each car gained from grid to finish, excluding pit lane starts."""
    constructors_df = warehouse.read(CONSTRUCTORS).selectExpr(
        "constructor_id", "name AS constructor"
    )
    results_df = (
        classified_results(warehouse)
        .filter("grid > 0")
        .join(warehouse.read(RACES), "race_id")
        .join(warehouse.read(DRIVERS).drop("series_id"), "driver_id")
        .join(constructors_df, "constructor_id")
    )
    return with_name(
        with_name(results_df, warehouse, "race_name"), warehouse, "status"
    ).selectExpr(
        "series_id",
        "driver_id",
        "season",
        "round",
        "race_name",
        "code AS driver_code",
        "forename",
        "surname",
        "constructor",
        "grid",
        "position",
        "grid - position AS positions_gained",
        "points",
        "status",
    )


def driver_statistics(warehouse: Warehouse) -> DataFrame:
    """Return each driver's career race count, points, mean finishing position, wins and podiums."""
    driver_stats_df = (
        classified_results(warehouse)
        .groupBy("driver_id")
        .agg(
            *_result_aggregates(),
            F.avg("position").alias("avg_finish_position"),
            F.count_if(F.col("position") <= POINTS_PLACES).alias("points_finishes"),
        )
        .join(warehouse.read(DRIVERS), "driver_id")
    )
    return with_name(driver_stats_df, warehouse, "nationality").selectExpr(
        "series_id",
        "driver_id",
        "code AS driver_code",
        "forename",
        "surname",
        "nationality",
        "races AS races_entered",
        "total_points",
        "avg_finish_position",
        "wins",
        "podiums",
        "points_finishes",
    )


def constructor_standings(warehouse: Warehouse) -> DataFrame:
    """Return each constructor's race count, points, wins and podiums (per car, not per race)."""
    constructor_stats_df = (
        classified_results(warehouse)
        .join(warehouse.read(RACES), "race_id", "left_semi")
        .groupBy("constructor_id")
        .agg(*_result_aggregates())
        .join(warehouse.read(CONSTRUCTORS), "constructor_id")
    )
    return with_name(constructor_stats_df, warehouse, "nationality").selectExpr(
        "series_id",
        "constructor_id",
        "name AS constructor",
        "nationality",
        "races",
        "total_points",
        "wins",
        "podiums",
    )


def rank_changes(warehouse: Warehouse, previous_stats_df: DataFrame) -> DataFrame:
    """Compare drivers' points rankings per series with a previous `driver_statistics` snapshot."""
    snapshots_df = stage(
        driver_statistics(warehouse)
        .withColumn("is_now", F.lit(True))
        .unionByName(previous_stats_df.withColumn("is_now", F.lit(False)))
        .withColumn("score", F.expr("coalesce(total_points, 0)"))
    )
    ranked_df = with_rank(
        snapshots_df, "rank", ["is_now", "series_id"], ["score"], descending=True
    )
    previous_ranks_df = ranked_df.filter("NOT is_now").selectExpr(
        "driver_id", "total_points AS points_before", "rank AS rank_before"
    )
    return (
        with_driver_key(ranked_df.filter("is_now"), warehouse)
        .join(previous_ranks_df, "driver_id", "left")
        .selectExpr(
            "series_id",
            "api_driver_id",
            "driver_code",
            "races_entered",
            "total_points",
            "wins",
            "podiums",
            "rank AS rank_after",
            "points_before",
            "rank_before",
        )
    )


def _result_aggregates() -> list[Column]:
    return [
        F.count_distinct("race_id").alias("races"),
        F.sum("points").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position") <= PODIUM_PLACES).alias("podiums"),
    ]
