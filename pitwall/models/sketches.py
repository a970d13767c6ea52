"""Approximate lap statistics using mergeable sketches whose size is independent of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.reports.pace import timed_laps
from pitwall.runtime.scratch import stage
from pitwall.warehouse.lookups import read_sessions_with_race, with_name
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import RACE_SESSIONS, RACES

PERCENTILES = (10, 50, 90, 99)

# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14


def lap_time_percentiles(warehouse: Warehouse) -> DataFrame:
    """Return approximate lap time percentiles per season, session type and compound."""
    group_cols = ["season", "session_type", "compound"]
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    sessions = stage(
        read_sessions_with_race(warehouse).select(
            "session_id", "season", "session_type"
        )
    )
    return (
        with_name(timed_laps(warehouse), warehouse, "compound", "inner")
        .join(sessions, "session_id")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("lap_count"),
            F.percentile_approx("lap_time_ms", quantiles, _PERCENTILE_ACCURACY).alias(
                "times"
            ),
        )
        .selectExpr(
            *group_cols,
            "lap_count",
            *(
                f"times[{i}] AS p{percentile}_ms"
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def drivers_per_compound(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct drivers per compound, by season and overall (`period` is 'all')."""
    compound_usage = (
        timed_laps(warehouse)
        .groupBy("session_id", "driver_id", "compound_id")
        .count()
        .join(warehouse.read(RACE_SESSIONS), "session_id")
        .join(warehouse.read(RACES), "race_id")
    )
    season_sketches = (
        with_name(compound_usage, warehouse, "compound", "inner")
        .groupBy("compound", "season")
        .agg(
            F.sum("count").alias("laps"),
            F.hll_sketch_agg("driver_id", _HLL_PRECISION).alias("drivers"),
        )
    )
    return (
        season_sketches.withColumn(
            "period", F.expr("explode(array(CAST(season AS string), 'all'))")
        )
        .groupBy("compound", "period")
        .agg(
            F.sum("laps").alias("lap_count"),
            F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("driver_estimate"),
        )
    )
