"""Lap time reports. All timed laps are included, even duplicates and slow outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.warehouse.lookups import read_sessions_with_type, with_name
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import DRIVERS, LAP_REPORT, LAP_TIMES, RACES

# The finest grain that any report needs.
_GRAIN = ("session_id", "driver_id", "compound_id")


def timed_laps(warehouse: Warehouse) -> DataFrame:
    """Read the laps with a non-null lap time."""
    return warehouse.read(LAP_TIMES).filter("lap_time_ms IS NOT NULL")


def to_partial_totals(laps_df: DataFrame) -> DataFrame:
    """Convert each timed lap to a single-lap partial aggregate, the input to all lap reports."""
    return laps_df.filter("lap_time_ms IS NOT NULL").selectExpr(
        *_GRAIN,
        "double(lap_time_ms) AS total",
        "1L AS laps",
        "lap_time_ms AS fastest",
        "lap_time_ms AS slowest",
    )


def lap_totals(
    warehouse: Warehouse,
    group_cols: Sequence[str] = _GRAIN,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Roll up `totals` (default: all stored laps) by `group_cols` to keep raw laps out of joins."""
    totals = to_partial_totals(warehouse.read(LAP_TIMES)) if totals is None else totals
    return totals.groupBy(*group_cols).agg(
        F.sum("total").alias("total"),
        F.sum("laps").alias("laps"),
        F.min("fastest").alias("fastest"),
        F.max("slowest").alias("slowest"),
    )


def avg_lap_times(warehouse: Warehouse, totals: DataFrame | None = None) -> DataFrame:
    """Return each driver's mean, fastest and slowest lap time per race, across all its sessions.

    `totals` holds partial aggregates of the laps to report on. By default all laps are used.
    """
    session_totals_df = lap_totals(warehouse, ["session_id", "driver_id"], totals)
    drivers_df = warehouse.read(DRIVERS).selectExpr(
        "driver_id", "code AS driver_code", "forename", "surname"
    )
    race_pace_df = (
        _aggregate_pace(
            session_totals_df.join(read_sessions_with_type(warehouse), "session_id"),
            "race_id",
            "driver_id",
        )
        .join(warehouse.read(RACES), "race_id")
        .join(drivers_df, "driver_id")
    )
    return with_name(race_pace_df, warehouse, "race_name").select(*LAP_REPORT.columns)


def tyre_performance(
    warehouse: Warehouse, totals: DataFrame | None = None
) -> DataFrame:
    """Return the mean, fastest and slowest lap time and the driver count for each compound."""
    compound_pace_df = _aggregate_pace(
        lap_totals(warehouse, ["compound_id", "driver_id"], totals), "compound_id"
    )
    return with_name(compound_pace_df, warehouse, "compound", "inner").selectExpr(
        "compound_id",
        "compound",
        "avg_lap_time_ms",
        "fastest_lap_ms",
        "slowest_lap_ms",
        "lap_count",
        "parts AS driver_count",
        "avg_lap_time_sec",
        "fastest_lap_sec",
        "slowest_lap_sec",
    )


def _aggregate_pace(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate partial totals into pace metrics. `parts` is the input row count per group."""
    aggregated_df = totals.groupBy(*group_cols).agg(
        F.expr("sum(total) / sum(laps) AS avg_lap_time_ms"),
        F.expr("sum(laps) AS lap_count"),
        F.expr("min(fastest) AS fastest_lap_ms"),
        F.expr("max(slowest) AS slowest_lap_ms"),
        F.expr("count(*) AS parts"),
    )
    metrics = ("avg_lap_time", "fastest_lap", "slowest_lap")
    return aggregated_df.selectExpr(
        "*", *(f"{metric}_ms / 1000 AS {metric}_sec" for metric in metrics)
    )
