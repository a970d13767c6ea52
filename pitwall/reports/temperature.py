"""Correlation and regression of lap times against air and track temperature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.labels import QUALIFYING, RACE
from pitwall.functions.statistics import correlation, fit_linear_regression
from pitwall.operators.relational import skew_join
from pitwall.reports.pace import lap_totals, timed_laps
from pitwall.warehouse.lookups import read_sessions_with_type, with_name
from pitwall.warehouse.rollups import WEATHER_ROLLUP
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import RACE_SESSIONS, RACE_WEATHER, RACES


def temp_vs_lap(
    warehouse: Warehouse,
    totals: DataFrame | None = None,
    weather: DataFrame | None = None,
) -> DataFrame:
    """Return each race's mean air temperature and its mean race and qualifying lap time.

    `lap_count` is the number of (hourly observation, lap) pairs behind the two means. Each side is
    aggregated before the join, so the pairs are counted but never materialized. Pass `totals` and
    `weather` to reuse precomputed lap and weather rollups.
    """
    weather = (
        WEATHER_ROLLUP.of(warehouse.read(RACE_WEATHER)) if weather is None else weather
    )
    # Clamp to the observed range so rounding error cannot add variance to a constant temperature.
    clamped_mean = F.expr(
        "least(greatest(sum(degrees) / sum(hours), min(coldest)), max(warmest))"
    )
    race_weather_df = (
        weather.filter("hours > 0")
        .groupBy("race_id")
        .agg(clamped_mean.alias("avg_temperature_c"), F.sum("hours").alias("hours"))
    )
    race_pace_df = (
        lap_totals(warehouse, ["session_id"], totals)
        .join(read_sessions_with_type(warehouse), "session_id")
        .filter(F.col("session_type").isin(RACE, QUALIFYING))
        .groupBy("race_id")
        .agg(
            F.expr("sum(total) / sum(laps) AS avg_lap_time_ms"),
            F.sum("laps").alias("laps"),
        )
    )
    races_df = race_weather_df.join(race_pace_df, "race_id").join(
        warehouse.read(RACES), "race_id"
    )
    return with_name(races_df, warehouse, "race_name").selectExpr(
        "series_id",
        "race_id",
        "season",
        "round",
        "race_name",
        "avg_temperature_c",
        "avg_lap_time_ms",
        "hours AS weather_obs_count",
        "hours * laps AS lap_count",
        "avg_lap_time_ms / 1000 AS avg_lap_time_sec",
    )


def temp_lap_correlation(warehouse: Warehouse, temp_vs_lap_df: DataFrame) -> DataFrame:
    """Correlate mean air temperature and mean lap time per series, with one data point per race.

    The coefficient is 0 with fewer than two races, and otherwise null if either input is constant.
    """
    correlations_df = temp_vs_lap_df.groupBy("series_id").agg(
        F.count("*").alias("races"),
        correlation("avg_temperature_c", "avg_lap_time_ms").alias("r"),
    )
    series_df = warehouse.read(RACES).select("series_id").distinct()
    return series_df.join(correlations_df, "series_id", "left").selectExpr(
        "series_id",
        "coalesce(races, 0) AS race_count",
        "if(races >= 2, r, 0) AS correlation",
    )


def temp_lap_trend(temp_vs_lap_df: DataFrame) -> DataFrame:
    """Regress mean lap time on air temperature per series. The slope is in seconds per degree."""
    return temp_vs_lap_df.groupBy("series_id").agg(
        F.count("*").alias("race_count"),
        *fit_linear_regression("avg_lap_time_sec", "avg_temperature_c"),
        F.min("avg_temperature_c").alias("min_temperature_c"),
        F.max("avg_temperature_c").alias("max_temperature_c"),
    )


def with_fits(warehouse: Warehouse, temp_vs_lap_df: DataFrame) -> DataFrame:
    """Add the series' regression line and correlation to each `temp_vs_lap` row."""
    correlations_df = temp_lap_correlation(warehouse, temp_vs_lap_df).drop("race_count")
    return skew_join(
        temp_vs_lap_df,
        temp_lap_trend(temp_vs_lap_df).join(correlations_df, "series_id"),
        ["series_id"],
    )


def track_temp_trend(warehouse: Warehouse) -> DataFrame:
    """Regress mean lap time on track temperature per circuit, with one data point per session."""
    return (
        timed_laps(warehouse)
        .groupBy("session_id")
        .agg(F.expr("avg(lap_time_ms) / 1000 AS avg_lap_time_sec"))
        .join(warehouse.read(RACE_SESSIONS), "session_id")
        .join(warehouse.read(RACES), "race_id")
        .filter("track_temp IS NOT NULL AND circuit_id IS NOT NULL")
        .groupBy("circuit_id")
        .agg(
            F.count("*").alias("session_count"),
            *fit_linear_regression("avg_lap_time_sec", "track_temp"),
        )
    )
