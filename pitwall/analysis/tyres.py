"""Effects of tyres and rain on lap times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.dates import format_date_key
from pitwall.functions.labels import RACE
from pitwall.operators.ranking import medians
from pitwall.reports.pace import timed_laps
from pitwall.warehouse.lookups import read_sessions_with_type, with_name
from pitwall.warehouse.maintenance import deduplicate_laps
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import RACE_WEATHER, RACES

# Wet-weather compounds, and the hourly rainfall threshold for classifying a race day as wet.
RAIN_COMPOUNDS = ("INTERMEDIATE", "WET")
WET_THRESHOLD_MM = 0.5


def compute_stint_degradation(laps: DataFrame) -> DataFrame:
    """Group consecutive laps on one compound into stints and fit each stint's `ms_per_lap` slope.

    Pit-out laps are not stored, so a gap in the lap numbers marks a tyre change. Laps are
    deduplicated first, so the window has one row per car and lap number.
    """
    partition_cols = ["session_id", "driver_id", "compound_id"]
    # Gaps and islands: lap number minus row number is constant across consecutive laps.
    row_num = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy("lap_number")
    )
    return (
        deduplicate_laps(laps)
        .filter("lap_number IS NOT NULL AND compound_id IS NOT NULL")
        .withColumn("run", F.col("lap_number") - row_num)
        .groupBy(*partition_cols, "run")
        .agg(
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            F.count("lap_time_ms").alias("timed_laps"),
            F.avg("lap_time_ms").alias("avg_lap_time_ms"),
            F.regr_slope("lap_time_ms", "lap_number").alias("ms_per_lap"),
        )
        .select(
            "session_id",
            "driver_id",
            "first_lap",
            "last_lap",
            "compound_id",
            "timed_laps",
            "avg_lap_time_ms",
            "ms_per_lap",
        )
    )


def compute_fresh_tyre_effect(warehouse: Warehouse) -> DataFrame:
    """Compare a driver's best laps on fresh and used tyres of the same compound in one session."""
    gain_expr = "min(if(fresh_tyre = 0, lap_time_ms, NULL)) - min(if(fresh_tyre = 1, lap_time_ms, NULL))"
    gains = (
        timed_laps(warehouse)
        .groupBy("session_id", "driver_id", "compound_id")
        .agg(F.expr(gain_expr).alias("gain"))
    )
    compound_stats = medians(
        gains,
        ["compound_id"],
        "gain",
        F.expr("sum(rows_at) AS comparisons"),
        F.expr("sum(if(gain > 0, rows_at, 0)) AS fresh_faster"),
    )
    return with_name(compound_stats, warehouse, "compound", "inner").selectExpr(
        "compound_id",
        "compound",
        "comparisons",
        "fresh_faster",
        "median AS median_gain_ms",
    )


def aggregate_race_day_weather(warehouse: Warehouse) -> DataFrame:
    """Return races that have race-day weather data, with peak rainfall and mean temperature."""
    daily_weather = (
        warehouse.read(RACE_WEATHER)
        .groupBy("race_id", F.substring("obs_time", 1, 10).alias("day"))
        .agg(
            F.max("precipitation_mm").alias("rain_mm"),
            F.avg("temperature_c").alias("air_c"),
        )
    )
    races = warehouse.read(RACES).withColumn("day", format_date_key("race_date"))
    return daily_weather.join(races, ["race_id", "day"])


def compare_wet_and_dry_pace(warehouse: Warehouse) -> DataFrame:
    """Return each circuit's race pace and rain tyre usage on wet and dry race days."""
    compound_stats = (
        timed_laps(warehouse)
        .groupBy("session_id", "compound_id")
        .agg(
            F.expr("count(*) AS laps"),
            F.expr("sum(CAST(lap_time_ms AS double)) AS total"),
        )
    )
    rain_tyre_laps = F.when(
        F.col("compound").isin(*RAIN_COMPOUNDS), F.col("laps")
    ).otherwise(0)
    return (
        with_name(compound_stats, warehouse, "compound")
        .join(
            read_sessions_with_type(warehouse).filter(F.col("session_type") == RACE),
            "session_id",
        )
        .join(aggregate_race_day_weather(warehouse), "race_id")
        .filter("circuit_id IS NOT NULL AND rain_mm IS NOT NULL")
        .groupBy("circuit_id", (F.col("rain_mm") >= WET_THRESHOLD_MM).alias("is_wet"))
        .agg(
            F.count_distinct("race_id").alias("race_count"),
            F.sum("laps").alias("lap_count"),
            F.expr("sum(total) / sum(laps) AS avg_lap_time_ms"),
            F.sum(rain_tyre_laps).alias("rain_tyre_laps"),
        )
    )
