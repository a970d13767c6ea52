"""Predict race lap times from features that do not depend on the race's own lap times."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.analysis.tyres import WET_THRESHOLD_MM, aggregate_race_day_weather
from pitwall.functions.labels import QUALIFYING, RACE
from pitwall.models.linear import FIRST_HOLDOUT_SEASON, fit_huber_regression
from pitwall.operators.ranking import medians
from pitwall.operators.relational import skew_join
from pitwall.reports.pace import timed_laps
from pitwall.runtime.scratch import stage, stage_with_metrics
from pitwall.warehouse.lookups import read_sessions_with_race, with_name
from pitwall.warehouse.store import Warehouse

# Default benchmark when no reference lap times are available.
FALLBACK_LAP_MS = 90_000

_COMPOUNDS = ("SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET")
_FEATURES = (
    "lap_number = 1",
    "ln(lap_number) / 3",
    "fresh_tyre = 1",
    *(f"compound = '{name}'" for name in _COMPOUNDS),
    *(f"qualifying_compound = '{name}'" for name in _COMPOUNDS),
    "tanh(20 * (qualifying_best - benchmark))",
    "tanh((track_temp - 35) / 30)",
    "tanh((air_c - 20) / 30)",
    f"rain_mm >= {WET_THRESHOLD_MM}",
    "borrowed_benchmark",
)


def predict_lap_times(
    warehouse: Warehouse,
    first_holdout_season: int = FIRST_HOLDOUT_SEASON,
    huber_scale: float = 0.03,
) -> DataFrame:
    """Compute `predicted_ms` for every timed race lap from `first_holdout_season` onwards.

    Each race has a benchmark time that accounts for the circuit and car class. A ridge regression
    trained on earlier seasons predicts a lap's offset from it using lap number, tyres, weather and
    the driver's qualifying. Holdout race times are never used, which prevents target leakage.

    All earlier laps are used for training. Huber loss caps the influence of laps whose relative
    error exceeds `huber_scale`, so race stoppages do not distort the fit.
    """
    sessions = read_sessions_with_race(warehouse).withColumn(
        "held_out", F.col("season") >= first_holdout_season
    )
    best_laps = stage(_known_best_laps(warehouse, sessions))
    qualifying = with_name(
        best_laps.filter("in_qualifying"), warehouse, "compound"
    ).selectExpr(
        "race_id",
        "driver_id",
        "ln(best_ms) AS qualifying_best",
        "compound AS qualifying_compound",
    )
    weather = aggregate_race_day_weather(warehouse).select(
        "race_id", "rain_mm", "air_c"
    )
    races = sessions.filter(F.col("session_type") == RACE).join(
        weather, "race_id", "left"
    )
    laps = (
        with_name(timed_laps(warehouse), warehouse, "compound")
        .join(stage(_with_benchmark(races, best_laps)), "session_id")
        .join(qualifying, ["race_id", "driver_id"], "left")
    )
    label = F.expr("ln(greatest(lap_time_ms, 1)) - benchmark")
    train_df = laps.filter("NOT held_out").withColumn("label", label)
    offset = fit_huber_regression(train_df, _FEATURES, ridge=1e-3, scale=huber_scale)
    predicted = F.exp(F.col("benchmark") + offset).alias("predicted_ms")
    return laps.filter("held_out").select("lap_id", "lap_time_ms", predicted)


def _known_best_laps(warehouse: Warehouse, sessions: DataFrame) -> DataFrame:
    """Return each driver's best lap in every qualifying and in every non-holdout race."""
    return (
        timed_laps(warehouse)
        .filter("lap_time_ms > 0")
        .groupBy("session_id", "driver_id", "compound_id")
        .agg(F.min("lap_time_ms").alias("best_ms"))
        .join(sessions, "session_id")
        .withColumn("in_qualifying", F.col("session_type") == QUALIFYING)
        .filter(f"in_qualifying OR (session_type = '{RACE}' AND NOT held_out)")
        .groupBy("race_id", "circuit_id", "driver_id", "in_qualifying")
        .agg(F.min(F.struct("best_ms", "compound_id")).alias("lap"))
        .select("race_id", "circuit_id", "driver_id", "in_qualifying", "lap.*")
    )


def _with_benchmark(races: DataFrame, best_laps: DataFrame) -> DataFrame:
    """Add the log median qualifying time, falling back to the circuit mean, then the global one."""
    session_medians = medians(
        best_laps, ["race_id", "circuit_id", "in_qualifying"], "best_ms"
    )
    log_medians, metrics = stage_with_metrics(
        session_medians.withColumn("level", F.log("median")),
        F.coalesce(F.avg("level"), F.lit(math.log(FALLBACK_LAP_MS))).alias("level"),
    )
    qualifying = log_medians.filter("in_qualifying").selectExpr(
        "race_id", "level AS own_level"
    )
    circuit_means = log_medians.groupBy("circuit_id").agg(
        F.avg("level").alias("circuit_level")
    )
    return skew_join(
        races.join(qualifying, "race_id", "left"), circuit_means, ["circuit_id"], "left"
    ).withColumns(
        {
            "benchmark": F.coalesce(
                "own_level", "circuit_level", F.lit(metrics["level"])
            ),
            "borrowed_benchmark": F.col("own_level").isNull(),
        }
    )
