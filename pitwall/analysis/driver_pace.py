"""Driver pace metrics: qualifying versus race pace, ideal laps and outlier-filtered averages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.labels import QUALIFYING, RACE
from pitwall.operators.ranking import medians, with_rank
from pitwall.operators.relational import skew_join
from pitwall.runtime.scratch import stage
from pitwall.warehouse.lookups import with_name
from pitwall.warehouse.maintenance import deduplicate_laps
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import LAP_TIMES, RACE_RESULTS, RACE_SESSIONS

# Maximum representative lap time, as a percentage of the session median.
REPRESENTATIVE_PERCENT = 107

_SECTORS = ("sector1_ms", "sector2_ms", "sector3_ms")


def compare_qualifying_and_race_pace(warehouse: Warehouse) -> DataFrame:
    """Rank each race's drivers by best qualifying lap and by median race lap, and join results."""
    entry_key = ["race_id", "driver_id"]
    laps = deduplicate_laps(warehouse.read(LAP_TIMES)).join(
        warehouse.read(RACE_SESSIONS), "session_id"
    )
    # Spark's median buffers a count per distinct value; cardinality per driver and race is low.
    pace_stats = stage(
        with_name(laps, warehouse, "session_type")
        .filter(
            F.col("session_type").isin(QUALIFYING, RACE)
            & F.col("lap_time_ms").isNotNull()
        )
        .groupBy(*entry_key)
        .agg(
            F.min(_lap_time_for_session(QUALIFYING)).alias("best_qualifying_ms"),
            F.median(_lap_time_for_session(RACE)).alias("median_race_ms"),
        )
    )
    ranked = with_rank(
        pace_stats, "qualifying_rank", ["race_id"], ["best_qualifying_ms"]
    )
    ranked = with_rank(ranked, "race_pace_rank", ["race_id"], ["median_race_ms"])
    results = (
        warehouse.read(RACE_RESULTS)
        .groupBy(*entry_key)
        .agg(
            *(F.min_by(name, "result_id").alias(name) for name in ("grid", "position"))
        )
    )
    return ranked.join(results, entry_key, "left").select(
        *pace_stats.columns, "qualifying_rank", "race_pace_rank", "grid", "position"
    )


def compute_ideal_laps(laps: DataFrame) -> DataFrame:
    """Sum the best sector times to get the theoretical best lap per driver and per session."""
    driver_bests = laps.groupBy("session_id", "driver_id").agg(
        *(F.min(name).alias(name) for name in ("lap_time_ms", *_SECTORS))
    )
    session_bests = driver_bests.groupBy("session_id").agg(
        F.min("lap_time_ms").alias("session_best_ms"),
        F.expr(" + ".join(f"min({sector})" for sector in _SECTORS)).alias(
            "session_ideal_ms"
        ),
    )
    return skew_join(driver_bests, session_bests, ["session_id"]).selectExpr(
        "session_id",
        "driver_id",
        "lap_time_ms AS best_lap_ms",
        f"{' + '.join(_SECTORS)} AS ideal_lap_ms",
        "best_lap_ms - ideal_lap_ms AS time_left_ms",
        "session_ideal_ms",
        "best_lap_ms - session_best_ms AS gap_to_best_ms",
    )


def representative_pace(
    laps: DataFrame, percent: int = REPRESENTATIVE_PERCENT
) -> DataFrame:
    """Return each driver's mean and stddev for lap times up to `percent` of the session median."""
    timed_laps = deduplicate_laps(laps).filter("lap_time_ms IS NOT NULL")
    representative_time = F.expr(
        f"if(100D * lap_time_ms <= {percent}D * lower_median, lap_time_ms, NULL)"
    )
    return (
        skew_join(
            timed_laps,
            medians(timed_laps, ["session_id"], "lap_time_ms"),
            ["session_id"],
        )
        .groupBy(
            "session_id", "driver_id", F.col("lower_median").alias("session_median_ms")
        )
        .agg(
            F.count(representative_time).alias("kept_laps"),
            F.count_if(representative_time.isNull()).alias("slow_laps"),
            F.avg(representative_time).alias("avg_lap_time_ms"),
            F.stddev_samp(representative_time).alias("stddev_ms"),
        )
    )


def _lap_time_for_session(session_type: str) -> Column:
    return F.when(F.col("session_type") == session_type, F.col("lap_time_ms"))
