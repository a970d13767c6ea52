"""Lap anomaly scoring to detect incidents and timing faults."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.relational import skew_join
from pitwall.runtime.scratch import stage
from pitwall.warehouse.lookups import read_sessions_with_race
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import LAP_TIMES

# Laps that deviate by at least this many standard deviations are flagged.
ANOMALY_THRESHOLD = 5.0
# Weight, in laps, of the prior from comparable sessions in each session's baseline.
PRIOR_LAPS = 1
# A gap of this size between the sector sum and the lap time counts as one standard deviation.
SECTOR_SUM_TOLERANCE_MS = 5

# Per-lap metrics, as name -> (SQL expression, minimum standard deviation).
_MEASURES = {
    "pace": ("ln(if(time_ms < 1, 1, time_ms))", 0.015),
    "sector1": ("try_divide(sector1_ms, time_ms)", 0.008),
    "sector2": ("try_divide(sector2_ms, time_ms)", 0.008),
    "sector3": ("try_divide(sector3_ms, time_ms)", 0.008),
}
# Bin width of each session's log lap time histogram, about 2%.
_BIN_WIDTH = 0.02


def score_laps(warehouse: Warehouse, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Compute an `anomaly_score` for every lap and classify flagged laps in `finding`.

    Baselines for pace and for each sector's share of the lap are estimated from the session's
    interquartile range to exclude outliers. The score is the largest deviation from them. Findings
    are 'slow_lap', 'fast_lap', 'sector_pattern' for time lost in a single sector, and
    'timing_fault' for sectors that do not sum to the lap time.

    A lap with a null time is always flagged. If all three sector times are present, it is a
    'timing_fault' and is scored on their sum; otherwise it is 'untimed'.
    """
    sector_sum = F.expr("double(sector1_ms) + sector2_ms + sector3_ms")
    laps = (
        warehouse.read(LAP_TIMES)
        .withColumn("time_ms", F.coalesce("lap_time_ms", sector_sum))
        .withColumns({name: F.expr(expr) for name, (expr, _) in _MEASURES.items()})
    )
    sector_score = F.greatest(
        *(F.abs(_z_score(name)) for name in _MEASURES if name != "pace")
    )
    mismatch = F.abs(F.col("lap_time_ms") - sector_sum) / SECTOR_SUM_TOLERANCE_MS
    baselines = stage(_session_baselines(laps.filter("time_ms IS NOT NULL")))
    scored = laps.join(
        stage(_shrink_baselines(warehouse, baselines)), "session_id", "left"
    ).withColumns(
        {
            "pace_score": _z_score("pace"),
            "sector_score": sector_score,
            "timing_score": F.when(F.col("lap_time_ms").isNull(), threshold).otherwise(
                mismatch
            ),
        }
    )
    finding = (
        F.when(F.col("time_ms").isNull(), "untimed")
        .when(F.col("timing_score") >= threshold, "timing_fault")
        .when(F.col("pace_score") >= threshold, "slow_lap")
        .when(F.col("pace_score") <= -threshold, "fast_lap")
        .when(F.col("sector_score") >= threshold, "sector_pattern")
    )
    return scored.select(
        "lap_id",
        "session_id",
        "driver_id",
        "lap_number",
        "lap_time_ms",
        F.expr("exp(pace_centre) AS typical_ms"),
        "pace_score",
        "sector_score",
        "timing_score",
        F.expr(
            "greatest(abs(pace_score), sector_score, timing_score, 0) AS anomaly_score"
        ),
        finding.isNotNull().alias("is_anomaly"),
        finding.alias("finding"),
    )


def _session_baselines(laps: DataFrame) -> DataFrame:
    """Compute each metric's mean and standard deviation over a session's interquartile bins."""
    moments, baseline_exprs = [], []
    for name in _MEASURES:
        moments += [
            f"sum({name} * {name}) AS {name}_squares",
            f"sum({name}) AS {name}_total",
        ]
        moments += [f"nullif(count({name}), 0) AS {name}_count"]
        variance = (
            f"sum({name}_squares) / sum({name}_count) - {name}_centre * {name}_centre"
        )
        baseline_exprs += [f"sum({name}_total) / sum({name}_count) AS {name}_centre"]
        baseline_exprs += [f"sqrt(greatest({variance}, 0)) AS {name}_spread"]
    pace_bin = F.floor(F.col("pace") / _BIN_WIDTH).alias("band")
    session_window = Window.partitionBy("session_id")
    return (
        laps.groupBy("session_id", pace_bin)
        .agg(F.count("*").alias("in_band"), *map(F.expr, moments))
        .withColumn("up_to_band", F.sum("in_band").over(session_window.orderBy("band")))
        .withColumn("laps", F.sum("in_band").over(session_window))
        .filter("4 * up_to_band > laps AND 4 * (up_to_band - in_band) < 3 * laps")
        .groupBy("session_id", "laps")
        .agg(*map(F.expr, baseline_exprs))
    )


def _shrink_baselines(warehouse: Warehouse, baselines: DataFrame) -> DataFrame:
    """Shrink each session's baselines toward the mean for its series, circuit and session type."""
    stat_cols = [
        f"{name}_{stat}" for name in _MEASURES for stat in ("centre", "spread")
    ]
    group_key = ["series_id", "circuit_id", "session_type"]
    sessions = baselines.join(
        read_sessions_with_race(warehouse).select("session_id", *group_key),
        "session_id",
        "left",
    )
    means = (
        f"sum(laps * {x}) / sum(if({x} IS NULL, NULL, laps)) AS {x}" for x in stat_cols
    )
    priors = sessions.groupBy(*group_key).agg(
        F.struct(*map(F.expr, means)).alias("usual")
    )
    shrinkage = f"(laps * {{0}} + {PRIOR_LAPS} * usual.{{0}}) / (laps + {PRIOR_LAPS})"
    return skew_join(sessions, priors, group_key, "left").selectExpr(
        "session_id",
        *(f"coalesce({shrinkage.format(x)}, {x}, usual.{x}) AS {x}" for x in stat_cols),
    )


def _z_score(name: str) -> Column:
    min_stddev = _MEASURES[name][1]
    return F.expr(f"({name} - {name}_centre) / greatest({name}_spread, {min_stddev})")
