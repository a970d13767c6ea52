"""Match each lap to its tyre stint."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.sources.timing_feed import CAR_KEY


def stints_by_car(stints: DataFrame) -> DataFrame:
    """Collect each car's `stints` into an array in feed order.

    A car has only a few stints, and they all come from the same response.
    """
    detail_cols = [
        name for name in stints.columns if name not in (*CAR_KEY, "response_id", "pos")
    ]
    return stints.groupBy(*CAR_KEY).agg(
        F.sort_array(F.collect_list(F.struct("pos", *detail_cols))).alias("stints")
    )


def covering_stint(lap_expr: str) -> Column:
    """Return the first element of `stints` whose lap range contains `lap_expr`, or null."""
    return F.expr(
        f"get(filter(stints, one -> {lap_expr} BETWEEN one.lap_start AND one.lap_end), 0)"
    )


def with_tyres(laps: DataFrame) -> DataFrame:
    """Replace each lap's `stints` array with the first `stint` that covers the lap.

    Searching the array instead of using a range join guarantees one row per lap even when stints
    overlap. `fresh_tyre` is 1 for every lap of a stint that started on new tyres.
    """
    return (
        laps.withColumn("stint", covering_stint("lap_number"))
        .withColumn("fresh_tyre", F.expr("CAST(stint.tyre_age <=> 0 AS bigint)"))
        .drop("stints")
    )
