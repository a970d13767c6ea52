"""Chart datasets derived from the reports."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.labels import (
    RACE,
    axis_label,
    classify_position_change,
    value_label,
)
from pitwall.operators.ranking import with_row_number
from pitwall.operators.relational import skew_join, first_per_key
from pitwall.reports.pace import lap_totals
from pitwall.warehouse.facts import read_facts_for_parents
from pitwall.warehouse.lookups import read_sessions_with_race, with_name
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import DRIVERS, LAP_TIMES, RACES, ROUND_KEY

# Target number of bars in the top movers chart. Gains and losses each get just over half.
TOP_MOVERS = 15

_RESULT_ORDER = ("season", "round", "position", "driver_id")


def compound_share(warehouse: Warehouse, totals: DataFrame | None = None) -> DataFrame:
    """Return each compound's percentage of all timed laps and its rank by lap count."""
    counts = lap_totals(warehouse, ["compound_id"], totals).withColumnRenamed(
        "laps", "lap_count"
    )
    # Unpartitioned windows are safe here: there is only one row per compound in the lookup table.
    rank_window = Window.orderBy(F.desc("lap_count"), "compound_id")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return with_name(counts, warehouse, "compound", "inner").select(
        "compound_id",
        "compound",
        "lap_count",
        (100 * F.col("lap_count") / F.sum("lap_count").over(total_window)).alias(
            "share_pct"
        ),
        F.row_number().over(rank_window).cast("bigint").alias("share_rank"),
    )


def top_movers(movements: DataFrame, num_bars: int = TOP_MOVERS) -> DataFrame:
    """Return each series' largest gains and losses in `grid_vs_finish`, with their `bar_order`.

    A series with no position changes falls back to its first results. Gains, losses and unchanged
    positions are each limited to `num_bars` rows first, which keeps the window partitions small.
    """
    direction_keys = ["series_id", F.signum("positions_gained")]
    order_by = [F.abs("positions_gained").desc(), *_RESULT_ORDER]
    has_moved = F.col("positions_gained") != 0
    series_window = Window.partitionBy("series_id")
    rank = F.row_number().over(Window.partitionBy(*direction_keys).orderBy(*order_by))
    is_selected = F.when(has_moved, rank <= num_bars // 2 + 1).otherwise(
        ~F.bool_or(has_moved).over(series_window)
    )
    bar_order = F.row_number().over(
        series_window.orderBy("positions_gained", *_RESULT_ORDER)
    )
    return (
        first_per_key(movements, direction_keys, order_by, keep=num_bars)
        .withColumn("chosen", is_selected)
        .filter("chosen")
        .select(*movements.columns, bar_order.cast("bigint").alias("bar_order"))
    )


def with_movement_texts(movements: DataFrame) -> DataFrame:
    """Add the `band`, `axis_label` and `value_label` columns to `grid_vs_finish` rows."""
    return movements.withColumns(
        {
            "band": classify_position_change("positions_gained"),
            "axis_label": axis_label("driver_code", "constructor", "race_name"),
            "value_label": value_label("positions_gained", "grid", "position"),
        }
    )


def movement_bands(movements: DataFrame) -> DataFrame:
    """Count `grid_vs_finish` rows and sum their positions gained by series, season and band."""
    band = classify_position_change("positions_gained").alias("band")
    return movements.groupBy("series_id", "season", band).agg(
        F.count("*").alias("result_count"),
        F.sum("positions_gained").alias("net_positions"),
    )


def pace_ranking(
    lap_report: DataFrame, race: tuple[int, int] | None = None
) -> DataFrame:
    """Rank the rows for each series' pace chart, from a stored or staged `avg_lap_times`.

    The chart compares the drivers in one `race` (season, round), by default the series' earliest.
    A series with a single driver code has no drivers to compare, so it shows every race instead.
    """
    has_single_code = (
        "count(driver_code) IN (0, count(*)) AND min(driver_code) <=> max(driver_code)"
    )
    series_layouts = lap_report.groupBy("series_id").agg(
        F.expr(f"if({has_single_code}, 'by_race', 'by_driver') AS layout"),
        F.expr("min(struct(season, round)) AS earliest"),
    )
    season, round_ = race or (F.col("earliest.season"), F.col("earliest.round"))
    chart_rows = skew_join(lap_report, series_layouts, ["series_id"]).filter(
        (F.col("layout") == "by_race")
        | ((F.col("season") == season) & (F.col("round") == round_))
    )
    ranked = with_row_number(
        chart_rows.withColumn("whole_ms", F.floor("avg_lap_time_ms")),
        "bar_order",
        group=["series_id"],
        by=["season", "round", "whole_ms"],
        then_by=["avg_lap_time_ms", "driver_id"],
    )
    return ranked.select(
        *ROUND_KEY,
        "driver_id",
        "driver_code",
        "layout",
        "bar_order",
        "avg_lap_time_sec",
        "fastest_lap_sec",
        "lap_count",
    )


def fastest_pair(lap_report: DataFrame) -> DataFrame:
    """Return the two fastest `avg_lap_times` rows of each series' earliest race, if it has two."""
    order_by = ["season", "round", "avg_lap_time_ms", "driver_id"]
    race_window = Window.partitionBy(*ROUND_KEY)
    pairs = (
        first_per_key(lap_report, ["series_id"], order_by, keep=2)
        .withColumn(
            "pace_rank",
            F.row_number().over(race_window.orderBy(*order_by)).cast("bigint"),
        )
        .withColumn("drivers", F.count("*").over(race_window))
        .filter("drivers = 2")
    )
    return pairs.select(
        "series_id",
        "pace_rank",
        "season",
        "round",
        "driver_id",
        "driver_code",
        "avg_lap_time_ms",
    )


def select_drivers(
    warehouse: Warehouse, race: tuple[int, int], codes: Collection[str]
) -> DataFrame:
    """Build a `lap_progression` selection of driver `codes` in each series' `race` (season, round)."""
    season, round_ = race
    return (
        warehouse.read(RACES)
        .filter((F.col("season") == season) & (F.col("round") == round_))
        .select(
            *ROUND_KEY,
            F.explode(F.lit(list(codes)).cast("array<string>")).alias("driver_code"),
        )
    )


def lap_progression(
    warehouse: Warehouse, selection: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Return the timed race laps for the rounds and driver codes in `selection`.

    Codes are resolved to driver ids within each session first, so only matching laps are fetched.
    """
    sessions = read_sessions_with_race(warehouse).filter(F.col("session_type") == RACE)
    codes = selection.groupBy(*ROUND_KEY).agg(
        F.collect_set("driver_code").alias("codes")
    )
    session_drivers = (
        lap_totals(warehouse, ["session_id", "driver_id"], totals)
        .join(
            sessions.select("session_id", *ROUND_KEY).join(codes, list(ROUND_KEY)),
            "session_id",
        )
        .join(warehouse.read(DRIVERS).select("driver_id", "code"), "driver_id")
        .filter("array_contains(codes, code)")
        .select("session_id", "driver_id", *ROUND_KEY, "code")
    )
    return (
        read_facts_for_parents(warehouse, LAP_TIMES, session_drivers)
        .filter("lap_time_ms IS NOT NULL")
        .selectExpr(
            "lap_id",
            *ROUND_KEY,
            "code AS driver_code",
            "lap_number",
            "lap_time_ms",
            "lap_time_ms / 1000 AS lap_time_sec",
        )
    )
