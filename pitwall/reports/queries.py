"""Entry points for querying reports and chart tables from the warehouse in a data directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.relational import union_all
from pitwall.reports import charts, exports, pace, standings, temperature
from pitwall.runtime.scratch import new_scratch_folder, stage
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import ROUND_KEY

# The column that each chart plots.
PLOTTED_COLUMNS = {
    "pace_ranking": "avg_lap_time_sec",
    "temp_vs_lap": "avg_lap_time_sec",
    "compound_share": "lap_count",
    "top_movers": "positions_gained",
    "lap_progression": "lap_time_sec",
}


def avg_lap_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's mean, fastest and slowest lap time per race weekend."""
    return pace.avg_lap_times(Warehouse.open(spark, data_dir))


def tyre_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pace and usage statistics for each tyre compound."""
    return pace.tyre_performance(Warehouse.open(spark, data_dir))


def grid_vs_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions gained or lost for each race result."""
    return standings.grid_vs_finish(Warehouse.open(spark, data_dir))


def driver_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's career totals."""
    return standings.driver_statistics(Warehouse.open(spark, data_dir))


def constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constructor's totals across all seasons."""
    return standings.constructor_standings(Warehouse.open(spark, data_dir))


def temp_vs_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's mean air temperature and mean lap time."""
    return temperature.temp_vs_lap(Warehouse.open(spark, data_dir))


def temp_lap_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between air temperature and lap time for each series."""
    warehouse = Warehouse.open(spark, data_dir)
    return temperature.temp_lap_correlation(
        warehouse, temperature.temp_vs_lap(warehouse)
    )


def temp_lap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature chart's regression line for each series."""
    return temperature.temp_lap_trend(temp_vs_lap(spark, data_dir))


def track_temp_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each circuit's lap time trend, in seconds per degree of track temperature."""
    return temperature.track_temp_trend(Warehouse.open(spark, data_dir))


def compound_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each compound's share of laps for the tyre chart."""
    return charts.compound_share(Warehouse.open(spark, data_dir))


def top_movers(
    spark: SparkSession, data_dir: str, num_bars: int = charts.TOP_MOVERS
) -> DataFrame:
    """Return the largest position gains and losses in each series."""
    return charts.top_movers(grid_vs_finish(spark, data_dir), num_bars).select(
        *ROUND_KEY,
        "driver_id",
        "driver_code",
        "grid",
        "position",
        "positions_gained",
        "bar_order",
    )


def movement_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each season's results in five position change bands, from major gain to major loss."""
    return charts.movement_bands(grid_vs_finish(spark, data_dir))


def movement_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar chart's axis and value labels for each race result."""
    labelled_df = charts.with_movement_texts(grid_vs_finish(spark, data_dir))
    return labelled_df.select(*ROUND_KEY, "driver_id", "axis_label", "value_label")


def pace_ranking(
    spark: SparkSession, data_dir: str, race: tuple[int, int] | None = None
) -> DataFrame:
    """Rank drivers by mean lap time in `race` (season, round), by default each series' first."""
    return charts.pace_ranking(stage(avg_lap_times(spark, data_dir)), race)


def fastest_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two fastest drivers in each series' first race with lap times."""
    return charts.fastest_pair(avg_lap_times(spark, data_dir))


def lap_progression(
    spark: SparkSession,
    data_dir: str,
    race: tuple[int, int] | None = None,
    codes: Collection[str] | None = None,
) -> DataFrame:
    """Return per-lap times for driver `codes` in `race`, by default each series' fastest pair."""
    if (race is None) != (codes is None):
        raise ValueError("Give both the race and the driver codes, or neither.")
    warehouse = Warehouse.open(spark, data_dir)
    if race is None:
        totals = stage(pace.lap_totals(warehouse, ["session_id", "driver_id"]))
        fastest_pair_df = charts.fastest_pair(pace.avg_lap_times(warehouse, totals))
        return charts.lap_progression(warehouse, fastest_pair_df, totals)
    return charts.lap_progression(
        warehouse, charts.select_drivers(warehouse, race, codes)
    )


def export_reports(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the six reports as CSV and return column statistics for the written data."""
    warehouse = Warehouse.open(spark, data_dir)
    reports, _ = exports.compute_reports(warehouse)
    exported = exports.write_reports(
        warehouse, reports, folder or new_scratch_folder(spark, "reports")
    )
    return union_all(_describe_columns(name, exported[name]) for name in reports)


def export_chart_tables(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the five chart tables and return summary statistics for the written data."""
    warehouse = Warehouse.open(spark, data_dir)
    staged = exports.compute_reports(warehouse, exports.CHARTED_REPORTS)
    exported = exports.write_charts(
        warehouse, *staged, folder or new_scratch_folder(spark, "charts")
    )
    return union_all(
        exported[chart]
        .selectExpr(f"CAST({value_col} AS double) AS value")
        .selectExpr(
            f"'{chart}' AS chart",
            "count(*) AS row_count",
            "min(value) AS min_value",
            "max(value) AS max_value",
            "sum(value) AS total_value",
        )
        for chart, value_col in PLOTTED_COLUMNS.items()
    )


def _describe_columns(report_name: str, df: DataFrame) -> DataFrame:
    """Compute each column's row count, non-empty count and total string length in one pass."""
    metrics_sql = ", ".join(
        (
            f"'{name}', count(*), count_if({name} != ''), coalesce(sum(length({name})), 0)"
            if dtype == "string"
            else f"'{name}', count(*), count({name}), NULL"
        )
        for name, dtype in df.dtypes
    )
    stats_df = df.selectExpr(
        f"stack({len(df.columns)}, {metrics_sql})"
        " AS (column_name, row_count, filled_count, text_length)"
    )
    return stats_df.selectExpr(f"'{report_name}' AS report", "*")
