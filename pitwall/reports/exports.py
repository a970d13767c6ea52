"""Export the reports as CSV and the chart tables as Parquet."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.reports import charts, pace, standings, temperature
from pitwall.runtime.concurrency import map_concurrently, run_concurrently
from pitwall.runtime.scratch import scratch_scope, stage
from pitwall.warehouse.rollups import Totals
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import ROUND_KEY

REPORTS: Mapping[str, Callable[[Warehouse], DataFrame]] = {
    "avg_lap_times": pace.avg_lap_times,
    "grid_vs_finish": standings.grid_vs_finish,
    "tyre_performance": pace.tyre_performance,
    "temp_vs_lap": temperature.temp_vs_lap,
    "driver_statistics": standings.driver_statistics,
    "constructor_standings": standings.constructor_standings,
}
CHARTED_REPORTS = ("avg_lap_times", "grid_vs_finish", "temp_vs_lap")

# RFC 4180 quoting with whitespace preserved. An explicit line separator stops the reader from
# normalizing line breaks inside quoted fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# By default the reader also parses quoted empty strings as null. Setting nullValue to a Unicode
# noncharacter, which never occurs in real text, prevents that.
_SENTINEL_CHAR = chr(0xFFFF)


def publish(
    warehouse: Warehouse,
    output_dir: str,
    with_charts: bool = True,
    kept: Totals | None = None,
) -> None:
    """Overwrite the reports in `output_dir`/reports and the chart tables in `output_dir`/charts.

    Laps are read twice: a full scan for aggregation, and a subset for the lap progression chart.
    If `kept` provides the rollups persisted between runs, the full scan and the weather scan are
    skipped.
    """
    with scratch_scope(warehouse.spark):
        reports, totals = compute_reports(warehouse, kept=kept)
        exports = [partial(write_reports, warehouse, reports, f"{output_dir}/reports")]
        if with_charts:
            exports += [
                partial(
                    write_charts, warehouse, reports, totals, f"{output_dir}/charts"
                )
            ]
        run_concurrently(warehouse.spark, *exports)


def compute_reports(
    warehouse: Warehouse, names: Iterable[str] = REPORTS, kept: Totals | None = None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Stage the named reports and the lap totals to avoid rescanning the fact tables downstream."""
    totals = kept.laps.filter("laps > 0") if kept else stage(pace.lap_totals(warehouse))
    report_args = {
        "avg_lap_times": [totals],
        "tyre_performance": [totals],
        "temp_vs_lap": [totals, kept and kept.weather],
    }

    def stage_report(name: str) -> tuple[str, DataFrame]:
        return name, stage(REPORTS[name](warehouse, *report_args.get(name, [])))

    return dict(map_concurrently(warehouse.spark, stage_report, names)), totals


def write_reports(
    warehouse: Warehouse, reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write the reports and the temperature correlation as CSV, then read them back."""
    correlation_df = temperature.temp_lap_correlation(warehouse, reports["temp_vs_lap"])
    tables = {**reports, "temp_lap_correlation": correlation_df}
    points_desc = F.desc_nulls_last("total_points")
    sort_keys = {
        "avg_lap_times": [*ROUND_KEY, "avg_lap_time_ms", "driver_id"],
        "grid_vs_finish": [*ROUND_KEY, "position", "driver_id"],
        "tyre_performance": ["avg_lap_time_ms", "compound_id"],
        "temp_vs_lap": [*ROUND_KEY, "race_id"],
        "driver_statistics": ["series_id", points_desc, "driver_id"],
        "constructor_standings": ["series_id", points_desc, "constructor_id"],
        "temp_lap_correlation": ["series_id"],
    }

    def export_report(name: str) -> tuple[str, DataFrame]:
        write_csv(tables[name], f"{folder}/{name}", sort_keys[name])
        return name, read_csv(warehouse.spark, f"{folder}/{name}", tables[name].schema)

    return dict(map_concurrently(warehouse.spark, export_report, tables))


def write_charts(
    warehouse: Warehouse,
    reports: Mapping[str, DataFrame],
    totals: DataFrame,
    folder: str,
) -> dict[str, DataFrame]:
    """Write the five chart tables as Parquet, then read them back."""
    lap_times_df, grid_vs_finish_df, temp_vs_lap_df = (
        reports[name] for name in CHARTED_REPORTS
    )
    fastest_pair_df = charts.fastest_pair(lap_times_df)
    builders = {
        "pace_ranking": lambda: charts.pace_ranking(lap_times_df),
        "temp_vs_lap": lambda: temperature.with_fits(warehouse, temp_vs_lap_df),
        "compound_share": lambda: charts.compound_share(warehouse, totals),
        "top_movers": lambda: charts.with_movement_texts(
            charts.top_movers(grid_vs_finish_df)
        ),
        "lap_progression": lambda: charts.lap_progression(
            warehouse, fastest_pair_df, totals
        ),
    }

    def export_chart(name: str) -> tuple[str, DataFrame]:
        df = builders[name]()
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return name, warehouse.spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    return dict(map_concurrently(warehouse.spark, export_chart, builders))


def write_csv(df: DataFrame, path: str, order_by: Sequence[Column | str]) -> None:
    """Overwrite the CSV export at `path`, sorted by `order_by` across part files in name order."""
    df.orderBy(*order_by).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export back losslessly."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_SENTINEL_CHAR
    )
    return reader.csv(path)
