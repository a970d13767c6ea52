"""Entry points for the loads and their planning steps. Writes go to a copy of the data directory."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.dates import format_date_key, weekend_window
from pitwall.operators.relational import union_all
from pitwall.plans import cursors, deliveries
from pitwall.plans.budget import DEFAULT_ROW_CAP, allocate_to_runs
from pitwall.plans.laps import LapLoad
from pitwall.plans.load import FeedLoad
from pitwall.plans.results import ResultsLoad
from pitwall.plans.weather import WeatherLoad
from pitwall.quality.completeness import race_overview
from pitwall.reports import lap_report, standings
from pitwall.runtime.concurrency import map_concurrently, run_concurrently
from pitwall.runtime.scratch import new_scratch_folder, scratch_scope, stage
from pitwall.sources import results_feed, timing_feed
from pitwall.sources.landing import write_landing
from pitwall.sources.manifest import TrackedFeeds
from pitwall.sources.responses import Feeds
from pitwall.warehouse.facts import read_facts_since, compute_session_totals
from pitwall.warehouse.lookups import read_sessions_with_race, with_driver_key
from pitwall.warehouse.rollups import LAP_ROLLUP
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    CIRCUITS,
    LAP_REPORT,
    LAP_TIMES,
    PROGRESS_LOG,
    RACES,
    ROUND_KEY,
)


def load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cursor positions for each series."""
    return cursors.latest(Warehouse.open(spark, data_dir).read(PROGRESS_LOG))


def pending_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rounds after each cursor, numbered in load order."""
    warehouse = Warehouse.open(spark, data_dir)
    responses = Feeds.open(spark, data_dir).racing.current()
    rounds_by_source = {
        ResultsLoad.source: results_feed.calendar(responses),
        LapLoad.source: timing_feed.meetings(responses),
        WeatherLoad.source: warehouse.read(RACES),
    }
    pending = union_all(
        cursors.pending(rounds, warehouse.read(PROGRESS_LOG), source).select(
            "series_id", F.lit(source).alias("source"), "season", "round"
        )
        for source, rounds in rounds_by_source.items()
    )
    # After `distinct`, each window partition has only one row per round in the series' calendar.
    window = Window.partitionBy(*cursors.CURSOR_KEY).orderBy("season", "round")
    return pending.distinct().withColumn(
        "load_order", F.row_number().over(window).cast("bigint")
    )


def weekend_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's formatted date and the date range of its weather request."""
    date_cols = {
        "race_day": format_date_key("race_date"),
        **weekend_window("race_date"),
    }
    return (
        Warehouse.open(spark, data_dir)
        .read(RACES)
        .withColumns(date_cols)
        .select("race_id", *date_cols)
    )


def weather_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather request or skip reason for each pending race."""
    return WeatherLoad(
        Warehouse.open(spark, data_dir), Feeds.open(spark, data_dir)
    ).targets


def backfill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill coordinates needed for pending weather requests and return the full circuits table."""
    warehouse = Warehouse.open(spark, data_dir).working_copy(
        [PROGRESS_LOG, CIRCUITS, RACES]
    )
    load = WeatherLoad(warehouse, Feeds.open(spark, data_dir))
    load.write_coordinates()
    return warehouse.read(CIRCUITS).join(
        load.circuits.select("circuit_id", "action"), "circuit_id"
    )


def load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending races and results, and return the inserted results."""
    return _load(ResultsLoad, *_prepare_workspace(spark, data_dir, ResultsLoad))


def load_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending sessions and laps, and return the inserted laps."""
    return _load(LapLoad, *_prepare_workspace(spark, data_dir, LapLoad))


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weather for the pending races, and return the inserted hourly observations."""
    return _load(WeatherLoad, *_prepare_workspace(spark, data_dir, WeatherLoad))


def load_results_capped(
    spark: SparkSession, data_dir: str, row_cap: int = DEFAULT_ROW_CAP, runs: int = 3
) -> DataFrame:
    """Load results in several row-capped runs, and return the inserted rows with their run number."""
    warehouse, feeds = _prepare_workspace(spark, data_dir, ResultsLoad)
    return union_all(
        _load(ResultsLoad, warehouse, feeds, row_cap).selectExpr(
            "*", f"{run_number}L AS run_number"
        )
        for run_number in range(1, runs + 1)
    )


def resume_lap_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from two interrupted lap loads and return the lap totals per session.

    The first attempt stops before writing laps, and the second before committing the cursor.
    """
    warehouse, feeds = _prepare_workspace(spark, data_dir, LapLoad)
    with scratch_scope(spark):
        LapLoad(warehouse, feeds).write_dimensions()
    with scratch_scope(spark):
        retry = LapLoad(warehouse, feeds)
        retry.write_dimensions()
        retry.write_facts(retry.backlog(retry.offered(), retry.stored()))
    with scratch_scope(spark):
        LapLoad(warehouse, feeds).run()
    return compute_session_totals(warehouse)


def standings_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending results, and return each driver's points and rank before and after."""
    warehouse, feeds = _prepare_workspace(spark, data_dir, ResultsLoad)
    stats_before = standings.driver_statistics(warehouse)
    with scratch_scope(spark):
        ResultsLoad(warehouse, feeds).run()
    return standings.rank_changes(warehouse, stats_before)


def update_lap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the lap report, load and merge the pending laps, and return the upserted report rows."""
    warehouse, feeds = _prepare_workspace(spark, data_dir, LapLoad)
    last_lap_id = warehouse.highest_id(LAP_TIMES)
    lap_report.create(warehouse)
    counts_before = warehouse.read(LAP_REPORT).selectExpr(
        *LAP_REPORT.key, "lap_count AS laps_before"
    )
    with scratch_scope(spark):
        LapLoad(warehouse, feeds).run()
        lap_report.merge_laps_after(warehouse, last_lap_id)
    return (
        with_driver_key(warehouse.read(LAP_REPORT), warehouse)
        .join(counts_before, LAP_REPORT.key, "left")
        .withColumn("added_laps", F.expr("lap_count - coalesce(laps_before, 0)"))
        .filter("added_laps > 0")
        .selectExpr(
            *ROUND_KEY,
            "api_driver_id",
            "if(laps_before IS NULL, 'inserted', 'updated') AS action",
            "added_laps",
            "lap_count",
            "avg_lap_time_ms",
            "fastest_lap_ms",
            "slowest_lap_ms",
        )
    )


def update_lap_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lap rollup, load pending laps, update it incrementally, and return session metrics.

    The counts include laps with a null lap time.
    """
    warehouse, feeds = _prepare_workspace(spark, data_dir, LapLoad)
    counts_before = LAP_ROLLUP.update(warehouse).selectExpr(
        "session_id", "row_count AS laps_before"
    )
    with scratch_scope(spark):
        LapLoad(warehouse, feeds).run()
    return (
        union_all([LAP_ROLLUP.update(warehouse), counts_before])
        .join(read_sessions_with_race(warehouse), "session_id")
        .groupBy(*ROUND_KEY, "session_type")
        .agg(
            F.expr("sum(row_count) - coalesce(sum(laps_before), 0) AS added_laps"),
            F.expr("sum(row_count) AS lap_count"),
            F.expr("try_divide(sum(total), sum(laps)) AS avg_lap_time_ms"),
            F.expr("min(fastest) AS fastest_lap_ms"),
            F.expr("max(slowest) AS slowest_lap_ms"),
        )
    )


def refresh_new_deliveries(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[str] = ("2024-01-01", "2024-07-01"),
) -> DataFrame:
    """Land the responses in batches split at the fetch-time `cutoffs`, refreshing after each batch.

    Returns the delivery metrics, load metrics and cursor position for each run, series and feed.
    """
    source = Warehouse.open(spark, data_dir)
    warehouse_dir = source.working_copy().root
    landing_dir = new_scratch_folder(spark, "landing")
    output_dir = new_scratch_folder(spark, "published")
    reports = []
    for run_number, batch in enumerate(
        deliveries.split_by_fetch_time(source, cutoffs), 1
    ):
        map_concurrently(
            spark, lambda responses: write_landing(responses, landing_dir), batch
        )
        report = stage(
            deliveries.refresh_and_report(spark, landing_dir, warehouse_dir, output_dir)
        )
        reports.append(report.selectExpr(f"{run_number}L AS run_number", "*"))
    return union_all(reports)


def _prepare_workspace(
    spark: SparkSession, data_dir: str, load_cls: type[FeedLoad]
) -> tuple[Warehouse, TrackedFeeds]:
    """Copy a load's tables to a scratch warehouse while updating its response manifests."""
    source = Warehouse.open(spark, data_dir)
    target = Warehouse(spark, new_scratch_folder(spark, "warehouse"))
    feeds = TrackedFeeds.open(data_dir, target, inherited=source)
    run_concurrently(
        spark,
        lambda: source.copy_to(target.root, load_cls.tables, arrange_facts=False),
        load_cls(target, feeds).consulted,
    )
    return target, feeds


def _load(
    load_cls: type[FeedLoad],
    warehouse: Warehouse,
    feeds: TrackedFeeds,
    row_cap: int | None = None,
) -> DataFrame:
    """Run a load and return the fact rows it inserted."""
    last_id = warehouse.highest_id(load_cls.table)
    with scratch_scope(warehouse.spark):
        load_cls(warehouse, feeds, row_cap=row_cap).run()
    return read_facts_since(warehouse, load_cls.table, last_id)
