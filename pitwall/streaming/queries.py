"""Queries that replay a data folder's history through the streaming jobs without modifying it."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.runtime.concurrency import run_concurrently
from pitwall.runtime.scratch import new_scratch_folder
from pitwall.sources.responses import Feeds
from pitwall.streaming import loads, monitors
from pitwall.streaming.streams import replay
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import FEED_RESPONSES, LAP_TIMES

DEFAULT_BATCHES = 3


def stream_load_results(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Load results in micro-batches and return the inserted rows."""
    return _replay_load(spark, data_dir, loads.ContinuousResultsLoad, batches)


def stream_load_laps(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Load laps in micro-batches and return the inserted rows."""
    return _replay_load(spark, data_dir, loads.ContinuousLapLoad, batches)


def stream_load_weather(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Load hourly weather in micro-batches and return the inserted rows."""
    return _replay_load(spark, data_dir, loads.ContinuousWeatherLoad, batches)


def stream_feed_health(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream the responses and return each endpoint's daily volume and failure counts."""
    responses = replay(Warehouse.open(spark, data_dir), FEED_RESPONSES, batches)
    output = Warehouse(spark, new_scratch_folder(spark, "monitor"))
    monitors.start_feed_health(
        responses, output, new_scratch_folder(spark, "stream")
    ).awaitTermination()
    return output.read(monitors.FEED_HEALTH)


def stream_lap_leaderboard(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream the laps and return each session's final timing board."""
    laps = replay(Warehouse.open(spark, data_dir), LAP_TIMES, batches)
    output = Warehouse(spark, new_scratch_folder(spark, "monitor"))
    monitors.start_timing_board(
        laps, output, new_scratch_folder(spark, "stream")
    ).awaitTermination()
    return monitors.read_timing_board(output)


def _replay_load(
    spark: SparkSession,
    data_dir: str,
    load_cls: type[loads.ContinuousLoad],
    batches: int,
) -> DataFrame:
    source = Warehouse.open(spark, data_dir)
    warehouse, stream_df = run_concurrently(
        spark,
        lambda: source.working_copy(load_cls.load.tables),
        lambda: replay(source, load_cls.responses, batches),
    )
    job = load_cls(
        warehouse, Feeds.open(spark, data_dir), new_scratch_folder(spark, "stream")
    )
    job.start(stream_df).awaitTermination()
    return job.added()
