"""Dry runs of the repair jobs, each on a copy of the data directory's warehouse."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.repairs import jobs
from pitwall.runtime.scratch import new_scratch_folder
from pitwall.sources.manifest import TrackedFeeds
from pitwall.warehouse.store import Warehouse


def merge_split_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge drivers duplicated across feeds, and count their races with both laps and a result."""
    warehouse = Warehouse.open(spark, data_dir).working_copy()
    return jobs.repair_drivers(warehouse, new_scratch_folder(spark, "published"))


def apply_result_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply missing or revised results to already processed races and return each change."""
    return jobs.repair_results(*_prepare_workspace(spark, data_dir))


def repair_skipped_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill dates, coordinates and weather for skipped races and return each outcome."""
    return jobs.repair_races(*_prepare_workspace(spark, data_dir))


def _prepare_workspace(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, TrackedFeeds, str]:
    source = Warehouse.open(spark, data_dir)
    copy = source.working_copy()
    return (
        copy,
        TrackedFeeds.open(data_dir, copy, inherited=source),
        new_scratch_folder(spark, "published"),
    )
