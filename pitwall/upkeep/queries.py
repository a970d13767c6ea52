"""Dry runs of the maintenance jobs, which leave the data folder unmodified."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.runtime.concurrency import map_concurrently, run_concurrently
from pitwall.runtime.scratch import new_scratch_folder
from pitwall.sources.manifest import TrackedFeeds
from pitwall.upkeep import compaction, retention
from pitwall.warehouse.store import Warehouse


def compact_warehouse(
    spark: SparkSession, data_dir: str, keep_runs: int = 3
) -> DataFrame:
    """Index landed responses, compact a warehouse copy and return per-table row and file counts."""
    source = Warehouse.open(spark, data_dir)
    working_copy = Warehouse(spark, new_scratch_folder(spark, "warehouse"))
    manifests = TrackedFeeds.open(data_dir, working_copy).manifests.values()
    run_concurrently(
        spark,
        lambda: source.copy_to(working_copy.root),
        lambda: map_concurrently(spark, lambda manifest: manifest.responses, manifests),
    )
    return compaction.compact(
        working_copy, new_scratch_folder(spark, "compacted"), keep_runs
    )


def response_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed response's retention state: whether a load may need it, or why not."""
    warehouse = Warehouse.open(spark, data_dir)
    states = retention.get_response_states(
        warehouse, TrackedFeeds.on_trial(data_dir, warehouse)
    )
    return states.drop("file_id").distinct()
