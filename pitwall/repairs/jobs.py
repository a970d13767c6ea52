"""End-to-end jobs that repair a warehouse in place, republish reports and return a summary."""

from pyspark.sql import DataFrame

from pitwall.repairs import result_revisions, skipped_races, split_drivers
from pitwall.reports import exports
from pitwall.runtime.scratch import scratch_scope
from pitwall.sources.manifest import TrackedFeeds
from pitwall.sources.responses import WEATHER_REQUEST_KEY
from pitwall.warehouse.store import Warehouse


def repair_drivers(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Merge duplicate drivers and republish the reports."""
    split_drivers.merge_drivers(warehouse)
    exports.publish(warehouse, output_dir, with_charts=False)
    return split_drivers.merge_summary(warehouse)


def repair_results(
    warehouse: Warehouse, feeds: TrackedFeeds, output_dir: str
) -> DataFrame:
    """Apply missing or revised results to already processed races and republish the reports."""
    summary = result_revisions.revise_results(warehouse, feeds.at("results"))
    exports.publish(warehouse, output_dir, with_charts=False)
    return summary


def repair_races(
    warehouse: Warehouse, feeds: TrackedFeeds, output_dir: str
) -> DataFrame:
    """Backfill skipped races and their weather, and republish the temperature reports.

    Pending weather requests are written to `output_dir`/unanswered_weather.
    """
    with scratch_scope(warehouse.spark):
        skipped_races.repair_races(warehouse, feeds)
        reports, _ = exports.compute_reports(warehouse, ["temp_vs_lap"])
        exports.write_reports(warehouse, reports, f"{output_dir}/reports")
    pending_requests = skipped_races.pending_weather_requests(warehouse)
    exports.write_csv(
        pending_requests, f"{output_dir}/unanswered_weather", WEATHER_REQUEST_KEY
    )
    return skipped_races.repair_summary(warehouse)
