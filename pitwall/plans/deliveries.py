"""Per-delivery refresh reporting: responses received, rows loaded and cursor positions."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.relational import union_all
from pitwall.plans import cursors
from pitwall.plans.refresh import refresh
from pitwall.sources.manifest import Manifest, TrackedFeeds
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import FEED_RESPONSES, PROGRESS_LOG, WEATHER_RESPONSES

RESPONSE_TABLES = (FEED_RESPONSES, WEATHER_RESPONSES)

# Column suffix for each feed's row counts in the refresh summary.
_FEED_LABELS = {"results": "results", "timing": "laps", "weather": "weather"}


def split_by_fetch_time(
    history: Warehouse, cutoffs: Sequence[str]
) -> Iterator[list[DataFrame]]:
    """Split both response tables into consecutive deliveries, with exclusive upper `cutoffs`."""
    for start, end in pairwise([None, *cutoffs, None]):
        fetched_at = F.col("fetched_at")
        unbounded = F.lit(True)
        in_range = (fetched_at >= start if start else unbounded) & (
            fetched_at < end if end else unbounded
        )
        yield [history.read(table).filter(in_range) for table in RESPONSE_TABLES]


def refresh_and_report(
    spark: SparkSession, feeds_dir: str, warehouse_dir: str, output_dir: str
) -> DataFrame:
    """Run a refresh and return the response counts, row counts and cursor per series and feed.

    Weather is requested by location rather than by series, so its response counts are null.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    manifests = TrackedFeeds.open(feeds_dir, warehouse).manifests
    known_files = {feed: manifests[feed].files() for feed in ("results", "timing")}
    summary = refresh(spark, feeds_dir, warehouse_dir, output_dir).summary

    stack_args = ", ".join(
        f"'{feed}', new_{label}, total_{label}" for feed, label in _FEED_LABELS.items()
    )
    unpivot_expr = (
        f"stack({len(_FEED_LABELS)}, {stack_args}) AS (source, new_rows, total_rows)"
    )
    response_counts = union_all(
        _count_new_responses(manifests[feed], files)
        for feed, files in known_files.items()
    )
    count_cols = ("new_responses", "unreadable_responses")
    return (
        summary.selectExpr("series_id", unpivot_expr)
        .join(response_counts, list(cursors.CURSOR_KEY), "left")
        .join(
            cursors.latest(warehouse.read(PROGRESS_LOG)),
            list(cursors.CURSOR_KEY),
            "left",
        )
        .selectExpr(
            *cursors.CURSOR_KEY,
            *(
                f"if(source = 'weather', NULL, zeroifnull({name})) AS {name}"
                for name in count_cols
            ),
            "new_rows",
            "total_rows",
            "last_season",
            "last_round",
        )
    )


def _count_new_responses(manifest: Manifest, known_files: DataFrame) -> DataFrame:
    """Count distinct responses per series in files that are not in `known_files`."""
    return (
        manifest.attempts()
        .join(known_files, "file_id", "left_anti")
        .select("series_id", "response_id", "failure")
        .distinct()
        .groupBy("series_id", F.lit(manifest.landed.feed).alias("source"))
        .agg(
            F.count("*").alias("new_responses"),
            F.count("failure").alias("unreadable_responses"),
        )
    )
