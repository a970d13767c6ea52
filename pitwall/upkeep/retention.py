"""Identify which landed responses the loads still need and which files can be archived.

States are derived from the manifests and cursors, without opening already indexed files. No files
are moved or deleted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.dates import weekend_window
from pitwall.operators.relational import skew_join, union_all
from pitwall.plans import cursors
from pitwall.runtime.concurrency import map_concurrently
from pitwall.sources import listings
from pitwall.sources.manifest import Manifest, TrackedFeeds
from pitwall.sources.responses import WEATHER_REQUEST_KEY
from pitwall.sources.timing_feed import MEETING_KEY, SESSION_KEY
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import CIRCUITS, PROGRESS_LOG, RACES, ROUND_KEY

STATES = ("pending", "unplaced", "passed", "listed", "superseded", "unreadable")

# Join keys between rounds and each feed's large detail responses.
_REQUEST_KEYS_BY_FEED = {
    "results": ROUND_KEY,
    "timing": SESSION_KEY,
    "weather": WEATHER_REQUEST_KEY,
}


def get_response_states(warehouse: Warehouse, feeds: TrackedFeeds) -> DataFrame:
    """Return each response's `feed` and `state`, with one row per `file_id` that contains it.

    - 'unreadable': it failed, and its body is quarantined in `unreadable_responses`.
    - 'superseded': a later readable response exists for the same request.
    - 'listed': a current calendar, schedule or roster, whose rows are stored in the manifest.
    - 'passed': current, and all rounds that reference it are behind their cursors.
    - 'pending': current, and at least one round that references it is still pending.
    - 'unplaced': current, and no known round references it yet.
    """
    manifests = feeds.manifests.values()
    return union_all(
        map_concurrently(
            warehouse.spark,
            lambda manifest: _get_feed_response_states(warehouse, manifest),
            manifests,
        )
    )


def get_file_states(warehouse: Warehouse, feeds: TrackedFeeds) -> DataFrame:
    """Count each landed file's distinct responses by state and flag whether it is `archivable`.

    A file is archivable if it has no pending or unplaced responses. Repairs and loads with a
    rewound cursor still read passed responses, so any archived by then must be fetched again.
    """
    state_counts = (
        get_response_states(warehouse, feeds)
        .groupBy("file_id")
        .agg(*(F.count_if(F.col("state") == state).alias(state) for state in STATES))
    )
    # The results and timing feeds can share a file.
    landed_files = union_all(
        manifest.landed.listing() for manifest in feeds.manifests.values()
    ).distinct()
    return (
        landed_files.join(state_counts, "file_id", "left")
        .fillna(0, list(STATES))
        .selectExpr("file", "bytes", *STATES, "pending + unplaced = 0 AS archivable")
    )


def _get_feed_response_states(warehouse: Warehouse, manifest: Manifest) -> DataFrame:
    feed = manifest.landed.feed
    progress_log = warehouse.read(PROGRESS_LOG)
    best_attempts = manifest.responses.best_attempts().selectExpr(
        "response_id", "true AS is_best"
    )
    rounds = _get_rounds_with_request_keys(warehouse, manifest)
    join_key = _REQUEST_KEYS_BY_FEED[feed]
    flagged_rounds = [
        cursors.pending(rounds, progress_log, feed).selectExpr(
            *join_key, "true AS is_pending"
        ),
        cursors.passed(rounds, progress_log, feed).selectExpr(
            *join_key, "false AS is_pending"
        ),
    ]
    request_status = (
        union_all(flagged_rounds)
        .groupBy(*join_key)
        .agg(F.expr("any(is_pending) AS is_pending"))
    )
    state = (
        F.when(F.col("failure").isNotNull(), "unreadable")
        .when(F.col("is_best").isNull(), "superseded")
        .when(manifest.is_listing, "listed")
        .when(F.col("is_pending"), "pending")
        .when(~F.col("is_pending"), "passed")
        .otherwise("unplaced")
    )
    attempts = manifest.attempts().join(best_attempts, "response_id", "left")
    return skew_join(attempts, request_status, join_key, "left").select(
        F.lit(feed).alias("feed"), "response_id", "file_id", state.alias("state")
    )


def _get_rounds_with_request_keys(
    warehouse: Warehouse, manifest: Manifest
) -> DataFrame:
    """Return the known rounds with their request keys for the manifest's feed."""
    if manifest.landed.feed == "results":
        rounds = manifest.responses.at("results").best_attempts().select(*ROUND_KEY)
    elif manifest.landed.feed == "timing":
        schedule = manifest.responses.flattened(listings.SCHEDULE_PARSERS)
        rounds = schedule["meetings"].join(
            schedule["sessions"].drop("response_id"), list(MEETING_KEY)
        )
    else:
        races = warehouse.read(RACES).withColumns(weekend_window("race_date"))
        rounds = races.join(warehouse.read(CIRCUITS), "circuit_id")
    return rounds.dropna(subset=list(ROUND_KEY))
