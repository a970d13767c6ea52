"""Parsers for the small listing responses that describe the data available to load.

Every run needs these rows, including those of past rounds, so they are persisted when a response is
first processed. All other responses are parsed only for the rounds being loaded.
"""

from functools import partial

from pyspark.sql import DataFrame

from pitwall.operators.relational import first_per_key
from pitwall.sources import results_feed, timing_feed
from pitwall.sources.timing_feed import CAR_KEY

CALENDAR_PARSERS = {"calendar": results_feed.calendar}
COORDINATE_PARSERS = {"race": results_feed.circuit_coordinates}
SCHEDULE_PARSERS = {
    "meetings": timing_feed.numbered_meetings,
    "sessions": partial(timing_feed.sessions, keep_empty=True),
    "drivers": timing_feed.rosters,
}

DRIVER_CODE_KEY = ("series_id", "driver_code")


def first_appearances(rosters_df: DataFrame) -> DataFrame:
    """Return the first roster entry for each series and driver code."""
    valid_df = rosters_df.dropna(subset=[*CAR_KEY, *DRIVER_CODE_KEY])
    return first_per_key(
        valid_df, DRIVER_CODE_KEY, ["session_key", "pos", "response_id"]
    )
