"""Extract candidate dimension records from feed rows.

Each candidate has names and natural keys instead of surrogate ids, its source round, and an
`arrival` sort key that orders the candidates for the same dimension member.
"""

from pyspark.sql import DataFrame

from pitwall.sources import results_feed
from pitwall.sources.timing_feed import SESSION_KEY
from pitwall.warehouse.tables import ROUND_KEY

_RESULT_ARRIVAL_ORDER = "struct(season, round, pos, response_id) AS arrival"


def extract_result_drivers(results: DataFrame) -> DataFrame:
    """Extract driver candidates from results, identified by natural key and never by code."""
    return results_feed.filter_complete_keys(results).selectExpr(
        *ROUND_KEY,
        "api_driver_id",
        "driver_code AS code",
        "forename",
        "surname",
        "driver_nationality AS nationality",
        _RESULT_ARRIVAL_ORDER,
    )


def extract_roster_drivers(cars: DataFrame) -> DataFrame:
    """Extract driver candidates from unmatched cars, using the country code as nationality."""
    return cars.filter("matched_by = 'new'").selectExpr(
        *ROUND_KEY,
        "api_driver_id",
        "driver_code AS code",
        "forename",
        "surname",
        "country_code AS nationality",
        "struct(session_key, pos) AS arrival",
    )


def extract_result_constructors(results: DataFrame) -> DataFrame:
    """Extract constructor candidates from results."""
    return results_feed.filter_complete_keys(results).selectExpr(
        *ROUND_KEY,
        "api_constructor_id",
        "constructor_name AS name",
        "constructor_nationality AS nationality",
        _RESULT_ARRIVAL_ORDER,
    )


def extract_calendar_races(calendar: DataFrame) -> DataFrame:
    """Extract race candidates and their circuit attributes from the calendar."""
    return calendar.dropna(subset=list(ROUND_KEY)).selectExpr(
        *ROUND_KEY,
        "race_name",
        "race_date",
        "circuit_name",
        "latitude",
        "longitude",
        "'calendar' AS origin",
        "struct(0 AS feed, season, round, series_id, response_id, pos) AS arrival",
    )


def extract_meeting_races(meetings: DataFrame) -> DataFrame:
    """Extract undated race candidates from meetings. Calendar candidates take precedence."""
    return meetings.selectExpr(
        *ROUND_KEY,
        "meeting_name AS race_name",
        "CAST(NULL AS bigint) AS race_date",
        "circuit_short_name AS circuit_name",
        "CAST(NULL AS double) AS latitude",
        "CAST(NULL AS double) AS longitude",
        "'timing' AS origin",
        "struct(1 AS feed, season, round, series_id) AS arrival",
    )


def extract_scheduled_sessions(
    sessions: DataFrame, track_weather: DataFrame
) -> DataFrame:
    """Extract session candidates with mean track weather. The lowest session key sorts first."""
    round_sessions = sessions.select(*ROUND_KEY, "session_type", "session_key")
    return round_sessions.join(track_weather, list(SESSION_KEY), "left").selectExpr(
        *ROUND_KEY,
        "session_type",
        "track_temp",
        "humidity",
        "wind_speed",
        "struct(session_key, response_id) AS arrival",
    )
