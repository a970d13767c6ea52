"""Tests for record precedence when merging dimension tables."""

from pitwall.dimensions import queries
from pitwall.plans.queries import backfill_coordinates
from tests import landed
from tests.landed import car, race
from tests.support import rows_of


def test_build_drivers_keeps_first_record_and_assigns_ids_in_first_seen_order(
    spark, folder_of
):
    data_dir = folder_of(
        drivers=[(5, 1, "ann", "OLD")],
        feed_responses=[
            landed.results(2, car("bob", code="BOB", nationality="Later"), car("abe")),
            landed.results(
                1, car("abe", team=None), car("cy", nationality="First"), car("bob")
            ),
            landed.results(3, car("ann", code="NEW")),
        ],
    )
    merged_df = queries.build_drivers(spark, data_dir).orderBy("driver_id")
    assert merged_df.select(
        "api_driver_id", "code", "nationality", "is_new"
    ).collect() == [
        ("ann", "OLD", None, False),
        ("cy", None, "First", True),
        ("bob", None, None, True),
        ("abe", None, None, True),
    ]


def test_upsert_circuits_keeps_latest_complete_coordinates(spark, folder_of):
    calendar = landed.calendar(
        race(2, circuit="Moved", lat="3", long="4"),
        race(1, circuit="Moved", lat="1", long="2"),
        race(3, circuit="Moved", lat="5", long=None),
        race(4, circuit="Half", lat="6", long=None),
        race(5, circuit="Half", lat=None, long="7"),
        race(6, circuit="Kept", lat="8", long=None),
        race(7, circuit="Filled", lat="9", long="9"),
        race("junk", circuit="Roundless"),
    )
    data_dir = folder_of(
        circuits=[
            (1, "Moved", 0.0, 0.0),
            (2, "Kept", None, 1.0),
            (3, "Filled", 9.0, None),
        ],
        feed_responses=[calendar, landed.meetings(1)],
    )
    merged_df = queries.upsert_circuits(spark, data_dir)
    assert rows_of(merged_df, "circuit_name", "latitude", "longitude", "action") == [
        ("Filled", 9.0, 9.0, "updated"),
        ("Half", 6.0, None, "inserted"),
        ("Kept", None, 1.0, "unchanged"),
        ("Moved", 3.0, 4.0, "updated"),
        ("Short", None, None, "inserted"),
    ]


def test_build_races_prefers_stored_then_calendar_then_timing_feed(spark, folder_of):
    calendar = landed.calendar(race(1), race(2, date="junk"), race(2, name="Repeat"))
    data_dir = folder_of(
        races=[(1, 1, 2024, 1)], feed_responses=[landed.meetings(7, 8, 9), calendar]
    )
    merged_df = queries.build_races(spark, data_dir)
    assert rows_of(
        merged_df, "round", "race_name", "race_date", "circuit_name", "origin"
    ) == [
        (1, None, None, None, "stored"),
        (2, "Cup", None, "Ring", "calendar"),
        (3, "Meeting 9", None, "Short", "timing"),
    ]


def test_build_sessions_uses_weather_of_lowest_session_key_even_if_null(
    spark, folder_of
):
    responses = [
        landed.meetings(7),
        landed.sessions(7, {2: "Race", 1: "Race", 3: "Qualifying", 4: "Sprint"}),
        landed.track_weather(2, 50),
        landed.track_weather(3, 20, None, 30),
    ]
    sessions_df = queries.build_sessions(spark, folder_of(feed_responses=responses))
    assert rows_of(sessions_df, "session_type", "track_temp") == [
        ("Q", 25.0),
        ("R", None),
    ]


def test_backfill_uses_earliest_pending_race_with_complete_coordinates(
    spark, folder_of
):
    data_dir = folder_of(
        circuits=[
            (1, "Half", 0.5, None),
            (2, "Whole", 7.0, 7.0),
            (3, "Unraced", None, 1.0),
        ],
        races=[(n, 1, 2024, n, None, None, 2 if n == 5 else 1) for n in range(1, 6)],
        progress_log=[(1, 1, "weather", 2024, 1)],
        feed_responses=[
            landed.make_race_response(n, str(n), None if n == 2 else "9")
            for n in range(1, 6)
        ],
    )
    assert rows_of(backfill_coordinates(spark, data_dir)) == [
        (1, "Half", 3.0, 9.0, "filled"),
        (2, "Whole", 7.0, 7.0, "complete"),
        (3, "Unraced", None, 1.0, "missing"),
    ]
