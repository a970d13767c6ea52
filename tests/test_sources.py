"""Selecting and flattening landed responses. The malformed response bodies are synthetic."""

from pitwall.quality.queries import current_responses, rejected_records
from pitwall.sources import landing, queries
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    FEED_RESPONSES,
    REJECTED_RECORDS,
    UNREADABLE_RESPONSES,
)
from tests import landed
from tests.landed import car, make_response
from tests.support import rows_of


def test_selects_latest_readable_response_and_quarantines_unreadable_ones(
    spark, folder_of, tmp_path
):
    def make_attempt(body, minute, status=200):
        return make_response("laps", body, status, minute, session_key=5)

    attempts = [
        (make_attempt([{}], minute=2), "superseded"),
        (make_attempt([], minute=2), "current"),
        (make_attempt([{}], minute=1), "superseded"),
        (make_attempt(None, minute=3, status=None), "no_answer"),
        (make_attempt([{}], minute=3, status=500), "http_error"),
        (make_attempt('[{"lap', minute=3), "malformed"),
        (make_attempt(None, minute=3), "malformed"),
        (make_attempt({"detail": "none"}, minute=3), "wrong_shape"),
        (make_response("calendar", []), "wrong_shape"),
        (make_response("laps", [], series=2, session_key=5), "current"),
    ]
    data_dir = folder_of(feed_responses=[row for row, _ in attempts] * 2)
    quarantine = Warehouse(spark, str(tmp_path / "quarantine"))
    current_responses(spark, data_dir, quarantine.root)
    outcomes = current_responses(spark, data_dir, quarantine.root)

    expected = [(row["response_id"], outcome) for row, outcome in attempts]
    assert rows_of(outcomes, "response_id", "outcome") == expected
    assert (
        rows_of(quarantine.read(UNREADABLE_RESPONSES), "response_id", "outcome")
        == expected[3:9]
    )
    assert queries.scan_laps(spark, data_dir).isEmpty()


def test_reads_only_first_race_of_results_payload(spark, folder_of):
    two_races = landed.make_race_payload(
        {"Results": [car(" ann\t"), {}]}, {"Results": [car("bob")]}
    )
    data_dir = folder_of(
        feed_responses=[
            make_response("results", two_races, season=2024, round=1),
            make_response("results", landed.make_race_payload(), season=2024, round=2),
            make_response("results", {"MRData": None}, season=2024, round=3),
        ]
    )
    results = queries.scan_race_results(spark, data_dir)
    assert rows_of(results, "round", "pos", "api_driver_id") == [
        (1, 0, "ann"),
        (1, 1, None),
    ]


def test_invalid_elements_and_fields_become_null_and_preserve_positions(
    spark, folder_of
):
    body = [
        {"driver_number": 4, "lap_number": "2", "lap_duration": " 90.5 "},
        7,
        None,
        {
            "driver_number": "x",
            "lap_number": 3.9,
            "lap_duration": {"s": 1},
            "extra": [],
        },
    ]
    laps = queries.scan_laps(
        spark, folder_of(feed_responses=[make_response("laps", body)])
    )
    assert rows_of(laps, "pos", "driver_number", "lap_number", "lap_sec") == [
        (0, 4, 2, 90.5),
        (1, None, None, None),
        (2, None, None, None),
        (3, None, 3, None),
    ]


def test_tyre_age_defaults_to_zero_only_when_absent(spark, folder_of):
    ages = [(), (None,), (3,), (0.5,), ("0",), (True,)]
    data_dir = folder_of(
        feed_responses=[landed.stints(1, *((4, 1, 9, " soft", *age) for age in ages))]
    )
    stints = queries.scan_stints(spark, data_dir).orderBy("pos").collect()
    assert [stint.tyre_age for stint in stints] == [0, None, 3, 0.5, None, None]
    assert {stint.compound for stint in stints} == {"SOFT"}


def test_round_numbering_counts_null_key_and_duplicate_meetings(spark, folder_of):
    body = [
        {"meeting_key": 7, "date_start": "2024-05", "meeting_name": "Moved"},
        {"date_start": "2024-02"},
        {"meeting_key": 7, "date_start": "2024-03", "meeting_name": " Planned "},
        {"meeting_key": 8, "date_start": "2024-04"},
        {"meeting_key": 9},
    ]
    data_dir = folder_of(feed_responses=[make_response("meetings", body, season=2024)])
    assert rows_of(
        queries.meeting_rounds(spark, data_dir), "meeting_key", "round", "meeting_name"
    ) == [
        (7, 5, "Planned"),
        (8, 4, None),
        (9, 1, None),
    ]


def test_time_array_determines_hourly_weather_row_count(spark, folder_of):
    hourly = {
        "temperature_2m": [1.5, "2"],
        "windspeed_10m": [1, "NaN", 3, 4],
        "time": ["a", " ", None],
    }
    response_without_times = landed.weather({"precipitation": [1]}, latitude=5.0)
    data_dir = folder_of(
        weather_responses=[landed.weather(hourly), response_without_times]
    )
    observations = queries.scan_hourly_weather(spark, data_dir)
    assert rows_of(
        observations,
        "pos",
        "obs_time",
        "temperature_c",
        "wind_speed",
        "precipitation_mm",
    ) == [
        (0, "a", 1.5, 1.0, None),
        (1, None, 2.0, None, None),
        (2, None, None, 3.0, None),
    ]


def test_incomplete_coordinates_do_not_fall_back_to_later_race(spark, folder_of):
    body = landed.make_race_payload(landed.race(1, long="junk"), landed.race(1))
    data_dir = folder_of(
        feed_responses=[
            make_response("race", body),
            landed.make_race_response(2, "95", "-3"),
        ]
    )
    coordinates = queries.scan_circuit_coordinates(spark, data_dir)
    assert rows_of(coordinates, "round", "latitude", "longitude") == [(2, 95.0, -3.0)]


def test_nest_by_driver_preserves_feed_order_of_laps_and_stints(spark, folder_of):
    laps = landed.laps(1, (4, 2, 91), (4, 1, None), (None, 1, 90))
    data_dir = folder_of(feed_responses=[laps, landed.stints(1, (5, 1, 2, "wet"))])
    assert rows_of(
        queries.nest_by_driver(spark, data_dir), "driver_number", "laps", "stints"
    ) == [
        (4, ((2, 91.0), (1, None)), ()),
        (5, (), ((1, 2, "WET"),)),
    ]


def test_duplicates_are_detected_only_against_accepted_records(
    spark, folder_of, tmp_path
):
    results = landed.results(
        1, car("a", team=None), car("a"), car("a"), car(None, team=None)
    )
    laps = landed.laps(
        1,
        (4, 1, 90, True),
        (4, 1, None),
        (4, 1, 91),
        (4, 1, 92),
        (4, None, 9),
        (5, 1, 9),
        (None,),
    )
    data_dir = folder_of(
        feed_responses=[
            results,
            laps,
            landed.make_roster_response(1, (4, "A"), (4, "B")),
        ]
    )
    quarantine = Warehouse(spark, str(tmp_path / "quarantine"))
    assert rows_of(
        rejected_records(spark, data_dir, quarantine.root), "endpoint", "pos", "reason"
    ) == [
        ("laps", 0, "pit_out"),
        ("laps", 1, "no_duration"),
        ("laps", 3, "repeat"),
        ("laps", 4, "no_lap_number"),
        ("laps", 5, "off_roster"),
        ("laps", 6, "no_car"),
        ("results", 0, "no_constructor"),
        ("results", 2, "repeat"),
        ("results", 3, "no_driver"),
    ]
    duplicate_lap = (
        quarantine.read(REJECTED_RECORDS)
        .filter("endpoint = 'laps' AND pos = 3")
        .first()
    )
    assert '"lap_sec":92.0' in duplicate_lap.record


def test_responses_round_trip_through_landing_directory(spark, folder_of, tmp_path):
    bodies = [None, "", ' [\r\n"é\\n🏁"] ', "<html>\x00\u2028</html>"]
    rows = [
        make_response("laps", body, minute=1.23456789, session_key=1) for body in bodies
    ]
    responses = Warehouse(spark, folder_of(feed_responses=rows * 2)).read(
        FEED_RESPONSES
    )
    landing_dir = str(tmp_path / "landing")
    landing.write_landing(responses, landing_dir)
    assert rows_of(landing.read_landing(spark, landing_dir)) == rows_of(
        responses.distinct()
    )
