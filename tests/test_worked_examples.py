"""Query tests on small synthetic datasets with hand-calculated expected results."""

from pitwall.analysis import queries as analysis
from pitwall.matching import queries as matching
from pitwall.plans import queries as plans
from pitwall.quality import queries as quality
from pitwall.reports import queries as reports
from pitwall.sources import queries as sources
from tests import landed
from tests.landed import car, race
from tests.support import assert_same_rows, to_sorted_tuples, rows_of

Q, R, SPRINT, SOFT, WET, FINISHED, SWISS = range(1, 8)
LOOKUP_NAME_ROWS = [
    (Q, "session_type", "Q"),
    (R, "session_type", "R"),
    (SPRINT, "session_type", "SPR"),
    (SOFT, "compound", "SOFT"),
    (WET, "compound", "WET"),
    (FINISHED, "status", "Finished"),
    (SWISS, "nationality", "Swiss"),
]
UNKNOWN_ID = 99


def lap(
    session_id,
    driver_id,
    lap_time_ms,
    compound_id=None,
    is_fresh=None,
    number=None,
    sectors=(None,) * 3,
):
    return (session_id, driver_id, number, lap_time_ms, *sectors, compound_id, is_fresh)


def numbered(*rows):
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def test_constructor_standings_count_cars_and_separate_same_name_teams(
    spark, folder_of
):
    data_dir = folder_of(
        lookup_names=LOOKUP_NAME_ROWS,
        constructors=[
            (1, 5, "a", "Blue", SWISS),
            (2, 5, "b", "Blue", UNKNOWN_ID),
            (3, 5, "c", "Out"),
        ],
        races=[(1, 1, 2024, 1), (2, 1, 2024, 2)],
        race_results=numbered(
            (1, 1, 1, 0, 1, 25.0),
            (1, 2, 1, 4, 3, None),
            (2, 1, 1, 1, None, 9.0),
            (UNKNOWN_ID, 1, 1, 1, 1, 25.0),
            (1, 3, 2, 2, 4, None),
            (1, 4, 3, 2, None, 1.0),
            (1, 5, UNKNOWN_ID, 2, 2, 18.0),
        ),
    )
    assert rows_of(reports.constructor_standings(spark, data_dir)) == [
        (5, 1, "Blue", "Swiss", 1, 25.0, 1, 2),
        (5, 2, "Blue", None, 1, None, 0, 0),
    ]


def test_tyre_reports_count_all_timed_laps_with_known_compound(spark, folder_of):
    laps = [
        *[lap(1, 1, 90_000, SOFT)] * 2,
        lap(2, 1, 600_000, SOFT),
        lap(1, 2, None, SOFT),
    ]
    laps += [lap(1, driver_id, 100_000 + driver_id, WET) for driver_id in (1, 2, 3)]
    data_dir = folder_of(
        lookup_names=LOOKUP_NAME_ROWS,
        lap_times=numbered(*laps, lap(1, 1, 5, UNKNOWN_ID)),
    )
    assert rows_of(reports.tyre_performance(spark, data_dir)) == [
        (SOFT, "SOFT", 260_000, 90_000, 600_000, 3, 1, 260, 90, 600),
        (WET, "WET", 100_002, 100_001, 100_003, 3, 3, 100.002, 100.001, 100.003),
    ]
    shares = rows_of(reports.compound_share(spark, data_dir))
    assert shares == [(SOFT, "SOFT", 3, 50, 1), (WET, "WET", 3, 50, 2)]


def test_track_temp_trend_uses_one_point_per_session(spark, folder_of):
    sessions = [
        (1, R, 20.0),
        (2, UNKNOWN_ID, 30.0),
        (2, Q, None),
        (3, R, 25.0),
        (3, Q, 25.0),
    ]
    times = [
        (1, 89_000),
        (1, 91_000),
        (1, None),
        (2, 95_000),
        (3, 1),
        (4, 70_000),
        (5, 60_000),
    ]
    data_dir = folder_of(
        races=numbered(
            *(
                (1, 2024, n, None, None, circuit_id)
                for n, circuit_id in enumerate([7, 7, 8, None])
            )
        ),
        race_sessions=numbered(*sessions, (4, R, 40.0), (1, Q, 50.0)),
        lap_times=numbered(
            *(lap(session_id, 1, ms) for session_id, ms in [*times, (6, 80_000)])
        ),
    )
    trend = reports.track_temp_trend(spark, data_dir).collect()
    assert_same_rows(trend, [(7, 2, 0.5, 80.0), (8, 2, None, None)])


def test_chart_export_summary_includes_empty_charts(spark, folder_of):
    data_dir = folder_of(
        lookup_names=LOOKUP_NAME_ROWS,
        drivers=[(1, 1, "ann", "ANN"), (2, 1, "bob", "BOB"), (3, 1, "cy", "CY")],
        constructors=[(1, 1, "blue", "Blue")],
        races=[(1, 1, 2024, 1)],
        race_sessions=[(1, 1, R), (2, 1, Q)],
        race_results=numbered((1, 1, 1, 6, 1), (1, 2, 1, 1, 3), (1, 3, 1, 2, 2)),
        lap_times=numbered(
            lap(1, 1, 90_000, SOFT),
            lap(2, 1, 80_000, SOFT),
            lap(1, 2, 92_000, WET),
            lap(1, 3, 99_000),
        ),
    )
    assert rows_of(reports.export_chart_tables(spark, data_dir)) == [
        ("compound_share", 2, 1, 2, 3),
        ("lap_progression", 2, 90, 92, 182),
        ("pace_ranking", 3, 85, 99, 276),
        ("temp_vs_lap", 0, None, None, None),
        ("top_movers", 2, -2, 5, 3),
    ]


def test_fresh_tyre_effect_compares_within_driver_session_and_compound(
    spark, folder_of
):
    laps = [
        lap(1, 1, 90, SOFT, 1),
        lap(1, 1, 99, SOFT, 1),
        *[lap(1, 1, 95, SOFT, 0)] * 2,
    ]
    laps += [lap(1, 2, 91, SOFT, 1), lap(1, 2, 91, SOFT, 0), lap(1, 2, 10, SOFT, None)]
    laps += [lap(1, 1, 80, WET, 1), lap(2, 1, 85, WET, 0)]
    data_dir = folder_of(lookup_names=LOOKUP_NAME_ROWS, lap_times=numbered(*laps))
    assert rows_of(analysis.fresh_tyre_effect(spark, data_dir)) == [
        (SOFT, "SOFT", 2, 1, 2.5)
    ]


def test_wet_race_classification_uses_only_race_day_rain(spark, folder_of):
    rain = [(1, "10T10", 0.5), (1, "10T11", 0.0), (3, "10T10", None)]
    rain += [(2, "09T10", 9.0), (2, "10T10", 0.4)]
    data_dir = folder_of(
        lookup_names=LOOKUP_NAME_ROWS,
        races=[(n, n, 2024, 1, None, 20240310, 7) for n in (1, 2, 3)],
        race_sessions=[(1, 1, R), (2, 2, R), (3, 3, R), (4, 1, Q)],
        race_weather=numbered(
            *((n, f"2024-03-{hour}:00", None, None, mm) for n, hour, mm in rain)
        ),
        lap_times=numbered(
            lap(1, 1, 110, WET),
            lap(1, 1, 100),
            lap(2, 1, 90, SOFT),
            lap(3, 1, 1),
            lap(4, 1, 1),
        ),
    )
    paces = rows_of(analysis.wet_vs_dry_pace(spark, data_dir))
    assert paces == [(7, False, 1, 1, 90, 0), (7, True, 1, 2, 105, 1)]


def test_ideal_laps_include_sectors_from_untimed_laps(spark, folder_of):
    laps = numbered(
        lap(1, 1, 93, sectors=(30, 32, 31)),
        lap(1, 1, None, sectors=(31, 29, None)),
        lap(1, 2, 91, sectors=(28, None, 33)),
        lap(2, 1, None),
    )
    assert rows_of(analysis.ideal_laps(spark, folder_of(lap_times=laps))) == [
        (1, 1, 93, 90, 3, 88, 2),
        (1, 2, 91, None, None, 88, 0),
        (2, 1, None, None, None, None, None),
    ]


def test_qualifying_vs_race_pace_deduplicates_laps_and_ranks_ties_equally(
    spark, folder_of
):
    laps = [
        lap(1, 1, 80, number=1),
        lap(1, 1, 70, number=1),
        lap(1, 2, 80),
        lap(3, 4, 60),
    ]
    laps += [lap(2, 1, 90), lap(2, 1, 93), lap(2, 3, 91)]
    data_dir = folder_of(
        lookup_names=LOOKUP_NAME_ROWS,
        race_sessions=[(1, 9, Q), (2, 9, R), (3, 9, SPRINT)],
        race_results=[(1, 9, 1, 1, 2, 5)],
        lap_times=numbered(*laps),
    )
    assert rows_of(analysis.qualifying_vs_race_pace(spark, data_dir)) == [
        (9, 1, 80, 91.5, 1, 2, 2, 5),
        (9, 2, 80, None, 1, None, None, None),
        (9, 3, None, 91, None, 1, None, None),
    ]


def test_reconciliation_reports_mismatches_up_to_cursor(spark, folder_of):
    feed_results = [
        car("same"),
        car("moved", 2),
        car("moved", 1),
        car("new", 3),
        car("lone", team=None),
    ]
    data_dir = folder_of(
        lookup_names=LOOKUP_NAME_ROWS,
        progress_log=[(1, 1, "results", 2024, 2)],
        drivers=numbered((1, "same"), (1, "moved"), (1, "gone")),
        races=[(n, 1, 2024, n) for n in (1, 2, 3)],
        race_results=numbered(
            *(
                (n, driver_id, 1, 2, 1, 10.0, FINISHED)
                for n in (1, 2)
                for driver_id in (1, 2, 3)
            )
        ),
        feed_responses=[
            landed.results(1, *feed_results),
            landed.results(2),
            landed.results(3, *feed_results),
        ],
    )
    assert rows_of(quality.reconcile_results(spark, data_dir)) == [
        (1, "gone", "withdrawn", 1, None, 10, None),
        (1, "moved", "changed", 1, 2, 10, 10),
        (1, "new", "missing", None, 3, None, 10),
    ]


def test_meetings_align_with_earliest_race_within_three_days(spark, folder_of):
    calendar_races = [
        race(number, f"2024-03-0{day}")
        for number, day in [(1, 1), (9, 6), (2, 6), (4, 7)]
    ]
    data_dir = folder_of(
        feed_responses=[
            landed.calendar(*calendar_races),
            landed.meetings(11, 12, 13, 14),
        ]
    )
    assert rows_of(quality.round_alignment(spark, data_dir)) == [
        (1, 2024, 11, 1, 1, "aligned"),
        (1, 2024, 12, 2, None, "unmatched"),
        (1, 2024, 13, 3, 2, "shifted"),
        (1, 2024, 14, 4, 2, "shifted"),
    ]


def test_race_coverage_counts_each_feed_and_defaults_to_zero(spark, folder_of):
    data_dir = folder_of(
        races=[(1, 1, 2024, 1, None, 20240310), (2, 1, 2024, 2)],
        race_sessions=[(1, 1, UNKNOWN_ID), (2, 1, R), (3, 1, Q)],
        race_results=numbered((1, 1, 1), (1, 2, 1)),
        race_weather=numbered((1, "2024-03-09T23:00"), (1, "2024-03-10T00:00")),
        lap_times=numbered(
            lap(1, 1, None), lap(1, 3, 90), lap(2, 3, 90), lap(2, 3, 90)
        ),
    )
    coverage = rows_of(quality.race_coverage(spark, data_dir))
    assert coverage == [(1, 2, 3, 4, 2, 1, 1, 1), (2, 0, 0, 0, 0, 0, 0, 0)]


def test_latest_cursor_write_determines_pending_rounds(spark, folder_of):
    data_dir = folder_of(
        progress_log=numbered(
            (1, "results", 2024, 5, "Far"),
            (1, "results", 2024, 1),
            (1, "timing", 2024, None, "Test"),
        ),
        races=[(1, 1, 2023, 9), (2, 1, 2024, 1)],
        feed_responses=[
            landed.calendar(*map(race, (3, 1, 2, 3, "x"))),
            landed.meetings(7),
        ],
    )
    assert rows_of(plans.load_progress(spark, data_dir)) == [
        (1, "results", 2024, 1, None, 2, True),
        (1, "timing", 2024, None, "Test", 1, False),
    ]
    assert rows_of(plans.pending_rounds(spark, data_dir)) == [
        (1, "results", 2024, 2, 1),
        (1, "results", 2024, 3, 2),
        (1, "timing", 2024, 1, 1),
        (1, "weather", 2023, 9, 1),
        (1, "weather", 2024, 1, 2),
    ]


def test_scans_return_meetings_and_weather_samples_as_reported(spark, folder_of):
    body = [
        {"meeting_key": 7, "date_start": "2024-03-02", "meeting_name": " Cup "},
        {"date_start": "2024-03-01", "meeting_name": ""},
        {"meeting_key": 7},
    ]
    responses = [landed.make_response("meetings", body, season=2024)]
    responses += [
        landed.track_weather(*args) for args in [(5, 99), (5, 30, None), (6,)]
    ]
    data_dir = folder_of(feed_responses=responses)
    columns = ("pos", "place", "meeting_key", "meeting_name")
    meetings = rows_of(sources.scan_meetings(spark, data_dir), *columns)
    assert meetings == [(0, 3, 7, "Cup"), (1, 2, None, None), (2, 1, 7, None)]
    samples = rows_of(
        sources.scan_track_weather(spark, data_dir), "session_key", "pos", "track_temp"
    )
    assert samples == [(5, 0, 30), (5, 1, None)]


def test_laps_are_matched_to_last_roster_entry_for_each_car(spark, folder_of):
    data_dir = folder_of(
        drivers=[(1, 1, "ann", "ANN"), (2, 1, "bob", "BOB")],
        feed_responses=[
            landed.make_roster_response(5, (4, "BOB"), (4, "ANN"), (6, "NEW")),
            landed.laps(
                5, (4, 1, 90), (4, 2, 91, True), (6, 1, 92), (9, 1, 93), (None, 1, 94)
            ),
            landed.laps(8, (4, 1, 95)),
        ],
    )
    laps_with_drivers = matching.attach_lap_drivers(spark, data_dir)
    laps = rows_of(laps_with_drivers, "api_driver_id", "driver_id", "lap_time_ms")
    assert laps == to_sorted_tuples([("ann", 1, 90_000), ("timing_6", None, 92_000)])
