"""Tests for championship and pace analyses on small tables with gaps, ties and duplicates."""

from pitwall.analysis import queries
from tests import landed
from tests.support import assert_same_rows, rows_of


def test_standings_carry_totals_over_missed_races_and_break_ties_by_wins(
    spark, folder_of
):
    data_dir = folder_of(
        races=[(1, 1, 2024, 1), (2, 1, 2024, 2), (3, 1, 2024, 5)],
        race_results=[
            (1, 1, 1, 1, 1, 1, 10.0),
            (2, 2, 1, 1, 1, None, 99.0),
            (3, 3, 2, 1, 1, 2, 10.0),
            (4, 3, 3, 1, 1, 3, None),
        ],
    )
    standings_df = queries.championship_progress(spark, data_dir)
    assert rows_of(
        standings_df,
        "round",
        "driver_id",
        "points_to_date",
        "standing",
        "gap_to_leader",
    ) == [
        (1, 1, 10.0, 1, 0.0),
        (5, 1, 10.0, 1, 0.0),
        (5, 2, 10.0, 2, 0.0),
        (5, 3, 0.0, 3, 10.0),
    ]


def test_head_to_head_counts_duplicates_and_skips_grid_comparison_for_pit_lane_starts(
    spark, folder_of
):
    results = [
        (1, 1, 1, 7, 0, 1, 10.0),
        (2, 1, 1, 7, 0, 1, 10.0),
        (3, 1, 2, 7, 4, 2, 6.0),
    ]
    data_dir = folder_of(
        races=[(1, 1, 2024, 1)], race_results=[*results, (4, 1, 3, 8, 1, 3)]
    )
    head_to_head_df = queries.teammate_head_to_head(spark, data_dir)
    assert rows_of(head_to_head_df) == [(7, 2024, 1, 2, 2, 2, 0, 0, 0, 20.0, 12.0)]


def test_missing_lap_or_compound_change_ends_stint(spark, folder_of):
    lap_times = [
        (1, 100, 1),
        (2, None, 1),
        (3, 120, 1),
        (3, 999, 2),
        (5, 90, 1),
        (6, 95, 2),
    ]
    laps = [
        (n, 1, 1, lap, ms, None, None, None, tyre)
        for n, (lap, ms, tyre) in enumerate(lap_times)
    ]
    stints_df = queries.stint_degradation(spark, folder_of(lap_times=laps))
    assert_same_rows(
        rows_of(stints_df, "first_lap", "last_lap", "timed_laps", "ms_per_lap"),
        [(1, 3, 2, 10.0), (5, 5, 1, None), (6, 6, 1, None)],
    )


def test_representative_pace_includes_lap_at_exactly_107_percent_of_lower_median(
    spark, folder_of
):
    lap_times = [(1, 99), (1, 100), (1, 107), (2, 108)]
    laps = [
        (number, 1, driver, number, ms) for number, (driver, ms) in enumerate(lap_times)
    ]
    pace_df = queries.representative_pace(spark, folder_of(lap_times=laps))
    assert rows_of(
        pace_df, "driver_id", "session_median_ms", "kept_laps", "avg_lap_time_ms"
    ) == [
        (1, 100, 3, 102.0),
        (2, 100, 0, None),
    ]


def test_running_order_and_pit_stops_handle_ties_and_missing_laps(spark, folder_of):
    pitting_laps = [
        (4, 1, 10, True),
        (4, 2, 12),
        (4, 3, 20, True),
        (4, 3, 1),
        (4, 4, 9),
        (4, 5, 11),
    ]
    no_stop_laps = [
        (5, 1, 10),
        (5, 2, 13),
        (5, 3, 0),
        (5, 3, 13),
        (5, 0, 5),
        (None, 1, 1),
    ]
    data_dir = folder_of(
        drivers=[(1, 1, "ann", "ANN")],
        feed_responses=[
            landed.sessions(7, {1: "Race", 2: "Qualifying"}),
            landed.sessions(8, {1: "Race"}),
            landed.make_roster_response(1, (4, "ANN"), (5, None)),
            landed.laps(1, *pitting_laps, *no_stop_laps, (6, 1, 14), (6, 3, 30, True)),
            landed.laps(2, (4, 1, 8)),
            landed.stints(1, (4, 1, 2, "soft"), (4, 2, 5, "hard")),
        ],
    )
    order_df = queries.race_running_order(spark, data_dir).drop(
        "series_id", "session_key", "lap_time_ms"
    )
    assert rows_of(order_df) == [
        (4, 1, "ann", 10_000, 1, 0, None, None),
        (4, 2, "ann", 22_000, 1, 0, None, 0),
        (4, 3, "ann", 42_000, 2, 6_000, 6_000, -1),
        (4, 4, "ann", 51_000, 1, 0, None, 1),
        (4, 5, "ann", 62_000, 1, 0, None, 0),
        (5, 1, "timing_5", 10_000, 1, 0, None, None),
        (5, 2, "timing_5", 23_000, 2, 1_000, 1_000, -1),
        (5, 3, "timing_5", 36_000, 1, 0, None, 1),
        (6, 1, None, 14_000, 3, 4_000, 4_000, None),
        (6, 3, None, None, None, None, None, None),
    ]
    assert rows_of(
        queries.pit_stops(spark, data_dir).drop("series_id", "session_key")
    ) == [
        (4, 3, "ann", 1, "SOFT", "HARD", 9_000, 14_000, 1),
        (6, 3, None, 1, None, None, None, None, None),
    ]
