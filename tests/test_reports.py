"""Test reports, chart tables and exports on small warehouses."""

import csv

import pytest

from pitwall.reports import exports, lap_report, pace, queries
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import LAP_REPORT, LAP_TIMES
from tests.support import make_df, append_parquet_file, rows_of

SESSION_TYPES = [
    (1, "session_type", "Q"),
    (2, "session_type", "R"),
    (3, "session_type", "SPR"),
]


@pytest.fixture
def two_series(folder_of):
    """Create series 1 (one driver in round 1, two in round 2) and series 2 (no driver codes)."""
    return folder_of(
        lookup_names=SESSION_TYPES,
        drivers=[
            (1, 1, "ann", "ANN"),
            (2, 1, "bob", "BOB"),
            (3, 2, "cy"),
            (4, 2, "dee"),
        ],
        races=[
            (1, 1, 2024, 1),
            (2, 1, 2024, 2),
            (3, 2, 2024, 1),
            (4, 2, 2024, 2),
            (5, 3, 2024, 1),
        ],
        race_sessions=[(1, 1, 2), (2, 2, 2), (3, 3, 2), (4, 4, 2), (5, 2, 3)],
        lap_times=[
            (1, 1, 1, 1, 90_000),
            (2, 2, 1, 1, 93_000),
            (3, 2, 2, 1, 92_000),
            (4, 5, 2, 1, 80_000),
            (5, 3, 3, 1, 95_000),
            (6, 3, 4, 1, 95_000),
            (7, 4, 3, 1, 70_000),
            (8, 2, 2, 2, None),
        ],
        race_weather=[(1, 1, "a", 20.1), (2, 1, "b"), (3, 3, "a", 5.0)]
        + [(10 + hour, 2, f"h{hour}", 20.1) for hour in range(7)],
    )


def test_temp_vs_lap_counts_lap_weather_pairs_and_excludes_sprints(spark, two_series):
    df = queries.temp_vs_lap(spark, two_series).filter("race_id = 2")
    assert rows_of(df, "avg_lap_time_ms", "weather_obs_count", "lap_count") == [
        (92_500, 7, 14)
    ]


def test_correlation_is_zero_for_fewer_than_two_races_and_null_when_constant(
    spark, two_series
):
    correlations_df = queries.temp_lap_correlation(spark, two_series)
    assert rows_of(correlations_df) == [(1, 2, None), (2, 1, 0.0), (3, 0, 0.0)]


def test_pace_ranking_uses_selected_race_unless_series_has_one_driver_code(
    spark, two_series
):
    ranking_df = queries.pace_ranking(spark, two_series, race=(2024, 2))
    assert rows_of(
        ranking_df, "series_id", "bar_order", "round", "driver_id", "layout"
    ) == [
        (1, 1, 2, 2, "by_driver"),
        (1, 2, 2, 1, "by_driver"),
        (2, 1, 1, 3, "by_race"),
        (2, 2, 1, 4, "by_race"),
        (2, 3, 2, 3, "by_race"),
    ]


def test_fastest_pair_does_not_fall_back_to_later_race(spark, two_series):
    pairs_df = queries.fastest_pair(spark, two_series)
    assert rows_of(pairs_df, "series_id", "pace_rank", "driver_id") == [
        (2, 1, 3),
        (2, 2, 4),
    ]


def test_lap_progression_filters_to_selected_drivers_and_race_session(
    spark, two_series
):
    laps_df = queries.lap_progression(
        spark, two_series, race=(2024, 2), codes=["BOB", "BOB"]
    )
    assert rows_of(laps_df) == [(3, 1, 2024, 2, "BOB", 1, 92_000, 92.0)]
    assert queries.lap_progression(spark, two_series).isEmpty()
    with pytest.raises(ValueError):
        queries.lap_progression(spark, two_series, codes=["BOB"])


def test_top_movers_falls_back_to_first_results_when_no_positions_change(
    spark, folder_of
):
    unchanged_results = [(n, 1, n, 1, n, n) for n in range(1, 21)]
    reversed_results = [(100 + n, 2, n, 1, n, 22 - n) for n in range(1, 22)]
    data_dir = folder_of(
        drivers=[(n, 1, f"driver{n}") for n in range(1, 22)],
        constructors=[(1, 1, "blue")],
        races=[(1, 1, 2024, 1), (2, 2, 2024, 1)],
        race_results=unchanged_results + reversed_results,
    )
    movers = rows_of(
        queries.top_movers(spark, data_dir), "series_id", "bar_order", "driver_id"
    )
    assert [driver for series, _, driver in movers if series == 1] == [*range(1, 16)]
    assert [driver for series, _, driver in movers if series == 2] == [
        *range(1, 9),
        *range(14, 22),
    ]


def test_incremental_lap_merge_is_idempotent_and_matches_full_recompute(
    spark, two_series
):
    warehouse = Warehouse(spark, two_series)
    lap_report.create(warehouse)
    append_parquet_file(
        warehouse.location(LAP_TIMES),
        LAP_TIMES,
        [(9, 2, 2, 3, 60_000), (10, 1, 2, 1, 99_000)],
    )
    lap_report.merge_laps_after(warehouse, 8)
    lap_report.merge_laps_after(warehouse, 8)
    assert rows_of(warehouse.read(LAP_REPORT)) == rows_of(pace.avg_lap_times(warehouse))


def test_export_round_trips_sorted_standard_csv_and_overwrites_when_empty(
    spark, tmp_path
):
    texts = [
        "a,b",
        'say "hi"',
        "a\r\nb",
        "a\rb",
        "a\n",
        " pad\t",
        "back\\",
        "é🏁",
        "#",
        "",
        None,
    ]
    df = make_df(spark, "id bigint, text string", list(enumerate(texts))).repartition(3)
    report_dir = tmp_path / "report"
    exports.write_csv(df, str(report_dir), ["id"])
    assert rows_of(exports.read_csv(spark, str(report_dir), df.schema)) == list(
        enumerate(texts)
    )

    written_texts = []
    for path in sorted(report_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            written_texts += [row["text"] for row in csv.DictReader(file)]
    assert written_texts == [text or "" for text in texts]

    exports.write_csv(df.limit(0), str(report_dir), ["id"])
    assert [path.read_text() for path in report_dir.glob("*.csv")] == ["id,text\n"]
