"""Tests for incremental loads: cursors, row caps, retries and recovery."""

from pathlib import Path

import pytest

from pitwall.plans import cursors
from pitwall.plans.laps import LapLoad
from pitwall.plans.results import ResultsLoad
from pitwall.plans.weather import WeatherLoad
from pitwall.sources.manifest import TrackedFeeds
from pitwall.sources.responses import Feeds
from pitwall.warehouse.facts import read_facts_since
from pitwall.warehouse.lookups import read_sessions_with_race, with_name
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    DRIVERS,
    FEED_RESPONSES,
    LAP_TIMES,
    PROGRESS_LOG,
    RACE_RESULTS,
    RACE_WEATHER,
    RACES,
    REJECTED_RECORDS,
    SKIPPED_RACES,
)
from tests import landed
from tests.landed import car, race
from tests.support import append_parquet_file, rows_of


@pytest.fixture
def run(spark):
    """Return a load runner that uses one directory for both the responses and the warehouse."""

    def run_load(load_cls, data_dir, row_cap=None, seasons=None):
        warehouse = Warehouse(spark, data_dir)
        return load_cls(
            warehouse, TrackedFeeds.open(data_dir, warehouse), seasons, row_cap
        ).run()

    return run_load


def read_cursor(warehouse):
    cursor_df = cursors.latest(warehouse.read(PROGRESS_LOG))
    return rows_of(cursor_df, "last_season", "last_round", "last_event")


def test_missing_response_blocks_cursor_and_empty_response_stays_pending(
    spark, folder_of, run
):
    data_dir = folder_of(
        feed_responses=[
            landed.calendar(*map(race, (1, 2, 3, 4))),
            landed.results(1, car("ann", 1), car("ann", 9), car(None)),
            landed.results(2, car("ann"), status=500),
            landed.results(3, car("ann", 3)),
            landed.results(4),
        ]
    )
    warehouse = Warehouse(spark, data_dir)
    assert run(ResultsLoad, data_dir) == 2
    assert read_cursor(warehouse) == [(2024, 1, None)]

    append_parquet_file(
        warehouse.location(FEED_RESPONSES),
        FEED_RESPONSES,
        [landed.results(2, car("bob", 2))],
    )
    assert run(ResultsLoad, data_dir) == 1
    assert read_cursor(warehouse) == [(2024, 3, None)]
    results_df = read_facts_since(warehouse, RACE_RESULTS, 0)
    assert rows_of(results_df, "round", "api_driver_id", "position") == [
        (1, "ann", 1),
        (2, "bob", 2),
        (3, "ann", 3),
    ]
    assert rows_of(warehouse.read(RACES), "round") == [(1,), (2,), (3,), (4,)]
    rejected = rows_of(warehouse.read(REJECTED_RECORDS), "pos", "reason")
    assert rejected == [(1, "repeat"), (2, "no_driver")]


def test_next_run_completes_race_truncated_by_row_cap(spark, folder_of, run):
    cars = [car(name) for name in ("dee", "cy", "bob")]
    responses = [landed.results(round_number, *cars) for round_number in (1, 2)]
    data_dir = folder_of(feed_responses=[landed.calendar(race(1), race(2)), *responses])
    warehouse = Warehouse(spark, data_dir)

    assert run(ResultsLoad, data_dir, row_cap=4) == 4
    assert read_cursor(warehouse) == [(2024, 1, None)]
    partial_race_df = read_facts_since(warehouse, RACE_RESULTS, 0).filter("round = 2")
    assert rows_of(partial_race_df, "api_driver_id") == [("dee",)]

    assert run(ResultsLoad, data_dir, row_cap=4) == 2
    assert read_cursor(warehouse) == [(2024, 2, None)]


def test_loading_later_season_does_not_advance_cursor_past_earlier_season(
    spark, folder_of, run
):
    responses = [
        response
        for season in (2023, 2024)
        for response in (
            landed.calendar(race(1, season=season), season=season),
            landed.results(1, car("ann"), season=season),
        )
    ]
    data_dir = folder_of(feed_responses=responses)
    assert run(ResultsLoad, data_dir, seasons=[2024]) == 1
    assert read_cursor(Warehouse(spark, data_dir)) == []
    assert run(ResultsLoad, data_dir) == 1
    assert read_cursor(Warehouse(spark, data_dir)) == [(2024, 1, None)]


def test_load_reads_only_partitions_with_pending_rounds(spark, folder_of, tmp_path):
    partitions = list(
        enumerate((series, year) for series in (1, 2, 3) for year in (2022, 2023, 2024))
    )
    data_dir = folder_of(
        progress_log=[(1, 1, "results", 2023, 1), (2, 2, "results", 2024, 1)],
        drivers=[(series, series, "ann") for series in (1, 2, 3)],
        races=[(n, series, year, 1) for n, (series, year) in partitions],
        race_results=[(n, n, series, 1) for n, (series, _) in partitions],
        feed_responses=[
            response
            for _, (series, year) in partitions
            for response in (
                landed.calendar(race(1, season=year), season=year, series=series),
                landed.results(1, car("ann"), car("bob"), season=year, series=series),
            )
        ],
    )
    root = (
        Warehouse(spark, data_dir)
        .copy_to(str(tmp_path / "copy"), ResultsLoad.tables)
        .root
    )
    pending_partitions = {"part=2024_1", "part=2022_3", "part=2023_3", "part=2024_3"}
    result_files = list(Path(root).glob("race_results.parquet/*/*.parquet"))
    assert len(result_files) == 9
    for path in result_files:
        if path.parent.name not in pending_partitions:
            # Deliberately corrupt the file so that any attempt to read it fails.
            path.write_bytes(b"unreadable")
    assert ResultsLoad(
        Warehouse(spark, root), Feeds.open(spark, data_dir)
    ).run() == len(pending_partitions)


def test_duplicate_dimension_keys_do_not_fan_out_results(spark, folder_of, run):
    data_dir = folder_of(
        lookup_names=[(1, "status", "Finished"), (2, "status", "Finished")],
        races=[(1, 1, 2024, 1), (2, 1, 2024, 1)],
        drivers=[(1, 1, "ann"), (2, 1, "ann"), (3, 1, "bob"), (4, 1, "bob")],
        race_results=[(1, 2, 2, 1)],
        feed_responses=[
            landed.calendar(race(1)),
            landed.results(1, car("ann"), car("bob")),
        ],
    )
    assert run(ResultsLoad, data_dir) == 1
    results_df = Warehouse(spark, data_dir).read(RACE_RESULTS)
    assert rows_of(results_df, "race_id", "driver_id", "status_id") == [
        (1, 3, 1),
        (2, 2, None),
    ]


def test_lap_load_recovers_from_partial_write(spark, folder_of, run, monkeypatch):
    data_dir = folder_of(
        drivers=[(1, 1, "ann", "ANN")],
        feed_responses=[
            landed.meetings(7, 8),
            landed.sessions(7, {1: "Race", 2: "Practice 1"}),
            landed.make_roster_response(1, (4, "ANN"), (5, "NEW")),
            landed.laps(1, (4, 1, 90), (4, 1, 99), (4, 2, 91), (5, 1, 92), (6, 1, 93)),
            landed.stints(1, (4, 1, 1, "soft")),
            landed.track_weather(1, 30),
            landed.sessions(8, {3: "Qualifying"}),
            landed.make_roster_response(3, (9, "LATE")),
            landed.laps(3, (9, 1, 80)),
        ],
    )
    warehouse = Warehouse(spark, data_dir)
    original_append = Warehouse.append

    def fail_after_partial_write(self, table, rows):
        if table is not LAP_TIMES:
            return original_append(self, table, rows)
        original_append(self, table, rows.filter("lap_number = 1"))
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "append", fail_after_partial_write)
        run(LapLoad, data_dir)
    assert read_cursor(warehouse) == []

    assert run(LapLoad, data_dir) == 1
    assert read_cursor(warehouse) == [(2024, 1, "Meeting 7")]
    laps_df = read_facts_since(warehouse, LAP_TIMES, 0)
    assert rows_of(
        laps_df, "api_driver_id", "lap_time_ms", "compound", "fresh_tyre"
    ) == [
        ("ann", 90_000, "SOFT", 1),
        ("ann", 91_000, None, 0),
        ("timing_5", 92_000, None, 0),
    ]
    drivers_df = with_name(warehouse.read(DRIVERS), warehouse, "nationality")
    assert rows_of(drivers_df, "api_driver_id", "nationality") == [
        ("ann", None),
        ("timing_5", "XX"),
    ]
    sessions = rows_of(
        read_sessions_with_race(warehouse), "round", "session_type", "track_temp"
    )
    assert sessions == [(1, "R", 30.0), (2, "Q", None)]


def test_weather_load_shares_response_across_races_and_advances_past_skipped_races(
    spark, folder_of, run
):
    def make_race_row(round_number, circuit_id, date_key=20240310):
        return (round_number, 1, 2024, round_number, None, date_key, circuit_id)

    hourly = {"time": ["t1", "t1", " ", "t2"], "temperature_2m": [None, 11, 12, 13]}
    data_dir = folder_of(
        circuits=[(1, "Ring", 1.0, 2.0), (2, "Unplaced"), (3, "Unanswered", 5.0, 5.0)],
        races=[
            make_race_row(1, 1),
            make_race_row(2, 1),
            make_race_row(3, 9),
            make_race_row(4, 2),
            make_race_row(5, 1, 20240231),
            make_race_row(6, 3),
        ],
        race_weather=[(1, 2, "t2", 99.0)],
        weather_responses=[landed.weather(hourly)],
    )
    warehouse = Warehouse(spark, data_dir)
    assert run(WeatherLoad, data_dir) == 3
    assert run(WeatherLoad, data_dir) == 0
    assert rows_of(
        warehouse.read(RACE_WEATHER), "race_id", "obs_time", "temperature_c"
    ) == [
        (1, "t1", None),
        (1, "t2", 13.0),
        (2, "t1", None),
        (2, "t2", 99.0),
    ]
    assert rows_of(warehouse.read(SKIPPED_RACES), "race_id", "skip_reason") == [
        (3, "no_circuit"),
        (4, "no_coordinates"),
        (5, "no_date"),
    ]
    assert read_cursor(warehouse) == [(2024, 5, None)]
