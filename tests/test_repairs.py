"""Test repairs against hand-computed rows, interrupting after every write and then rerunning."""

import pytest

from pitwall import cli
from pitwall.repairs import skipped_races, split_drivers
from pitwall.repairs.result_revisions import RESULT_HISTORY, revise_results
from pitwall.sources.responses import Feeds
from pitwall.warehouse.facts import read_facts_since
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    CIRCUITS,
    DRIVERS,
    LAP_TIMES,
    PROGRESS_LOG,
    RACE_RESULTS,
    RACE_WEATHER,
    WEATHER_RESPONSES,
)
from tests import landed
from tests.landed import car, race
from tests.support import (
    run_with_interruptions,
    read_csv_report,
    list_parquet_files,
    append_parquet_file,
    rows_of,
)

DUPLICATE_DRIVER_TABLES = {
    "drivers": [
        *[(1, 1, "ann", "ANN", None, "Ash"), (2, 1, "timing_4", "ANN", None, "ASH")],
        *[
            (3, 1, "timing_5", "ANN", None, "ash"),
            (4, 2, "timing_4", "ANN", None, "Ash"),
        ],
        *[
            (5, 1, "timing_6", "ANN", None, "Ash"),
            (6, 1, "timing_7", "ANN", None, "Äsh"),
        ],
        *[(7, 1, "bo", "BO", None, "Elm"), (8, 1, "bo2", "BO", None, "Elm")],
        *[(9, 1, "timing_8", "BO", None, "Elm"), (10, 1, "cy"), (11, 1, "timing_9")],
    ],
    "lookup_names": [(1, "session_type", "R")],
    "races": [(1, 1, 2024, 1), (2, 1, 2024, 2)],
    "race_sessions": [(1, 1, 1), (2, 2, 1)],
    "race_results": [(1, 1, 1, 1), (2, 2, 5, 1)],
    "lap_times": [
        *[(1, 1, 2, 1, 90), (2, 1, 2, 1, 90), (3, 2, 1, 1, 91)],
        *[(4, 9, 2), (5, 1, 9, 1, 95)],
    ],
}


def test_interrupted_driver_merge_never_orphans_or_duplicates_laps(spark, folder_of):
    warehouse = Warehouse(spark, folder_of(**DUPLICATE_DRIVER_TABLES))
    for num_interruptions in run_with_interruptions(
        lambda: split_drivers.merge_drivers(warehouse)
    ):
        laps_df = warehouse.read(LAP_TIMES).join(warehouse.read(DRIVERS), "driver_id")
        assert rows_of(laps_df, "lap_id") == [(1,), (2,), (3,), (4,), (5,)]
    assert num_interruptions == 3

    merges_df = warehouse.read(split_drivers.DRIVER_MERGES)
    assert rows_of(merges_df) == [(2, 1, 1, "timing_4", 3), (3, 1, 1, "timing_5", 0)]
    unchanged_rows = [(n, 0, 0, int(n == 9), 0) for n in range(4, 12)]
    assert rows_of(split_drivers.merge_summary(warehouse)) == [
        (1, 2, 3, 4, 1),
        *unchanged_rows,
    ]
    files_before = list_parquet_files(warehouse.root)
    assert split_drivers.merge_drivers(warehouse) == 0
    assert list_parquet_files(warehouse.root) == files_before


def test_cli_repair_merges_drivers_and_publishes_combined_laps(
    spark, folder_of, tmp_path
):
    args = [
        f"--warehouse={folder_of(**DUPLICATE_DRIVER_TABLES)}",
        f"--output={tmp_path}/output",
    ]
    assert cli.main(["repair", "drivers", *args]) == 0
    pace_rows = read_csv_report(tmp_path / "output" / "reports" / "avg_lap_times")
    assert [row["driver_id"] for row in pace_rows] == ["1", "9", "1"]
    with pytest.raises(SystemExit):
        cli.main(["repair", "results", *args])


@pytest.fixture
def revisable(spark, folder_of):
    """Return a warehouse with its cursor past rounds 1 and 2, and a callable to revise results."""
    invalid_position = {**car("bob"), "position": "?"}
    demoted = {**car("ann", 5, team="red"), "points": None, "status": "Penalty"}
    data_dir = folder_of(
        progress_log=[(1, 1, "results", 2024, 2)],
        lookup_names=[(1, "status", "Finished")],
        drivers=[(1, 1, "ann"), (2, 1, "bob"), (3, 1, "cy")],
        constructors=[(1, 1, "blue")],
        races=[(n, 1, 2024, n) for n in (1, 2, 3)],
        race_results=[
            (n, race_id, driver, 1, 2, driver, 10.0, 1)
            for n, (race_id, driver) in enumerate(
                [(1, 1), (1, 2), (1, 3), (2, 3), (3, 3)], 1
            )
        ],
        feed_responses=[
            landed.results(
                1,
                demoted,
                invalid_position,
                car("dee", 1, "new", nationality="X"),
                car("dee"),
            ),
            landed.results(2, car(None)),
            landed.results(3, car("ann")),
        ],
    )
    warehouse = Warehouse(spark, data_dir)
    return warehouse, lambda: revise_results(
        warehouse, Feeds.open(spark, data_dir).at("results")
    )


def test_revise_results_inserts_updates_and_deletes_idempotently(revisable):
    warehouse, revise = revisable
    unchanged_rows = [
        (1, "bob", "kept", "blue", 2, 2, 10.0, "Finished", 2, 10.0),
        (2, "cy", "kept", "blue", 2, 3, 10.0, "Finished", 3, 10.0),
    ]
    assert rows_of(revise()) == [
        (1, "ann", "updated", "blue", 2, 5, 10.0, "Penalty", 1, 10.0),
        unchanged_rows[0],
        (1, "cy", "removed", None, None, None, None, None, 3, 10.0),
        (1, "dee", "inserted", "new", 2, 1, 10.0, "Finished", None, None),
        unchanged_rows[1],
    ]
    files_before = list_parquet_files(warehouse.root)
    assert rows_of(revise()) == [
        (1, "ann", "kept", "blue", 2, 5, 10.0, "Penalty", 5, 10.0),
        *unchanged_rows,
    ]
    assert list_parquet_files(warehouse.root) == files_before


def test_interrupted_revisions_are_applied_and_recorded_exactly_once(revisable):
    warehouse, revise = revisable
    assert len(list(run_with_interruptions(revise))) >= 6
    history_df = warehouse.read(RESULT_HISTORY)
    assert rows_of(
        history_df, "action", "result_id", "old_position", "new_position"
    ) == [
        ("inserted", None, None, 1),
        ("removed", 3, 3, None),
        ("updated", 1, 1, 5),
    ]
    results = rows_of(
        read_facts_since(warehouse, RACE_RESULTS, 0),
        "round",
        "api_driver_id",
        "position",
    )
    assert results == [
        (1, "ann", 5),
        (1, "bob", 2),
        (1, "dee", 1),
        (2, "cy", 3),
        (3, "cy", 3),
    ]
    assert warehouse.read(PROGRESS_LOG).count() == 1


def test_interrupted_race_repair_backfills_date_circuit_and_weather(spark, folder_of):
    calendar_entries = [
        *[race(1, "junk", lat=None), race(1), race(1, "2024-09-09", "Elsewhere")],
        *[race(2, circuit="Unused"), race(4, "2024-09-09", "New", lat="5")],
    ]
    skipped = [
        (1, None, 1),
        (2, 20240231, 3),
        (3, 20240310, 2),
        (4, 20240310, 9),
        (5, None, 1),
    ]
    data_dir = folder_of(
        circuits=[(1, "Short"), (2, "Ring", 7.0), (3, "Twin", 1.0, 2.0)],
        races=[
            (n, 1, 2024, n, None, date, circuit)
            for n, date, circuit in [*skipped, (6, 20240310, 3)]
        ],
        race_weather=[(1, 2, "a", 99.0)],
        feed_responses=[landed.calendar(*calendar_entries)],
        weather_responses=[
            landed.weather({"time": ["a", "b"], "temperature_2m": [1, 2]})
        ],
    )
    warehouse = Warehouse(spark, data_dir)

    def repair():
        return skipped_races.repair_races(warehouse, Feeds.open(spark, data_dir))

    assert len(list(run_with_interruptions(repair))) >= 5
    assert rows_of(skipped_races.repair_summary(warehouse)) == [
        (1, 20240310, "Ring", 1.0, 2.0, 2, "loaded"),
        (2, 20240310, "Twin", 1.0, 2.0, 1, "loaded"),
        (3, 20240310, "Ring", 1.0, 2.0, 2, "loaded"),
        (4, 20240310, "New", 5.0, 2.0, 0, "no_response"),
        (5, None, "Short", None, None, 0, "unrepaired"),
    ]
    assert rows_of(
        warehouse.read(CIRCUITS).filter("circuit_id > 3"), "circuit_name"
    ) == [("New",)]
    assert warehouse.read(RACE_WEATHER).count() == 6
    pending_requests = rows_of(skipped_races.pending_weather_requests(warehouse))
    assert pending_requests == [(5.0, 2.0, "2024-03-07", "2024-03-11", 1)]

    files_before = list_parquet_files(data_dir)
    assert repair() == 0
    assert list_parquet_files(data_dir) == files_before
    late_response = landed.weather({"time": ["a"]}, latitude=5.0)
    append_parquet_file(
        warehouse.location(WEATHER_RESPONSES), WEATHER_RESPONSES, [late_response]
    )
    assert repair() == 1
    assert skipped_races.pending_weather_requests(warehouse).isEmpty()
