"""Test the retention rules that determine which landed files can be archived."""

from pathlib import Path

from pitwall import cli
from pitwall.plans.results import ResultsLoad
from pitwall.upkeep.queries import response_retention
from pitwall.warehouse.store import Warehouse
from tests import landed
from tests.delivering import land_responses, open_feeds, run, corrupt_files
from tests.landed import car, race
from tests.support import read_csv_report, list_parquet_files, rows_of


def test_response_is_retained_until_cursor_passes_all_dependent_rounds(
    spark, folder_of
):
    racing_cases = [
        (landed.results(1), "superseded"),
        (landed.results(1), "passed"),
        (landed.results(1, status=500), "unreadable"),
        (landed.results(1, series=2), "pending"),
        (landed.results(None), "unplaced"),
        (landed.meetings(7, 8), "listed"),
        (landed.sessions(7, {1: "Race", 2: "Practice"}), "listed"),
        (landed.sessions(8, {2: "Race"}), "listed"),
        (landed.laps(1), "passed"),
        (landed.laps(2), "pending"),
        (landed.laps(3), "unplaced"),
    ]
    state_by_latitude = {1.0: "pending", 3.0: "passed", 5.0: "unplaced"}
    weather_cases = [
        (landed.weather({}, lat), state) for lat, state in state_by_latitude.items()
    ]
    race_specs = [(1, 1, 1), (1, 2, 2), (2, 1, 1)]
    data_dir = folder_of(
        feed_responses=[response for response, _ in racing_cases] * 2,
        weather_responses=[response for response, _ in weather_cases],
        progress_log=[
            *[(1, 1, "results", 2024, 1), (2, 1, "timing", 2024, 1)],
            (3, 1, "weather", 2024, 2),
        ],
        circuits=[(1, "Ring", 1.0, 2.0), (2, "Park", 3.0, 2.0)],
        races=[
            (race_id, series, 2024, round_, None, 20240310, circuit)
            for race_id, (series, round_, circuit) in enumerate(race_specs)
        ],
    )
    expected = [
        (response["response_id"], state)
        for response, state in racing_cases + weather_cases
    ]
    assert (
        rows_of(response_retention(spark, data_dir), "response_id", "state") == expected
    )


def test_load_succeeds_after_deleting_files_listed_as_archivable(
    spark, folder_of, tmp_path
):
    warehouse = Warehouse(spark, folder_of(progress_log=[(1, 1, "results", 2024, 2)]))
    calendar = landed.calendar(*map(race, (1, 2, 3)))
    archivable = land_responses(
        warehouse, calendar, landed.results(1, car("ann")), landed.results(3)
    )
    land_responses(
        warehouse, landed.results(2), landed.results(3, car("ann")), name="mixed.json"
    )
    open_feeds(warehouse).at("results")
    corrupt_files(*archivable)

    files_before = list_parquet_files(warehouse.root)
    root = warehouse.root
    args = [f"--feeds={root}", f"--warehouse={root}", f"--save={tmp_path}/list"]
    assert cli.main(["archivable", *args]) == 0
    assert list_parquet_files(root) == files_before
    rows = list(read_csv_report(tmp_path / "list"))
    retained = [
        (x["file"], x["pending"], x["passed"])
        for x in rows
        if x["archivable"] == "false"
    ]
    assert retained == [("endpoint=results/mixed.json", "1", "1")]
    assert {Path(root, row["file"]) for row in rows} >= set(archivable)

    for path in archivable:
        path.unlink()
    assert run(ResultsLoad, warehouse) == 1
