"""Tests for the landing file manifest: skipping processed files and recovering from failures."""

from pathlib import Path

import pytest

from pitwall.plans import cursors, journal
from pitwall.plans.laps import LapLoad
from pitwall.plans.results import ResultsLoad
from pitwall.sources import listings
from pitwall.warehouse.facts import read_facts_since
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    FAILED_REQUESTS,
    FIRST_APPEARANCES,
    LAP_TIMES,
    LOAD_JOURNAL,
    PROGRESS_LOG,
    UNREADABLE_RESPONSES,
)
from tests import landed
from tests.delivering import land_responses, open_feeds, run, corrupt_files
from tests.landed import car, race
from tests.support import run_with_interruptions, rows_of


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse whose root is also the landing directory."""
    return Warehouse(spark, str(tmp_path / "odd name+"))


def test_later_run_skips_files_of_completed_and_unchanged_pending_rounds(warehouse):
    initial_results = [
        landed.results(1, car("ann")),
        landed.results(3, car("ann"), car(None)),
    ]
    old_files = land_responses(
        warehouse, landed.calendar(*map(race, (1, 2, 3))), *initial_results
    )
    assert run(ResultsLoad, warehouse) == 2

    corrupt_files(*old_files)
    land_responses(warehouse, landed.results(2, car("bob")))
    assert run(ResultsLoad, warehouse) == 1
    journal_df = journal.read_run(warehouse, LOAD_JOURNAL, 2)
    assert rows_of(
        journal_df, "round", "outcome", "new_rows", "rejected_rows", "stored_rows"
    ) == [
        (2, "loaded", 1, 0, 1),
        (3, "nothing_new", 0, 1, 1),
    ]
    assert rows_of(cursors.latest(warehouse.read(PROGRESS_LOG)), "last_round") == [(3,)]


def test_first_appearances_reflect_revised_rosters_without_reparsing_old_files(
    warehouse,
):
    def land_and_get_first_numbers(*rosters):
        paths = land_responses(warehouse, *rosters)
        tables = (
            open_feeds(warehouse).at("drivers").flattened(listings.SCHEDULE_PARSERS)
        )
        corrupt_files(*paths)
        first_appearances_df = listings.first_appearances(
            tables[FIRST_APPEARANCES.name]
        )
        return dict(rows_of(first_appearances_df, "driver_code", "driver_number"))

    initial_rosters = [
        landed.make_roster_response(2, (4, "ANN"), (5, "BOB")),
        landed.make_roster_response(3, (6, "ANN"), (7, None)),
    ]
    assert land_and_get_first_numbers(*initial_rosters) == {"ANN": 4, "BOB": 5}
    later_rosters = [
        landed.make_roster_response(1, (8, "CY")),
        landed.make_roster_response(2),
        landed.make_roster_response(9, (1, "ANN"), (2, "CY")),
    ]
    assert land_and_get_first_numbers(*later_rosters) == {"ANN": 6, "CY": 8}

    session_responses = [
        landed.sessions(7, {9: "Race"}),
        landed.laps(9, (1, 1, 90)),
        landed.stints(9),
    ]
    land_responses(warehouse, landed.meetings(7), *session_responses)
    assert run(LapLoad, warehouse) == 1
    assert rows_of(read_facts_since(warehouse, LAP_TIMES, 0), "api_driver_id") == [
        ("timing_6",)
    ]


def test_interruption_after_any_write_does_not_lose_or_duplicate_manifest_rows(
    warehouse,
):
    calendar = landed.calendar(race(1), race(2))
    failed_response = landed.results(1, status=500)
    land_responses(
        warehouse,
        calendar,
        calendar,
        failed_response,
        failed_response,
        name="twice.json",
    )
    assert list(run_with_interruptions(lambda: open_feeds(warehouse).at("calendar")))

    manifest = open_feeds(warehouse).manifests["results"]
    assert rows_of(manifest.files(), "file", "responses", "unreadable") == [
        ("endpoint=calendar/twice.json", 2, 0),
        ("endpoint=results/twice.json", 2, 2),
    ]
    assert rows_of(manifest.attempts(), "failure") == [(None,), ("http_error",)]
    races_df = manifest.responses.flattened(listings.CALENDAR_PARSERS)["calendar"]
    assert rows_of(races_df, "round") == [(1,), (2,)]
    assert warehouse.read(UNREADABLE_RESPONSES).count() == 1


def test_appended_file_is_reread_and_archived_file_is_flagged_for_retry(warehouse):
    name = "day=1/a b+[1]%20{x}.json"
    (appended_file,) = land_responses(
        warehouse, landed.results(1, car("ann")), name=name
    )
    archived_files = land_responses(
        warehouse, landed.calendar(*map(race, (1, 2, 3))), landed.results(3)
    )
    open_feeds(warehouse).at("results")

    appended_file.write_text(appended_file.read_text() + "a made-up stray line\n")
    land_responses(warehouse, landed.results(2, car("ann")), name=name)
    for path in archived_files:
        path.unlink()
    assert run(ResultsLoad, warehouse) == 2
    assert rows_of(warehouse.read(FAILED_REQUESTS), "round", "outcome") == [
        (3, "file_missing")
    ]
    versions_df = (
        open_feeds(warehouse).manifests["results"].files().filter("file LIKE '%day%'")
    )
    assert rows_of(versions_df, "file", "responses", "stray_lines") == [
        (f"endpoint=results/{name}", 1, 0),
        (f"endpoint=results/{name}", 2, 1),
    ]


def test_empty_file_and_feed_without_files_return_no_responses(warehouse):
    Path(warehouse.root, "endpoint=weather").mkdir(parents=True)
    Path(warehouse.root, "endpoint=weather", "empty.json").touch()
    feeds = open_feeds(warehouse)
    assert feeds.weather.current().isEmpty()
    assert feeds.at("drivers").flattened(listings.SCHEDULE_PARSERS)["drivers"].isEmpty()


def test_endpoint_directories_without_data_files_raise_file_not_found(warehouse):
    Path(warehouse.root, "endpoint=laps").mkdir(parents=True)
    Path(warehouse.root, "endpoint=laps", "_SUCCESS").touch()
    with pytest.raises(FileNotFoundError):
        open_feeds(warehouse)
