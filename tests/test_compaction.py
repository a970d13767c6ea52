"""Tests for warehouse compaction: data retention and resuming loads from the compacted copy."""

import pytest

from pitwall import cli
from pitwall.plans import cursors
from pitwall.plans.results import ResultsLoad
from pitwall.sources import listings
from pitwall.sources.manifest import Manifest, TrackedFeeds
from pitwall.streaming.monitors import TIMING_BOARD
from pitwall.upkeep.compaction import compact
from pitwall.upkeep.queries import compact_warehouse
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    DRIVERS,
    FAILED_REQUESTS,
    FIRST_APPEARANCES,
    LAP_TIMES,
    LOAD_JOURNAL,
    PROGRESS_LOG,
    RACE_RESULTS,
    REJECTED_RECORDS,
)
from tests import landed
from tests.delivering import land_responses, open_feeds, run, corrupt_files
from tests.landed import car, race
from tests.support import (
    make_arrow_table,
    list_parquet_files,
    append_parquet_file,
    rows_of,
)


@pytest.fixture
def old(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "old"))


@pytest.fixture
def new(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "new"))


def make_table_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table.columns, rows))


def stop(*_):
    raise InterruptedError


def test_load_resumes_after_compaction_without_reading_processed_files(old, new):
    stale = [
        landed.calendar(race(1)),
        landed.results(1, car("cy")),
        landed.results(3, status=500),
    ]
    current = [landed.results(1, car("ann")), landed.results(3, car("ann"), car(None))]
    landed_files = land_responses(
        old, *stale, landed.calendar(*map(race, (1, 2, 3))), *current
    )
    assert run(ResultsLoad, old) == 2

    corrupt_files(*landed_files)
    pruned_tables_df = compact(old, new.root, keep_runs=1).filter(
        "rows_after != rows_before"
    )
    assert rows_of(pruned_tables_df, "table_name", "rows_before", "rows_after") == [
        ("manifest/results/listed_calendar", 4, 3),
        ("manifest/results/responses", 6, 3),
    ]
    land_responses(old, landed.results(2, car("bob")))
    assert ResultsLoad(new, TrackedFeeds.open(old.root, new)).run() == 1
    assert rows_of(cursors.latest(new.read(PROGRESS_LOG)), "last_round") == [(3,)]
    assert [new.read(table).count() for table in (RACE_RESULTS, REJECTED_RECORDS)] == [
        3,
        1,
    ]


def test_compaction_merges_small_files_and_does_not_reuse_deleted_ids(
    spark, folder_of, new
):
    old = Warehouse(
        spark, folder_of(races=[(1, 1, 2024, 1)], drivers=[(1, 1, "a"), (2**40, 1)])
    )
    for result_id in range(50):
        append_parquet_file(
            old.location(RACE_RESULTS), RACE_RESULTS, [(result_id, 1, result_id, 1)]
        )
    old.delete(DRIVERS, old.read(DRIVERS).filter("driver_id > 1"))
    old.upsert(RACE_RESULTS, make_table_df(spark, RACE_RESULTS, [(7, 1, 7, 2)]))
    old.upsert(TIMING_BOARD, make_table_df(spark, TIMING_BOARD, [(1, 2, 3)]))
    files_before = list_parquet_files(old.root)

    assert cli.main(["compact", f"--warehouse={old.root}", f"--into={new.root}"]) == 0
    assert list_parquet_files(old.root) == files_before
    assert len(new.read(RACE_RESULTS).inputFiles()) == 1
    results = rows_of(new.read(RACE_RESULTS), "result_id", "constructor_id")
    assert results == [
        (result_id, 2 if result_id == 7 else 1) for result_id in range(50)
    ]
    assert rows_of(new.read(TIMING_BOARD), *TIMING_BOARD.key, "lap_count") == [
        (1, 2, 3)
    ]
    new.insert(DRIVERS, make_table_df(spark, DRIVERS, [(None, 1, "b")]))
    (existing_id,), (inserted_id,) = rows_of(new.read(DRIVERS), "driver_id")
    assert existing_id == 1 and inserted_id > 2**40


def test_compaction_retains_latest_runs_per_feed(spark, old, new):
    runs = [
        (1, 1, "timing"),
        *((run_number, 1, "results") for run_number in (1, 2, 9, 10)),
    ]
    old.append(LOAD_JOURNAL, make_table_df(spark, LOAD_JOURNAL, runs))
    old.append(FAILED_REQUESTS, make_table_df(spark, FAILED_REQUESTS, runs[:3]))
    old.append(
        PROGRESS_LOG, make_table_df(spark, PROGRESS_LOG, [(0, 1, "timing"), *runs[1:]])
    )
    with pytest.raises(ValueError):
        compact(old, new.root, keep_runs=0)
    compact(old, new.root, keep_runs=2)
    latest_runs = [(9, "results"), (10, "results")]
    assert rows_of(new.read(LOAD_JOURNAL), "run_number", "source") == [
        (1, "timing"),
        *latest_runs,
    ]
    assert rows_of(new.read(FAILED_REQUESTS), "run_number", "source") == [(1, "timing")]
    assert rows_of(new.read(PROGRESS_LOG), "write_id", "source") == [
        (0, "timing"),
        *latest_runs,
    ]


def test_compaction_resumes_after_failure_and_rejects_conflicting_targets(
    spark, folder_of, new
):
    old = Warehouse(spark, folder_of(lap_times=[(1, 9, 1), (1, 9, 1), (2, 9, 1)]))
    original_append = Warehouse.append
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="lap_times.* differs"
    ):
        patch.setattr(
            Warehouse,
            "append",
            lambda self, table, df, _: original_append(self, table, df.limit(1)),
        )
        compact(old, new.root)
    with pytest.raises(FileExistsError):
        compact(Warehouse(spark, folder_of()), new.root)

    compact(old, new.root)
    assert rows_of(new.read(LAP_TIMES), "lap_id") == [(1,), (1,), (2,)]
    for existing_root in (new.root, old.root):
        with pytest.raises(FileExistsError):
            compact(old, existing_root)


def test_compaction_preserves_first_appearances_after_partial_roster_write(old, new):
    land_responses(
        old,
        landed.make_roster_response(2, (4, "ANN")),
        landed.make_roster_response(3, (6, "ANN")),
    )
    open_feeds(old).at("drivers")
    land_responses(old, landed.make_roster_response(2))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Manifest, "_add_first_appearances", stop)
        open_feeds(old).at("drivers")
    compact(old, new.root)
    tables = (
        TrackedFeeds.open(old.root, new)
        .at("drivers")
        .flattened(listings.SCHEDULE_PARSERS)
    )
    assert rows_of(tables[FIRST_APPEARANCES.name], "driver_code", "driver_number") == [
        ("ANN", 6)
    ]
