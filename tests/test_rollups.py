"""Test the persisted lap and weather rollups, which let a refresh aggregate only new rows."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pitwall.reports import pace, temperature
from pitwall.reports.exports import compute_reports
from pitwall.warehouse.rollups import LAP_ROLLUP, Rollup, Totals
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import LAP_TIMES, RACE_WEATHER
from tests.support import (
    make_arrow_table,
    list_parquet_files,
    append_parquet_file,
    rows_of,
)


def lap(lap_id, session_id, lap_time_ms, compound_id=None):
    return (lap_id, session_id, 1, lap_id, lap_time_ms, None, None, None, compound_id)


@pytest.fixture
def warehouse(spark, folder_of):
    data_dir = folder_of(
        lookup_names=[
            (1, "session_type", "R"),
            (2, "compound", "SOFT"),
            (3, "compound", "WET"),
        ],
        races=[(1, 1, 2024, 1), (2, 1, 2024, 2)],
        race_sessions=[(1, 1, 1), (2, 2, 1)],
        lap_times=[lap(10, 1, 90, 2), lap(11, 1, 94, 2), lap(12, 2, None, 3)],
        race_weather=[(1, 1, "a", 0.1), (2, 1, "b", 0.1), (3, 2, "a", None)],
    )
    return Warehouse(spark, data_dir)


def get_session_lap_totals(warehouse):
    totals_df = LAP_ROLLUP.update(Warehouse(warehouse.spark, warehouse.root))
    return rows_of(pace.lap_totals(warehouse, ["session_id"], totals_df))


def add_laps(warehouse, *laps):
    append_parquet_file(warehouse.location(LAP_TIMES), LAP_TIMES, laps)


def corrupt_data_pages(path):
    """Simulate corruption by overwriting a Parquet file's data pages, leaving its footer intact."""
    data_size = os.path.getsize(path) - pq.read_metadata(path).serialized_size - 12
    with Path(path).open("r+b") as file:
        file.seek(4)
        file.write(b"\xff" * data_size)


def test_update_reads_only_new_rows_and_skips_write_when_up_to_date(warehouse):
    assert get_session_lap_totals(warehouse) == [
        (1, 184, 2, 90, 94),
        (2, None, 0, None, None),
    ]
    for path in list_parquet_files(warehouse.location(LAP_TIMES)):
        corrupt_data_pages(path)
    add_laps(warehouse, lap(13, 1, 80, 2), lap(14, 2, 70))
    assert get_session_lap_totals(warehouse) == [
        (1, 264, 3, 80, 94),
        (2, 70, 1, 70, 70),
    ]
    files_before = list_parquet_files(warehouse.root)
    LAP_ROLLUP.update(warehouse)
    assert list_parquet_files(warehouse.root) == files_before


def test_rollup_part_without_commit_marker_is_ignored(warehouse, monkeypatch):
    def fail_commit_once(*_):
        monkeypatch.undo()
        raise InterruptedError

    LAP_ROLLUP.update(warehouse)
    add_laps(warehouse, lap(13, 1, 80))
    monkeypatch.setattr(Rollup, "_commit", fail_commit_once)
    with pytest.raises(InterruptedError):
        LAP_ROLLUP.update(warehouse)
    add_laps(warehouse, lap(14, 1, 70))
    assert get_session_lap_totals(warehouse)[0] == (1, 334, 4, 70, 94)


def test_upserts_and_manual_file_changes_trigger_full_rebuild(spark, warehouse):
    LAP_ROLLUP.update(warehouse)
    updated_laps = make_arrow_table(LAP_TIMES.columns, [lap(10, 2, 91)])
    warehouse.upsert(LAP_TIMES, spark.createDataFrame(updated_laps))
    expected_totals = [(1, 94, 1, 94, 94), (2, 91, 1, 91, 91)]
    assert get_session_lap_totals(warehouse) == expected_totals

    files_before = list_parquet_files(warehouse.location(LAP_TIMES))
    add_laps(warehouse, lap(5, 1, 60), lap(20, 1, 100))
    assert get_session_lap_totals(warehouse)[0] == (1, 254, 3, 60, 100)
    (added_file,) = list_parquet_files(warehouse.location(LAP_TIMES)) - files_before
    added_file.unlink()
    assert get_session_lap_totals(warehouse) == expected_totals


def test_reports_from_incremental_rollups_match_full_recompute(warehouse):
    Totals.updated(warehouse)
    add_laps(warehouse, lap(13, 1, 80, 2), lap(14, 2, 70))
    append_parquet_file(
        warehouse.location(RACE_WEATHER),
        RACE_WEATHER,
        [(4, 1, "c", 0.1), (5, 1, "d", None)],
    )
    report_names = ["tyre_performance", "temp_vs_lap"]
    reports, _ = compute_reports(warehouse, report_names, Totals.updated(warehouse))
    assert rows_of(reports["tyre_performance"]) == rows_of(
        pace.tyre_performance(warehouse)
    )
    assert rows_of(reports["temp_vs_lap"]) == rows_of(
        temperature.temp_vs_lap(warehouse)
    )
    assert rows_of(reports["temp_vs_lap"], "avg_temperature_c", "lap_count") == [
        (0.1, 9)
    ]


def test_rollups_are_empty_when_source_tables_are_missing(spark, tmp_path):
    assert all(
        totals_df.isEmpty()
        for totals_df in Totals.updated(Warehouse(spark, str(tmp_path)))
    )
