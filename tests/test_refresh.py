"""Test the pipeline and its CLI end to end, from landed responses to published reports."""

import pytest

from pitwall import cli
from pitwall.plans.laps import LapLoad
from pitwall.quality.queries import audit_constraints
from pitwall.sources.landing import write_landing
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    RACE_RESULTS,
)
from tests import landed
from tests.landed import car, race
from tests.support import read_csv_report, rows_of


@pytest.fixture
def feeds_dir(folder_of):
    """Create responses from all three feeds for one race weekend, plus an empty warehouse."""
    return folder_of(
        feed_responses=[
            landed.calendar(race(1)),
            landed.results(
                1, car("bob", 1, code="BOB"), car("ann", 2, code="BOB"), car("cy", 3)
            ),
            landed.meetings(7),
            landed.sessions(7, {1: "Race"}),
            landed.make_roster_response(1, (4, "BOB"), (5, "NEW")),
            landed.laps(1, (4, 1, 90), (4, 2, 92), (5, 1, 95), (5, 2, 95)),
            landed.stints(1, (4, 1, 2, "soft")),
        ],
        weather_responses=[
            landed.weather({"time": [*"abc"], "temperature_2m": [9, 10, 11]})
        ],
    )


def test_cli_refresh_builds_warehouse_and_reports_from_scratch(
    spark, feeds_dir, tmp_path
):
    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "output"
    args = [
        f"--feeds={feeds_dir}",
        f"--warehouse={warehouse_dir}",
        f"--output={output_dir}",
    ]
    assert cli.main(["refresh", *args]) == 0

    winner = next(read_csv_report(output_dir / "reports" / "driver_statistics"))
    pace_rows = list(read_csv_report(output_dir / "reports" / "avg_lap_times"))
    assert [(row["driver_code"], row["avg_lap_time_sec"]) for row in pace_rows] == [
        ("BOB", "91.0"),
        ("NEW", "95.0"),
    ]
    assert (pace_rows[0]["driver_id"], winner["wins"]) == (winner["driver_id"], "1")
    chart_df = spark.read.parquet(str(output_dir / "charts" / "temp_vs_lap"))
    assert rows_of(chart_df, "avg_temperature_c", "lap_count", "correlation") == [
        (10.0, 12, 0.0)
    ]
    assert audit_constraints(spark, str(warehouse_dir)).filter("bad_rows > 0").isEmpty()


def test_cli_streams_results_into_new_warehouse(spark, feeds_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    args = [
        f"--feeds={feeds_dir}",
        f"--warehouse={warehouse.root}",
        f"--state={tmp_path}/state",
    ]
    assert cli.main(["stream", "results", *args]) == 0
    assert rows_of(warehouse.read(RACE_RESULTS), "position") == [(1,), (2,), (3,)]


def test_cli_lists_queries_and_saves_query_result(spark, feeds_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "valid_laps" in capsys.readouterr().out
    assert (
        cli.main(["query", "valid_laps", feeds_dir, f"--save={tmp_path / 'laps'}"]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "laps")).count() == 4
