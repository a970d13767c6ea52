"""Streaming jobs across restarts, with late and out-of-order responses."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pitwall.matching.queries import resolve_drivers
from pitwall.quality.queries import audit_constraints
from pitwall.sources.responses import Feeds
from pitwall.streaming import loads, monitors
from pitwall.streaming.streams import read_parquet_stream
from pitwall.warehouse import folded_log
from pitwall.warehouse.facts import read_facts_since
from pitwall.warehouse.folded_log import FOLD_EVERY
from pitwall.warehouse.lookups import read_sessions_with_race
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    CONSTRUCTORS,
    DRIVERS,
    FEED_RESPONSES,
    LAP_TIMES,
    RACE_WEATHER,
    RACES,
    REJECTED_RECORDS,
    WEATHER_RESPONSES,
)
from tests import landed
from tests.landed import car, race
from tests.support import append_parquet_file, rows_of


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Land responses, restart a load from its saved state, and return all rows it has added.

    Journals are compacted after every second batch so later batches depend on compacted state.
    """
    monkeypatch.setattr(folded_log, "FOLD_EVERY", 2)

    def run(job_cls, data_dir, *responses):
        table = FEED_RESPONSES if "endpoint" in responses[0] else WEATHER_RESPONSES
        append_parquet_file(tmp_path / "landing", table, responses)
        job = job_cls(
            Warehouse(spark, data_dir),
            Feeds.open(spark, data_dir),
            str(tmp_path / "state"),
        )
        job.start(
            read_parquet_stream(spark, str(tmp_path / "landing"), table)
        ).awaitTermination()
        return job.added()

    return run


def test_results_wait_for_calendar_and_reflect_current_response(
    spark, folder_of, deliver, tmp_path
):
    data_dir = folder_of(
        races=[(1, 1, 2024, 1)], drivers=[(1, 1, "old")], race_results=[(1, 1, 1, 1)]
    )

    def process_batch(*responses):
        added = deliver(loads.ContinuousResultsLoad, data_dir, *responses)
        return rows_of(added, "round", "api_driver_id", "position")

    stale_response = landed.results(1, car("ghost"))
    initial_response = landed.results(1, car("old"), car("ann", 1), car("bob", 2))
    assert process_batch(initial_response, landed.results(2, car("ann"))) == []
    assert process_batch(landed.calendar(race(1), race(2))) == [
        (1, "ann", 1),
        (1, "bob", 2),
        (2, "ann", 1),
    ]
    revisions = [landed.results(1, car("bob", 1)), landed.calendar(race(1))]
    assert process_batch(*revisions) == [(1, "bob", 1)]
    assert process_batch(
        stale_response, initial_response, landed.results(1, status=500)
    ) == [(1, "bob", 1)]

    def read_compacted_rows(journal_name, *columns):
        (segment,) = folded_log.CompactedLog(
            spark, f"{tmp_path}/state/{journal_name}"
        ).segments()
        return rows_of(spark.read.parquet(segment.path), *columns)

    assert read_compacted_rows("index", "round") == [(None,), (1,), (2,)]
    assert read_compacted_rows("listed_calendar", "round") == [(1,)]
    assert read_compacted_rows("claimed_drivers", "api_driver_id") == [("bob",)]


def test_laps_wait_for_stints_and_reflect_roster_and_meeting_updates(
    spark, folder_of, deliver
):
    data_dir = folder_of()

    def process_batch(*responses):
        added = deliver(loads.ContinuousLapLoad, data_dir, *responses)
        return rows_of(added, "round", "api_driver_id", "lap_time_ms", "compound")

    schedule = [landed.meetings(7), landed.sessions(7, {5: "Race"})]
    assert (
        process_batch(
            *schedule,
            landed.make_roster_response(5, (4, "NEW")),
            landed.laps(5, (4, 1, 90)),
        )
        == []
    )
    late_responses = [landed.stints(5, (4, 1, 9, "soft")), landed.track_weather(5, 31)]
    assert process_batch(*late_responses) == [(1, "timing_4", 90_000, "SOFT")]
    assert rows_of(
        read_sessions_with_race(Warehouse(spark, data_dir)), "track_temp"
    ) == [(31.0,)]
    assert process_batch(landed.make_roster_response(2, (8, "NEW"))) == [
        (1, "timing_8", 90_000, "SOFT")
    ]
    assert process_batch(landed.meetings(6, 7)) == [(2, "timing_8", 90_000, "SOFT")]


def revised_results():
    """Return an initial batch of results responses and its revision.

    The revision drops a driver, a team and a null-key row, and adds an earlier driver with an
    existing code.
    """
    original_cars = [
        car("ghost", team="gone", code="ANN"),
        car("bob", code="XXX"),
        car(None),
    ]
    initial_batch = [
        landed.calendar(*map(race, (1, 2, 3))),
        landed.results(1, *original_cars),
    ]
    initial_batch += [landed.results(2, car("cy", code="CY"))]
    revised_cars = [
        car("ann", code="ANN"),
        car("bob", code="BOB"),
        car("cyd", code="CY"),
    ]
    revised_batch = [
        landed.calendar(race(1), race(2)),
        landed.results(1, *revised_cars),
    ]
    return initial_batch, [
        *revised_batch,
        landed.make_roster_response(1, (4, "ANN"), (5, "BOB"), (6, "CY")),
    ]


def revised_laps():
    """Return an initial batch of timing responses and its revision.

    The revision corrects a lap and adds an older roster that changes a driver's fallback key.
    """
    initial_batch = [
        landed.meetings(7),
        landed.sessions(7, {5: "Race"}),
        landed.make_roster_response(5, (4, "NEW")),
    ]
    initial_batch += [landed.stints(5), landed.laps(5, (4, 1, 90), (4, 2, None))]
    return initial_batch, [
        landed.make_roster_response(2, (8, "NEW")),
        landed.laps(5, (4, 2, 91), (9, 1, 92)),
    ]


@pytest.mark.parametrize("order", [1, -1])
@pytest.mark.parametrize(
    ("continuous", "history"),
    [
        (loads.ContinuousResultsLoad, revised_results),
        (loads.ContinuousLapLoad, revised_laps),
    ],
)
def test_streaming_load_matches_batch_load(
    spark, folder_of, deliver, continuous, history, order
):
    def collect_snapshot(data_dir):
        warehouse = Warehouse(spark, data_dir)
        tables = [
            read_facts_since(warehouse, continuous.load.table, 0),
            warehouse.read(RACES).select("season", "round"),
            warehouse.read(DRIVERS).select("api_driver_id", "code"),
            warehouse.read(CONSTRUCTORS).select("api_constructor_id"),
            warehouse.read(REJECTED_RECORDS),
            resolve_drivers(spark, data_dir).drop("driver_id"),
            audit_constraints(spark, data_dir).filter("bad_rows > 0"),
        ]
        return list(map(rows_of, tables))

    batches = history()
    stream_dir, batch_dir = (
        folder_of(feed_responses=[*batches[0], *batches[1]]) for _ in range(2)
    )
    for batch in batches[::order]:
        deliver(continuous, stream_dir, *batch)
    assert (
        continuous.load(Warehouse(spark, batch_dir), Feeds.open(spark, batch_dir)).run()
        > 0
    )
    assert collect_snapshot(stream_dir) == collect_snapshot(batch_dir)


def test_micro_batch_skips_response_bodies_of_unaffected_rounds(
    folder_of, deliver, tmp_path
):
    data_dir = folder_of()
    initial_batch = [landed.calendar(race(1), race(2)), landed.results(1, car("ann"))]
    deliver(loads.ContinuousResultsLoad, data_dir, *initial_batch)
    inbox_files = list(Path(tmp_path, "state", "inbox").glob("*/*.parquet"))
    assert inbox_files
    for path in inbox_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"unreadable")
    added = deliver(
        loads.ContinuousResultsLoad, data_dir, landed.results(2, car("bob"))
    )
    assert rows_of(added, "round", "api_driver_id") == [(1, "ann"), (2, "bob")]


def test_weather_batch_retry_is_idempotent_after_post_write_failure(
    spark, folder_of, deliver, monkeypatch
):
    data_dir = folder_of(
        circuits=[(1, "Unplaced")],
        races=[(1, 1, 2024, 1, None, 20240310, 1)],
        race_weather=[(1, 1, "a", 99.0)],
        feed_responses=[landed.make_race_response(1, "1", "2")],
    )
    initial_response = landed.weather(
        {"time": ["a", "b", "c"], "temperature_2m": [1, 2, 3]}
    )
    revised_response = landed.weather({"time": ["b", "d"], "temperature_2m": [5, 6]})
    assert deliver(loads.ContinuousWeatherLoad, data_dir, initial_response).count() == 2
    original_insert = Warehouse.insert

    def insert_then_fail(*args):
        original_insert(*args)
        raise OSError("executor lost")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "insert", insert_then_fail)
        deliver(loads.ContinuousWeatherLoad, data_dir, revised_response)
    deliver(loads.ContinuousWeatherLoad, data_dir, initial_response)
    observations = Warehouse(spark, data_dir).read(RACE_WEATHER)
    assert rows_of(observations, "obs_time", "temperature_c") == [
        ("a", 99.0),
        ("b", 5.0),
        ("d", 6.0),
    ]


def test_feed_health_deduplicates_responses_across_restarts(spark, tmp_path):
    output = Warehouse(spark, str(tmp_path / "output"))
    landing_dir = str(tmp_path / "landing")
    attempts = [("[]", 200), (None, None), ("é", 503), ("{}", 200)]
    responses = [
        landed.make_response("laps", body, status, minute=1)
        for body, status in attempts
    ]
    for batch in (responses[:3], responses[1:]):
        append_parquet_file(landing_dir, FEED_RESPONSES, batch)
        stream = read_parquet_stream(spark, landing_dir, FEED_RESPONSES)
        monitors.start_feed_health(
            stream, output, str(tmp_path / "state")
        ).awaitTermination()
    health = output.read(monitors.FEED_HEALTH).drop("fetch_day")
    assert rows_of(health) == [("laps", 4, 1, 1, 1, 6)]


def test_timing_board_resumes_after_restart(spark, tmp_path):
    output = Warehouse(spark, str(tmp_path / "output"))
    landing_dir = str(tmp_path / "landing")
    batches = [
        [(5, 1, 1, 2, 94), (2, 1, 2, None, 91), (3, 1, 3, 1, 92)],
        [(4, 1, 1, 2, 93), (1, 1, 1, 1, 92), (6, 1, 1, 3, None)],
    ]
    for batch in batches:
        append_parquet_file(landing_dir, LAP_TIMES, batch)
        stream = read_parquet_stream(spark, landing_dir, LAP_TIMES)
        monitors.start_timing_board(
            stream, output, str(tmp_path / "state")
        ).awaitTermination()
    assert rows_of(monitors.read_timing_board(output)) == [
        (1, 1, 3, 93.0, 92, 2, 93, 2),
        (1, 2, 1, 91.0, 91, None, None, 1),
        (1, 3, 1, 92.0, 92, 1, 92, 2),
    ]


def test_timing_board_is_compacted_after_many_batches(spark, tmp_path):
    output = Warehouse(spark, str(tmp_path / "output"))
    landing_dir = str(tmp_path / "landing")
    num_batches = FOLD_EVERY + 1
    for lap in range(num_batches):
        append_parquet_file(landing_dir, LAP_TIMES, [(lap, 1, 1, lap, 90)])
    stream = read_parquet_stream(spark, landing_dir, LAP_TIMES, files_per_batch=1)
    monitors.start_timing_board(
        stream, output, str(tmp_path / "state")
    ).awaitTermination()
    board = output.read(monitors.TIMING_BOARD)
    assert rows_of(board, "lap_count") == [(num_batches,)]
    assert len(board.inputFiles()) == 2
