"""Scalability tests that limit what write jobs broadcast, shuffle, sort and store."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from pitwall.models.ratings import fit_strengths
from pitwall.plans import laps
from pitwall.runtime.session import get_refresh_session, with_settings
from pitwall.sources.landing import read_landing, write_landing
from pitwall.sources.manifest import TrackedFeeds
from pitwall.sources.responses import Feeds
from pitwall.streaming.streams import replay
from pitwall.warehouse import maintenance
from pitwall.warehouse.facts import read_facts_for_parents
from pitwall.warehouse.key_ranges import build_range_filter
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import FEED_RESPONSES, LAP_TIMES
from tests import landed
from tests.support import list_parquet_files, make_df, rows_of

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large_session(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    return with_settings(
        spark,
        {BROADCAST_THRESHOLD_KEY: "-1", "spark.sql.debug.maxToStringFields": "99"},
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written during a test."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def record_write(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_write)
    return written_dfs


@pytest.fixture
def weekend(folder_of):
    """Create two rounds of responses. The first has a duplicate lap and a driver with two cars."""
    return folder_of(
        feed_responses=[
            landed.meetings(1, 2),
            *(landed.sessions(key, {key: "Race"}) for key in (1, 2)),
            landed.make_roster_response(1, (4, "AAA"), (5, "BBB"), (6, "BBB")),
            landed.make_roster_response(2, (4, "AAA")),
            landed.laps(
                1,
                (4, 1, 90),
                (4, 1, 91),
                (6, 1, 92),
                (5, 1, 93),
                (5, 2, 94),
                (9, 1, 95),
            ),
            landed.laps(2, (4, 1, 96)),
            *(landed.stints(key) for key in (1, 2)),
        ]
    )


@pytest.mark.parametrize(
    ("given", "used"), [("-1", "-1"), ("8KB", "8192"), ("1g", "262144")]
)
def test_refresh_session_inherits_settings_and_caps_broadcast_threshold(
    spark, given, used
):
    caller_session = with_settings(
        spark, {BROADCAST_THRESHOLD_KEY: given, "spark.sql.shuffle.partitions": "3"}
    )
    conf = get_refresh_session(caller_session).conf
    assert conf.get(BROADCAST_THRESHOLD_KEY) == used
    assert conf.get("spark.sql.shuffle.partitions") == "3"


def test_ratings_for_small_races_do_not_shuffle_fourier_sums(spark, written):
    rows = [
        (race, driver, (race + driver) % 3)
        for race in range(300)
        for driver in range(3)
    ]
    ratings_df = fit_strengths(
        make_df(spark, "race_id bigint, driver_id bigint, position bigint", rows)
    )
    assert rows_of(ratings_df) == [
        (driver, 300, pytest.approx(1)) for driver in range(3)
    ]
    assert not any("partial_sum(SIN(" in get_executed_plan(df) for df in written)


def test_working_copy_preserves_all_facts_without_shuffle_or_sort(
    large_session, folder_of, written
):
    warehouse = Warehouse(
        large_session, folder_of(lap_times=[(n, n % 3, 1, n) for n in range(9)])
    )
    copy = warehouse.working_copy([LAP_TIMES])
    assert rows_of(copy.read(LAP_TIMES)) == rows_of(warehouse.read(LAP_TIMES))
    assert copy.highest_id(LAP_TIMES) == 8
    assert not any(
        node in get_executed_plan(df) for df in written for node in ("Exchange", "Sort")
    )


def test_facts_for_many_parents_are_filtered_before_shuffle(large_session, folder_of):
    warehouse = Warehouse(
        large_session, folder_of(lap_times=[(n, n, 1) for n in range(50_000)])
    )
    sessions_df = large_session.range(0, 50_000, 10).selectExpr(
        "int(id) AS session_id", "1L AS series_id", "2024L AS season"
    )
    laps_df = read_facts_for_parents(warehouse, LAP_TIMES, sessions_df)
    assert "sieve_bits" in get_executed_plan(laps_df)
    assert rows_of(laps_df, "lap_id") == [(n,) for n in range(0, 50_000, 10)]


def test_current_response_bodies_are_shuffled_once(large_session, folder_of, written):
    data_dir = folder_of(weather_responses=[landed.weather({})] * 2)
    assert (
        TrackedFeeds.open(data_dir, Warehouse(large_session, data_dir))
        .weather.current()
        .count()
        == 1
    )
    assert (
        "Exchange" not in get_executed_plan(written[-1]).partition("SortMergeJoin")[0]
    )


def test_filtered_lap_load_reuses_resolved_cars(spark, weekend, monkeypatch):
    load = laps.LapLoad(Warehouse(spark, weekend), Feeds.open(spark, weekend))
    changed_df = load.versions().filter("round = 2")
    monkeypatch.setattr(laps, "resolve_cars", lambda *_: pytest.fail("matched again"))
    assert rows_of(load.confined_to(changed_df).offered(), "round", "lap_time_ms") == [
        (2, 96_000)
    ]


def test_landing_files_are_compressed(spark, folder_of, tmp_path):
    response = landed.laps(1, *((4, lap_number, 90) for lap_number in range(2000)))
    responses_df = Warehouse(spark, folder_of(feed_responses=[response])).read(
        FEED_RESPONSES
    )
    write_landing(responses_df, str(tmp_path / "landing"))
    assert rows_of(read_landing(spark, str(tmp_path / "landing"))) == rows_of(
        responses_df
    )
    file_sizes = [path.stat().st_size for path in tmp_path.glob("landing/*/part-*")]
    assert sum(file_sizes) < len(response["body"]) / 5


def test_lap_load_shuffles_only_conflicting_laps_to_deduplicate(large_session, weekend):
    load = laps.LapLoad(
        Warehouse(large_session, weekend), Feeds.open(large_session, weekend)
    )
    candidates_df = load.offered()
    assert rows_of(candidates_df, "lap_time_ms") == [
        (90_000,),
        (92_000,),
        (94_000,),
        (96_000,),
    ]
    assert "FileScan" in get_executed_plan(candidates_df).partition("Exchange")[0]
    backlog_df = load.backlog(
        candidates_df, candidates_df.filter("lap_time_ms = 92000")
    )
    assert rows_of(backlog_df, "lap_time_ms") == [(90_000,), (94_000,), (96_000,)]


@pytest.mark.parametrize(
    ("settings", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_refresh_session_uses_zstd_unless_overridden(spark, tmp_path, settings, codec):
    get_refresh_session(with_settings(spark, settings)).range(0, 9, 1, 1).write.parquet(
        f"{tmp_path}/t"
    )
    (path,) = list_parquet_files(tmp_path)
    assert pq.read_metadata(path).row_group(0).column(0).compression == codec


def test_lap_rejection_shuffles_only_invalid_laps(large_session, weekend, written):
    load = laps.LapLoad(
        Warehouse(large_session, weekend), Feeds.open(large_session, weekend)
    )
    assert rows_of(load.rejected, "pos", "reason") == [(1, "repeat"), (5, "off_roster")]
    assert not any("reason" in record for (record,) in rows_of(load.rejected, "record"))
    plan_above_join, _, plan_below_join = get_executed_plan(written[-1]).partition(
        "SortMergeJoin"
    )
    assert "Window" not in plan_above_join
    assert "isnotnull(reason" in plan_below_join


def test_deduplicate_laps_skips_map_side_aggregation(spark, folder_of):
    rows = [
        (2, 1, 1, 1, 91),
        (1, 1, 1, 1, 90),
        (3, 1, 1, None, 92),
        (4, 1, 1, None, 92),
    ]
    deduplicated_df = maintenance.deduplicate_laps(
        Warehouse(spark, folder_of(lap_times=rows)).read(LAP_TIMES)
    )
    _, map_side_plan = get_executed_plan(deduplicated_df).split("Exchange")
    assert "Aggregate" not in map_side_plan
    assert rows_of(deduplicated_df, "lap_id", "lap_time_ms", "copies") == [
        (1, 90, 2),
        (3, 92, 1),
        (4, 92, 1),
    ]


def test_deduplicate_laps_scales_partitions_with_row_count(
    spark, folder_of, monkeypatch
):
    monkeypatch.setattr(maintenance, "_LAPS_PER_TASK", 2)
    warehouse = Warehouse(
        spark, folder_of(lap_times=[(n, 1, 1, n) for n in range(2000)])
    )
    assert ", 1000), REPARTITION" in get_executed_plan(
        maintenance.deduplicate_laps(warehouse.read(LAP_TIMES))
    )


def test_replay_splits_rows_into_batches_without_sorting(spark, weekend, written):
    assert replay(Warehouse(spark, weekend), FEED_RESPONSES, 3).isStreaming
    (batched_df,) = written
    assert (
        int(
            batched_df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        > 3
    )
    assert rows_of(batched_df.groupBy("hand").count()) == [(0, 3), (1, 3), (2, 3)]


def test_range_filter_on_hashed_keys_does_not_try_every_bucket_size(spark, monkeypatch):
    keys_df = spark.range(6000).selectExpr("xxhash64(id) AS id")
    take_calls = []
    original_take = type(keys_df).take
    monkeypatch.setattr(
        type(keys_df),
        "take",
        lambda df, n: take_calls.append(n) or original_take(df, n),
    )
    assert keys_df.filter(build_range_filter(keys_df, "id")).count() == 6000
    assert len(take_calls) <= 3
