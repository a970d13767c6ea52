"""Data skipping and compaction: rows scanned and files read by key lookups as tables grow."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitwall import cli
from pitwall.operators.relational import first_per_key
from pitwall.streaming.state import Journal, Touched, schema_ddl
from pitwall.warehouse import folded_log
from pitwall.warehouse.facts import read_facts_for_parents
from pitwall.warehouse.folded_log import FOLD_EVERY, CompactedLog
from pitwall.warehouse.key_ranges import build_range_filter, compute_covering_ranges
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import LAP_TIMES, RACE_SESSIONS, RACES
from tests.support import make_df, rows_of


@pytest.fixture(scope="module")
def metered(spark):
    """Return a session with AQE disabled so scan metrics can be read from the executed plan."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def count_result_and_scanned_rows(rows, column):
    """Return the result row count and the total output rows of the scans that read `column`."""
    result_count, scans = (
        len(rows.collect()),
        rows._jdf.queryExecution().executedPlan().collectLeaves(),
    )
    scans = [scans.apply(i) for i in range(scans.size())]
    metrics = (
        scan.metrics().apply("numOutputRows")
        for scan in scans
        if column in str(scan.output())
    )
    return result_count, sum(metric.value() for metric in metrics)


def latest(rows):
    return first_per_key(rows, ["key"], [F.desc("revision")])


def test_covering_ranges_exclude_widest_gaps(spark):
    keys = make_df(
        spark, "id bigint", [(n,) for n in (1, 2, 3, 3, 10, 12, 50, None, -(2**63))]
    )
    assert compute_covering_ranges(keys, "id", 3) == [
        (-(2**63), -(2**63)),
        (1, 12),
        (50, 50),
    ]
    assert compute_covering_ranges(keys.filter("id > 0"), "id", 9) == [
        (1, 3),
        (10, 10),
        (12, 12),
        (50, 50),
    ]
    assert keys.filter(build_range_filter(keys, "id")).count() == 8
    assert keys.filter(build_range_filter(keys.limit(0), "id")).isEmpty()


def test_range_filter_covers_large_sparse_key_set(spark):
    keys = spark.range(6000).select(F.xxhash64("id").alias("id"))
    assert keys.filter(build_range_filter(keys, "id")).count() == 6000


def test_load_scans_under_three_times_the_required_laps(
    spark, metered, folder_of, tmp_path
):
    # 40 series with 10 sessions each and 1,000 laps per session. Four series have no cursor, and
    # the rest have one pending session each.
    data_dir = folder_of(
        races=[(n, n // 10, 2023 + n % 10 // 5, n % 5) for n in range(400)],
        race_sessions=[(n, n, 1) for n in range(400)],
    )
    laps = spark.range(400_000).selectExpr("id AS lap_id", "id % 400 AS session_id")
    laps.write.mode("append").parquet(Warehouse(spark, data_dir).location(LAP_TIMES))
    Warehouse(spark, data_dir).copy_to(
        str(tmp_path / "copy"), [RACES, RACE_SESSIONS, LAP_TIMES]
    )
    warehouse = Warehouse(metered, str(tmp_path / "copy"))
    sessions = warehouse.read(RACE_SESSIONS).join(warehouse.read(RACES), "race_id")
    pending_sessions = sessions.filter(
        "series_id IN (1, 10, 19, 28) OR session_id % 10 = 9"
    )
    pending_laps = read_facts_for_parents(
        warehouse, LAP_TIMES, pending_sessions
    ).select("lap_id")
    result_count, scanned_count = count_result_and_scanned_rows(pending_laps, "lap_id")
    assert result_count == 76_000
    assert scanned_count < 3 * result_count


def test_journal_lookup_scan_stays_bounded_as_unrelated_keys_grow(
    spark, metered, tmp_path
):
    touched = Touched.by(metered.range(7, 8).selectExpr("double(id) AS latitude"))
    row_counts = []
    for size in (2_000, 200_000):
        rows = spark.range(size).selectExpr("double(id) AS latitude", "id AS payload")
        journal = Journal(
            metered, str(tmp_path / str(size)), schema_ddl(rows), ["latitude"]
        )
        journal.append(rows)
        row_counts.append(
            count_result_and_scanned_rows(journal.read(touched), "payload")
        )
    assert [result_count for result_count, _ in row_counts] == [1, 1]
    assert all(scanned_count <= 200 for _, scanned_count in row_counts)


def test_compaction_bounds_segment_and_file_counts_across_revisions(spark, tmp_path):
    log = CompactedLog(spark, str(tmp_path / "log"), "key bigint, value int")
    for revision in range(50):
        log.append(
            spark.range(0, 100, 1, 1).selectExpr("id AS key", f"{revision} AS value")
        )
        log.fold(latest)
        assert len(log.segments()) <= FOLD_EVERY
        assert len(list(tmp_path.glob("*/*/*.parquet"))) <= 2 * FOLD_EVERY + 1
    assert rows_of(latest(log.read()), "key", "value") == [
        (key, 49) for key in range(100)
    ]


def test_compaction_skips_large_segment_and_retains_segments_from_other_writers(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(folded_log, "FOLD_EVERY", 2)
    for size in (50_000, 1, 1, 1, 1, 1):
        log = CompactedLog(spark, str(tmp_path / "log"), "key bigint")
        log.append(spark.range(0, size, 1, 1).toDF("key"))
        log.fold(latest)
    assert [segment[:2] for segment in log.segments()] == [(1, 2), (3, 6)]
    assert latest(log.read()).count() == 50_000

    assert cli.main(["superseded", str(tmp_path)]) == 0
    superseded_paths = capsys.readouterr().out.split()
    assert len(superseded_paths) == 7
    assert all(Path(path).is_dir() for path in superseded_paths)
    assert not set(superseded_paths) & {segment.path for segment in log.segments()}
