"""Reading, writing and repairing warehouse tables."""

import pyarrow.parquet as pq
import pytest

from pitwall.quality.queries import audit_constraints
from pitwall.warehouse import maintenance, queries
from pitwall.warehouse.folded_log import FOLD_EVERY
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import CIRCUITS, LAP_TIMES, LOOKUP_NAMES
from tests.support import make_df, append_parquet_file, rows_of


@pytest.fixture
def warehouse(spark, folder_of):
    return Warehouse(
        spark, folder_of(circuits=[(1, "Ring", 1.0, 2.0), (2**40, "Oval")])
    )


def circuits(spark, *rows):
    return make_df(spark, CIRCUITS.schema, rows)


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    laps = Warehouse(spark, str(tmp_path)).read(LAP_TIMES)
    assert laps.dtypes == list(LAP_TIMES.columns.items())
    assert laps.isEmpty()


def test_missing_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        queries.table_counts(spark, str(tmp_path / "nowhere"))


def test_generated_ids_are_unique_ordered_and_above_existing_ids(spark, warehouse):
    new_circuits = spark.range(0, 500, numPartitions=6).selectExpr(
        "string(id) AS circuit_name", "double(-id) AS latitude", "0D AS longitude"
    )
    assert warehouse.insert(CIRCUITS, new_circuits) == 500
    max_id = warehouse.highest_id(CIRCUITS)
    assert max_id == Warehouse(spark, warehouse.root).highest_id(CIRCUITS)
    warehouse.insert(CIRCUITS, new_circuits, order=["latitude"])

    stored_rows = rows_of(warehouse.read(CIRCUITS), "circuit_id", "latitude")
    assert len({row_id for row_id, _ in stored_rows}) == 1002
    assert [row_id for row_id, _ in stored_rows[:2]] == [1, 2**40]
    assert [latitude for row_id, latitude in stored_rows if row_id > max_id] == list(
        range(-499, 1)
    )
    assert warehouse.as_of({CIRCUITS.name: max_id}).read(CIRCUITS).count() == 502


def test_ids_are_not_reused_across_warehouse_instances(spark, warehouse):
    for writer in (warehouse, Warehouse(spark, warehouse.root), warehouse):
        writer.insert(CIRCUITS, circuits(spark, (None, "New")))
    assert warehouse.read(CIRCUITS).select("circuit_id").distinct().count() == 5


def test_orphaned_files_from_aborted_write_are_not_committed(spark, warehouse):
    orphaned_task_dir = (
        f"{warehouse.location(CIRCUITS)}/_temporary/0/task_202401010000_0001_m_000000"
    )
    append_parquet_file(orphaned_task_dir, CIRCUITS, [(7, "New")])
    warehouse.insert(
        CIRCUITS, warehouse.absent(CIRCUITS, circuits(spark, (None, "New")))
    )
    assert rows_of(warehouse.read(CIRCUITS), "circuit_name") == [
        ("New",),
        ("Oval",),
        ("Ring",),
    ]


def test_read_returns_latest_revision_and_copy_compacts_revisions(
    spark, warehouse, tmp_path
):
    warehouse.upsert(
        CIRCUITS, circuits(spark, (1, "Ring", 3.0, 4.0), (2**40, "Oval", 7.0))
    )
    warehouse.upsert(CIRCUITS, circuits(spark))
    warehouse.upsert(CIRCUITS, circuits(spark, (1, "Ring", 5.0, 6.0)))
    warehouse.delete(CIRCUITS, circuits(spark, (2**40, "Oval")))
    assert rows_of(warehouse.read(CIRCUITS)) == [(1, "Ring", 5.0, 6.0)]

    copy = warehouse.copy_to(str(tmp_path / "copy"), [CIRCUITS])
    assert rows_of(spark.read.parquet(copy.location(CIRCUITS))) == [
        (1, "Ring", 5.0, 6.0)
    ]
    with pytest.raises(FileExistsError):
        warehouse.copy_to(copy.root, [CIRCUITS])


def test_long_log_is_read_from_latest_compaction(spark, warehouse):
    warehouse.delete(CIRCUITS, circuits(spark, (2**40, "Oval")))
    for step in range(2 * FOLD_EVERY):
        warehouse.upsert(
            CIRCUITS, circuits(spark, (1 + step % 2, f"Layout {step}")).coalesce(1)
        )
    stored_circuits = Warehouse(spark, warehouse.root).read(CIRCUITS)
    last_step = 2 * FOLD_EVERY - 1
    assert rows_of(stored_circuits, "circuit_name") == [
        (f"Layout {last_step - 1}",),
        (f"Layout {last_step}",),
    ]
    assert len(stored_circuits.inputFiles()) == 3


def test_highest_id_uses_write_metadata_unless_files_were_added_since(
    spark, warehouse, monkeypatch
):
    warehouse.append(CIRCUITS, circuits(spark, (2**41, "New")))
    with monkeypatch.context() as patch:
        patch.delattr(Warehouse, "_scan")
        assert Warehouse(spark, warehouse.root).highest_id(CIRCUITS) == 2**41
    append_parquet_file(warehouse.location(CIRCUITS), CIRCUITS, [(2**42, "Foreign")])
    assert warehouse.highest_id(CIRCUITS) == 2**42


def test_single_query_can_read_two_snapshots_of_a_table(spark, warehouse):
    before = warehouse.read(CIRCUITS).selectExpr("count(*)")
    warehouse.insert(CIRCUITS, circuits(spark, (None, "New")))
    after = warehouse.read(CIRCUITS).selectExpr("count(*)")
    assert rows_of(before.union(after)) == [(2,), (3,)]


def test_normalize_is_idempotent(spark, folder_of, tmp_path):
    lookup_rows = [
        (1, "status", "Finished"),
        (2, "compound", "SOFT"),
        (3, "other", "Left out"),
    ]
    source = Warehouse(spark, folder_of(lookup_names=lookup_rows))
    target = Warehouse(spark, str(tmp_path / "normalized"))
    maintenance.normalize(source, target)
    tables = maintenance.normalize(source, target)
    assert len(tables) == 14
    assert all(map(target.has, tables))
    assert not target.has(LOOKUP_NAMES)
    non_empty_tables = {
        table.name: rows for table in tables if (rows := rows_of(target.read(table)))
    }
    assert non_empty_tables == {
        "statuses": [(1, "Finished")],
        "compounds": [(2, "SOFT")],
    }


def test_schema_migration_adds_only_missing_columns(spark, warehouse, tmp_path):
    legacy_circuits = make_df(
        spark, "circuit_id bigint, circuit_name string", [(5, "Old")]
    )
    legacy_circuits.write.mode("append").parquet(warehouse.location(CIRCUITS))
    target = Warehouse(spark, str(tmp_path / "migrated"))
    maintenance.migrate_schema(warehouse, target, CIRCUITS)
    maintenance.migrate_schema(warehouse, target, CIRCUITS)
    assert rows_of(target.read(CIRCUITS)) == [
        (1, "Ring", 1.0, 2.0),
        (5, "Old", None, None),
        (2**40, "Oval", None, None),
    ]
    for path in (tmp_path / "migrated").glob("*/*.parquet"):
        assert pq.read_schema(path).names == list(CIRCUITS.columns)


def test_lap_deduplication_keeps_first_record_unchanged(spark, folder_of):
    laps = [
        *[(3, 1, 1, 1, 91), (1, 1, 1, 1, None), (2, 1, 1, 1, 90)],
        *[(4, 1, 1, 2, 90), (5, 1, 1, 2, None)],
        *[(6, 1, 1, None, 90), (7, 1, 1, None, None)],
    ]
    deduplicated_laps = queries.dedupe_lap_times(spark, folder_of(lap_times=laps))
    assert rows_of(
        deduplicated_laps, "lap_id", "lap_time_ms", "copies", "times_differ"
    ) == [
        (1, None, 3, True),
        (4, 90, 2, False),
        (6, 90, 1, False),
        (7, None, 1, False),
    ]


def test_empty_warehouse_is_not_ready(spark, tmp_path):
    readiness = queries.data_readiness(spark, str(tmp_path))
    assert rows_of(readiness) == [(0, False, 0, False, 0, 0, False)]


def test_audit_lists_all_constraints_and_counts_violations(spark, folder_of):
    data_dir = folder_of(
        drivers=[
            (1, 1, "ann"),
            (2, 1, "ann"),
            (3, 1, "ann"),
            (4, 2, "ann", None, None, None, 99),
        ],
        lap_times=[(1, 1, 1, None), (2, 1, 1, None), (3, 1, 9, 1)],
    )
    audit = rows_of(audit_constraints(spark, data_dir))
    assert len(audit) == 32
    assert [row for row in audit if row[3] != 0] == [
        ("drivers", "nationality_id", 4, 1),
        ("drivers", "unique", 4, 2),
        ("lap_times", "driver_id", 3, 1),
        ("lap_times", "required", 3, 2),
        ("lap_times", "session_id", 3, 3),
    ]
