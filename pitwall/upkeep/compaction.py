"""Warehouse compaction: rewrite all tables into fewer files and drop obsolete history.

Every run adds small files to the tables it writes, and repairs add revisions that every reader
must join. Compaction carries over all load state, so the next run on the new folder opens no
landed file that it would not have opened on the old one. The source folder is not modified.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.relational import first_per_key, union_all
from pitwall.plans import cursors, journal
from pitwall.repairs.result_revisions import RESULT_HISTORY
from pitwall.repairs.skipped_races import RACE_REPAIRS
from pitwall.repairs.split_drivers import DRIVER_MERGES
from pitwall.runtime import files
from pitwall.runtime.concurrency import map_concurrently
from pitwall.sources.manifest import Manifest
from pitwall.streaming.monitors import FEED_HEALTH, TIMING_BOARD
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    FAILED_REQUESTS,
    LAP_REPORT,
    LOAD_JOURNAL,
    PROGRESS_LOG,
    REJECTED_RECORDS,
    SKIPPED_RACES,
    STORED_TABLES,
    UNREADABLE_RESPONSES,
    Table,
)

_RUN_LOG_TABLES = (LOAD_JOURNAL, FAILED_REQUESTS)
_QUARANTINE_TABLES = (UNREADABLE_RESPONSES, REJECTED_RECORDS, SKIPPED_RACES)
_REPAIR_TABLES = (DRIVER_MERGES, RESULT_HISTORY, RACE_REPAIRS)
_REPORT_TABLES = (LAP_REPORT, FEED_HEALTH, TIMING_BOARD)
_TABLES = (
    *STORED_TABLES,
    *_REPORT_TABLES,
    *_RUN_LOG_TABLES,
    *_QUARANTINE_TABLES,
    *_REPAIR_TABLES,
)

_BEGUN, _FINISHED = "_compacting-", "_compacted"


def compact(
    source: Warehouse, target_dir: str, keep_runs: int | None = None
) -> DataFrame:
    """Compact a warehouse into a new `target_dir`; return row and file counts before and after.

    Revisions are merged, facts are partitioned and sorted, and permanently obsolete responses are
    pruned from the manifests. Ids are preserved, and those of deleted rows are never reused. Every
    table is read back and verified against a checksum of its rows. Landed responses are not moved.

    Loads must not run concurrently. If interrupted, repeat the call to resume. A target folder that
    is already complete or has unrelated contents is rejected.

    Args:
        keep_runs: Number of recent runs to retain per feed in the journal and failed requests,
            and of recent updates to retain per cursor. By default all are retained.
    """
    if keep_runs is not None and keep_runs < 1:
        raise ValueError(
            "The loads continue from the last run, so at least one must be kept."
        )
    spark = source.spark
    _claim_target_folder(source, target_dir)
    counts = map_concurrently(
        spark,
        _TableRewrite.run,
        _plan_rewrites(source, Warehouse(spark, target_dir), keep_runs),
    )
    files.touch(spark, f"{target_dir}/{_FINISHED}")
    return spark.range(1).select(F.inline(F.array(*counts)))


@dataclass(frozen=True)
class _TableRewrite:
    """A task that copies one table's retained rows (`kept`) from `source` to `target`."""

    name: str
    table: Table
    kept: DataFrame
    source: Warehouse
    target: Warehouse

    def run(self) -> Column:
        """Write missing rows to the target, verify its checksum and return the table's report row."""
        table = self.table
        source = self.source
        target = self.target
        retained_df = self.kept.select(*table.columns)
        missing_df = (
            retained_df.exceptAll(target.read(table))
            if target.has(table)
            else retained_df
        )
        if table.partition is None:
            missing_df = missing_df.orderBy(*(table.key or [table.id]))
        max_used_id = source.highest_id(table) if table.numbered else 0
        target.append(table, source.arranged(table, missing_df), max_used_id)

        source_df = source.read(table)
        target_df = target.read(table)
        datasets = {"before": source_df, "kept": retained_df, "after": target_df}
        checksums_df = union_all(
            _checksum(label, df, table) for label, df in datasets.items()
        )
        stats = {
            label: (row_count, checksum)
            for label, row_count, checksum in checksums_df.collect()
        }
        if stats["after"] != stats["kept"]:
            raise OSError(
                f"{target.location(table)} differs from its source. Take a new folder."
            )
        counts = {
            "rows_before": stats["before"][0],
            "rows_after": stats["after"][0],
            "files_before": len(source_df.inputFiles()),
            "files_after": len(target_df.inputFiles()),
        }
        count_columns = (
            F.lit(count).cast("long").alias(name) for name, count in counts.items()
        )
        return F.struct(F.lit(self.name).alias("table_name"), *count_columns)


def _claim_target_folder(source: Warehouse, target_dir: str) -> None:
    """Write an in-progress marker. The folder must be empty or this source's unfinished target."""
    spark = source.spark
    marker = (
        _BEGUN
        + sha256(files.absolute_path(spark, source.root).encode()).hexdigest()[:16]
    )
    existing_names = files.names(spark, target_dir)
    if _FINISHED in existing_names or (existing_names and marker not in existing_names):
        raise FileExistsError(target_dir)
    files.touch(spark, f"{target_dir}/{marker}")


def _plan_rewrites(
    source: Warehouse, target: Warehouse, keep_runs: int | None
) -> Iterator[_TableRewrite]:
    for table in _TABLES:
        # A table may have only revision files.
        if (
            table in STORED_TABLES
            or source.has(table)
            or source.read(table).inputFiles()
        ):
            yield _TableRewrite(
                table.name,
                table,
                _read_retained_rows(source, table, keep_runs),
                source,
                target,
            )
    for source_manifest, target_manifest in zip(
        Manifest.stored_in(source), Manifest.stored_in(target), strict=True
    ):
        for table, df in source_manifest.live_rows().items():
            name = f"manifest/{source_manifest.landed.feed}/{table.name}"
            yield _TableRewrite(
                name, table, df, source_manifest.store, target_manifest.store
            )


def _read_retained_rows(
    warehouse: Warehouse, table: Table, keep_runs: int | None
) -> DataFrame:
    if keep_runs and table in _RUN_LOG_TABLES:
        return journal.read_recent_runs(warehouse, table, keep_runs)
    if keep_runs and table is PROGRESS_LOG:
        return first_per_key(
            warehouse.read(table), cursors.CURSOR_KEY, [F.desc(table.id)], keep_runs
        )
    return warehouse.read(table)


def _checksum(label: str, df: DataFrame, table: Table) -> DataFrame:
    """Compute the row count and an order-independent checksum (the sum of the row hashes)."""
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to another column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in table.columns)
    checksum_expr = f"sum(CAST(xxhash64({hash_inputs}) AS decimal(28))) AS checksum"
    return df.selectExpr(f"'{label}' AS side", "count(*) AS row_count", checksum_expr)
