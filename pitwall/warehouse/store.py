"""Read and write a folder of Parquet tables."""

import secrets
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import wraps
from threading import RLock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.relational import first_per_key
from pitwall.runtime import files
from pitwall.runtime.concurrency import map_concurrently
from pitwall.runtime.scratch import new_scratch_folder
from pitwall.warehouse.folded_log import CompactedLog, Segment, create_append_writer
from pitwall.warehouse.tables import RACE_SESSIONS, RACES, STORED_TABLES, Table

# `monotonically_increasing_id` reserves a block of this many ids per task.
_ID_BLOCK_SIZE = 2**33
# Parquet skips whole pages, so keep each page smaller than one race's laps.
_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": 500}

_BEGUN, _WRITTEN = "_begun-", "_written-"
_PART, _UNPLACED = "part", "unplaced"


def _with_table_lock(write: Callable) -> Callable:
    """Serialize writes to each table across threads that share a warehouse."""

    @wraps(write)
    def wrapper(warehouse: "Warehouse", table: Table, *args, **kwargs):
        with warehouse._writers.setdefault(table, RLock()):
            return write(warehouse, table, *args, **kwargs)

    return wrapper


@dataclass
class _TableSnapshot:
    """Cached table state, valid while the folder listing and revision log are unchanged."""

    names: frozenset[str]
    revisions: list[Segment]
    rows: DataFrame | None = field(default=None, compare=False)
    highest_id: int | None = field(default=None, compare=False)

    @property
    def contents(self) -> list[str]:
        """The table's data files and partition folders."""
        return [name for name in self.names if not name.startswith(("_", "."))]

    @property
    def stamp(self) -> int:
        """A version number that increases when a write starts or a file is added to the folder."""
        return len(self.contents) + sum(name.startswith(_BEGUN) for name in self.names)

    @property
    def receipts(self) -> dict[int, int]:
        """The max id in each completed write's commit marker, keyed by version (`stamp`)."""
        marker_fields = (
            name.split("-")[1:] for name in self.names if name.startswith(_WRITTEN)
        )
        return {int(version): int(max_id) for version, max_id in marker_fields}


@dataclass(frozen=True)
class Warehouse:
    """A set of tables under one root folder, each stored at `<name>.parquet`.

    Table files are append-only. The rare updates and deletes go to a `CompactedLog` next to the
    table and are merged on read. A failed write therefore loses no data, and a DataFrame remains a
    snapshot of the table at read time until the log has been compacted twice. `copy_to`
    materializes the changes. Only one `Warehouse` may write to a table at a time.

    Facts are partitioned by season and series, then range-clustered by race or session, so that a
    load reads little beyond its pending rounds. Each write also records the max id in a commit
    marker, so that the next write need not scan for it. Files added directly to a table's folder
    by external writers are always read.
    """

    spark: SparkSession
    root: str
    id_limits: Mapping[str, int] = field(default_factory=dict)
    _versions: dict[Table, _TableSnapshot] = field(default_factory=dict, repr=False)
    _logs: dict[Table, CompactedLog] = field(default_factory=dict, repr=False)
    _writers: dict[Table, RLock] = field(default_factory=dict, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open a folder that must exist, so that a mistyped path does not read as empty."""
        if not files.exists(spark, root):
            raise FileNotFoundError(root)
        return cls(spark, root)

    def location(self, table: Table) -> str:
        """Return the path to a table's data."""
        return f"{self.root}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        """Return whether a table exists, even if it is empty."""
        snapshot = self._version(table)
        return bool(snapshot.contents or snapshot.receipts)

    def partitions(self, table: Table) -> list[str]:
        """List a table's partition values."""
        parts = (name.partition("=") for name in self._version(table).contents)
        return [value for column, _, value in parts if column == _PART]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table with its declared schema. A missing table reads as empty.

        If `partitions` is given, others are pruned before listing, but some of their rows may appear.
        """
        snapshot = self._version(table)
        if partitions is not None:
            df = self._revised(
                table, snapshot, self._partitions(table, snapshot, partitions)
            )
        elif (df := snapshot.rows) is None:
            df = snapshot.rows = self._revised(
                table, snapshot, self._appended(table, snapshot)
            )
        if table.name in self.id_limits:
            return df.filter(f"{table.id} <= {self.id_limits[table.name]}")
        return df

    def highest_id(self, table: Table) -> int:
        """Return the id high-water mark, including deleted rows. Later rows get higher ids."""
        snapshot = self._version(table)
        if snapshot.highest_id is None:
            snapshot.highest_id = snapshot.receipts.get(snapshot.stamp)
        if snapshot.highest_id is None and snapshot.contents:
            snapshot.highest_id = (
                self._appended(table, snapshot).agg(F.max(table.id)).first()[0]
            )
        return max(snapshot.highest_id or 0, 0)

    def highest_ids(self, tables: Iterable[Table] = STORED_TABLES) -> dict[str, int]:
        """Return each table's `highest_id`, keyed by table name."""
        return dict(
            map_concurrently(self.spark, lambda t: (t.name, self.highest_id(t)), tables)
        )

    def last_revision(self, table: Table) -> int:
        """Return the latest revision number, which increases when rows are upserted or deleted."""
        return max((segment.last for segment in self._log(table).segments()), default=0)

    def as_of(self, id_limits: Mapping[str, int]) -> "Warehouse":
        """Return a view that excludes rows inserted after `highest_ids` returned `id_limits`."""
        return replace(self, id_limits=id_limits)

    def create(self, tables: Iterable[Table] = STORED_TABLES) -> None:
        """Create an empty table for each missing one, leaving existing tables unchanged."""
        missing = [table for table in tables if not self.has(table)]
        map_concurrently(
            self.spark, lambda table: self.append(table, self.read(table)), missing
        )

    def copy_to(
        self,
        root: str,
        tables: Sequence[Table] = STORED_TABLES,
        arrange_facts: bool = True,
    ) -> "Warehouse":
        """Copy the tables, with revisions applied, to a folder where they do not exist yet.

        If `arrange_facts` is false, facts are written unpartitioned in their current order, which
        avoids a shuffle. Facts appended later are partitioned and sorted as usual.
        """
        target = Warehouse(self.spark, root)
        if any(map(target.has, tables)):
            raise FileExistsError(root)

        def copy_table(table: Table) -> None:
            if arrange_facts or not table.parents:
                target.append(table, self.arranged(table))
            else:
                target.append(replace(table, partition=None), self.read(table))

        map_concurrently(self.spark, copy_table, tables)
        return target

    def working_copy(self, tables: Sequence[Table] = STORED_TABLES) -> "Warehouse":
        """Copy the tables to scratch space, for a job that must not modify the originals.

        Facts are not sorted, as that would cost more than it saves on a single job's few reads.
        """
        return self.copy_to(
            new_scratch_folder(self.spark, "warehouse"), tables, arrange_facts=False
        )

    def absent(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows whose natural key is not in the table."""
        join_key = list(table.natural_key)
        return df.join(self.read(table).selectExpr(*join_key), join_key, "left_anti")

    def arranged(self, table: Table, df: DataFrame | None = None) -> DataFrame:
        """Cluster `df` (the stored rows by default) by partition and natural key for writing.

        Reports can then aggregate a race or session before any shuffle, and each fact file covers
        one key range. Large sessions are split across files. Facts without a known race go to a
        separate partition.
        """
        df = self.read(table) if df is None else df
        if table.partition is None or _PART in df.columns:
            return df
        if table.parents and "season" not in df.columns:
            df = df.join(self._places(table), table.natural_key[0], "left")
        partitioned_df = df.withColumn(
            _PART, F.expr(f"coalesce({table.partition}, '{_UNPLACED}')")
        )
        if table.parents:
            return partitioned_df.orderBy(_PART, *table.natural_key)
        return partitioned_df.hint("rebalance", _PART).sortWithinPartitions(
            _PART, *table.natural_key
        )

    @_with_table_lock
    def append(self, table: Table, df: DataFrame, max_used_id: int = 0) -> int:
        """Append complete rows and return the row count. Later ids will exceed `max_used_id`."""
        max_id_expr = "0"
        if table.numbered:
            max_id_expr = (
                f"greatest(max({table.id}), {max(self.highest_id(table), max_used_id)})"
            )
        folder = self.location(table)
        observation = Observation()
        partition_cols = [_PART] if table.partition else []
        observed_df = (
            self.arranged(table, df)
            .selectExpr(*table.columns, *partition_cols)
            .observe(
                observation,
                F.expr("count(*) AS rows"),
                F.expr(f"{max_id_expr} AS highest"),
            )
        )
        files.touch(self.spark, f"{folder}/{_BEGUN}{secrets.token_hex(8)}")
        writer = create_append_writer(observed_df).options(
            **(_PARQUET_PAGE_OPTIONS if partition_cols else {})
        )
        writer.partitionBy(*partition_cols).parquet(folder)
        metrics = observation.get
        commit_marker = f"{_WRITTEN}{self._version(table).stamp}-{metrics['highest']}"
        files.touch(self.spark, f"{folder}/{commit_marker}")
        if not table.numbered and self._log(table).segments():
            # Otherwise a tombstone in the log would keep hiding a reinserted key.
            self.upsert(table, df.join(self._log(table).read(), table.key, "left_semi"))
        return metrics["rows"]

    @_with_table_lock
    def append_absent(self, table: Table, df: DataFrame) -> int:
        """Append complete rows whose natural key is not stored yet, making retries idempotent."""
        return self.append(table, self.absent(table, df))

    @_with_table_lock
    def insert(self, table: Table, df: DataFrame, order: Sequence[str] = ()) -> int:
        """Insert rows with new surrogate ids that increase in `order`, and return the row count.

        Each task assigns ids from a new block above the stored ids, so no single task handles all
        rows and a dangling id just past the stored ones is not reused. Ids are therefore not
        consecutive. They are only final once written, so read them back from the table.
        """
        first_id = (self.highest_id(table) // _ID_BLOCK_SIZE + 1) * _ID_BLOCK_SIZE
        ordered_df = df.orderBy(*order) if order else self.arranged(table, df)
        new_id = F.expr(f"{first_id}L + monotonically_increasing_id()")
        return self.append(table, ordered_df.withColumn(table.id, new_id))

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert complete rows, replacing any existing rows with the same key."""
        self._revise(table, df, deleted=False)

    def delete(self, table: Table, df: DataFrame) -> None:
        """Delete rows by writing tombstones to the revision log."""
        self._revise(table, df, deleted=True)

    def _places(self, fact_table: Table) -> DataFrame:
        """Return the series and season of each race or session the fact table can reference."""
        parent_key = fact_table.natural_key[0]
        races = self.read(RACES)
        if fact_table.parents[parent_key] is RACE_SESSIONS:
            races = self.read(RACE_SESSIONS).join(races, "race_id")
        return races.groupBy(parent_key).agg(
            *(F.min(x).alias(x) for x in ("series_id", "season"))
        )

    def _log(self, table: Table) -> CompactedLog:
        log = CompactedLog(
            self.spark, f"{self.root}/{table.name}", f"{table.schema}, deleted boolean"
        )
        return self._logs.setdefault(table, log)

    def _version(self, table: Table) -> _TableSnapshot:
        revisions = self._log(table).segments()
        current = _TableSnapshot(
            frozenset(files.names(self.spark, self.location(table))), revisions
        )
        snapshot = self._versions.get(table)
        if snapshot != current:
            snapshot = self._versions[table] = current
        return snapshot

    def _scan(
        self, table: Table, snapshot: _TableSnapshot, paths: list[str]
    ) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, table)
        # Spark treats two scans of the same path as identical unless their options differ, so a
        # plan comparing a table with an earlier snapshot would reuse one scan for both.
        options = {"snapshot": snapshot.stamp, "recursiveFileLookup": True}
        return self.spark.read.schema(table.schema).options(**options).parquet(*paths)

    def _appended(self, table: Table, snapshot: _TableSnapshot) -> DataFrame:
        return self._scan(
            table, snapshot, [self.location(table)] if snapshot.contents else []
        )

    def _partitions(
        self, table: Table, snapshot: _TableSnapshot, partitions: Collection[str]
    ) -> DataFrame:
        pruned = {name for name in snapshot.contents if name.startswith(f"{_PART}=")}
        pruned -= {f"{_PART}={name}" for name in (*partitions, _UNPLACED)}
        if not pruned:
            return self._appended(table, snapshot)
        selected = sorted(set(snapshot.contents) - pruned)
        return self._scan(
            table, snapshot, [f"{self.location(table)}/{name}" for name in selected]
        )

    def _revised(
        self, table: Table, snapshot: _TableSnapshot, df: DataFrame
    ) -> DataFrame:
        if not snapshot.revisions:
            return df
        log_df = self._log(table).read(snapshot.revisions)
        latest_df = _get_latest_revisions(table, log_df).filter("NOT deleted")
        unchanged_df = df.join(log_df.selectExpr(*table.key), table.key, "left_anti")
        return latest_df.selectExpr(*table.columns).unionByName(unchanged_df)

    @_with_table_lock
    def _revise(self, table: Table, df: DataFrame, deleted: bool) -> None:
        self._log(table).append(df.selectExpr(*table.columns, f"{deleted} AS deleted"))
        self._log(table).fold(lambda log_df: _get_latest_revisions(table, log_df))


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create a DataFrame with the table's schema that the optimizer knows is empty."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def _get_latest_revisions(table: Table, log_df: DataFrame) -> DataFrame:
    return first_per_key(log_df, table.key, [F.desc("revision")])
