"""Base class for the results, timing and weather loads."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.dimensions.members import insert_new_members
from pitwall.operators.relational import union_all
from pitwall.plans import budget, cursors, journal
from pitwall.plans.quarantine import store_rejects
from pitwall.runtime.concurrency import (
    map_concurrently,
    run_concurrently,
    shared_property,
)
from pitwall.runtime.scratch import stage
from pitwall.sources.manifest import TrackedFeeds
from pitwall.sources.responses import Feeds, Parser, Responses
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    FAILED_REQUESTS,
    LOAD_JOURNAL,
    PROGRESS_LOG,
    ROUND_KEY,
    Table,
)

log = logging.getLogger(__name__)


@dataclass
class FeedLoad(ABC):
    """Incremental load of one feed's landed responses.

    A run writes dimensions, then facts, then the journal and the cursor. Each step adds only what
    is missing, so the next run can resume an interrupted one without losing or duplicating rows.
    Response bodies are parsed only for pending rounds that have changed since the last journal
    entry or that contribute rows to this run.

    An instance computes its plan once, so create a new one for each run.

    Attributes:
        seasons: Seasons to load; defaults to all. Pending rounds in other seasons block the cursor.
        row_cap: Maximum number of rows to insert per series; unlimited by default.
        only_rounds: Rounds to restrict the load to, when the caller knows which have changed.
        baseline: Snapshot of the warehouse at the start of a continuous load. Determines which
            rounds are pending and which drivers cars are matched against.
        listings: Output of the `listing_parsers`, if the caller has already flattened it.
    """

    warehouse: Warehouse
    feeds: Feeds | TrackedFeeds
    seasons: Collection[int] | None = None
    row_cap: int | None = None
    only_rounds: DataFrame | None = None
    baseline: Warehouse | None = None
    listings: Mapping[str, DataFrame] | None = None
    _has_begun: bool = field(default=False, init=False)

    # The cursor name, the target fact table, and all warehouse tables the load uses.
    source: ClassVar[str]
    table: ClassVar[Table]
    tables: ClassVar[tuple[Table, ...]]
    # The natural key for matching incoming to existing rows, and the sort order within a round.
    row_key: ClassVar[tuple[str, ...]]
    arrival: ClassVar[tuple[str, ...]]
    # Parsers for the listing endpoints, whose small responses determine what to load, and the
    # detail endpoints, which are read only for the rounds being loaded.
    listing_parsers: ClassVar[Mapping[str, Parser]]
    detail_endpoints: ClassVar[tuple[str, ...]] = ()

    @abstractmethod
    def write_dimensions(self) -> None:
        """Write the dimension rows referenced by the pending facts."""

    @abstractmethod
    def offered(self) -> DataFrame:
        """Return the parsed rounds' rows, deduplicated by `row_key`.

        Dimension IDs are null until the dimensions are written.
        """

    @abstractmethod
    def unanswered(self) -> DataFrame:
        """Return requests with no current response, each with the round it blocks."""

    @abstractmethod
    def unplanned(self) -> DataFrame:
        """Return requests with no current response that leave work undiscovered rather than blocked."""

    @abstractmethod
    def consulted(self) -> list[Responses]:
        """Return the responses the load depends on, refreshing their manifests as a side effect."""

    @property
    @abstractmethod
    def _rounds(self) -> DataFrame:
        """The pending rounds in the selected seasons. A round may have multiple rows."""

    @abstractmethod
    def _inputs(self) -> DataFrame:
        """Return all inputs that determine the rows of each of `_rounds`, without reading bodies."""

    @abstractmethod
    def _stored_in(self, rounds: DataFrame) -> DataFrame:
        """Return the existing facts for `rounds`, including the `row_key` columns."""

    @abstractmethod
    def _round_states(self) -> DataFrame:
        """Return `took_place` and `event` or `skip_reason` for pending rounds in all seasons."""

    @property
    def members(self) -> dict[Table, DataFrame]:
        """Candidate dimension members extracted from the pending rows, keyed by table."""
        return {}

    @property
    def rejected(self) -> DataFrame | None:
        """The parsed rounds' invalid records, or None if the feed does not track rejects."""
        return None

    @property
    def examined(self) -> DataFrame | None:
        """The responses validated to produce `rejected`, each with its round."""
        return None

    def read_ahead(self) -> None:
        """Prefetch inputs that do not depend on other loads, so the reads can overlap with them."""
        self.consulted()

    def begin(self) -> None:
        """Write the dimensions once. This is the part of `run` that downstream loads depend on."""
        if not self._has_begun:
            run_concurrently(
                self.warehouse.spark, self.write_dimensions, lambda: self._stored
            )
            self._has_begun = True

    def run(self, run_number: int | None = None) -> int:
        """Load pending rows, record the run in the journal, and return the inserted row count."""
        spark = self.warehouse.spark
        warehouse = self.warehouse
        run_number_col = F.lit(run_number or journal.next_run_number(warehouse)).cast(
            "long"
        )
        backlog, round_stats, failed = run_concurrently(
            spark,
            self._prepare_backlog,
            lambda: self._standing,
            lambda: self._report_failed(run_number_col),
        )
        batch = backlog
        if self.row_cap is not None:
            batch = stage(budget.select_next_batch(backlog, self.arrival, self.row_cap))
        inserted_count, entries = run_concurrently(
            spark,
            lambda: self.write_facts(batch),
            lambda: stage(self._journal_entries(round_stats, backlog, batch, failed)),
        )
        cursor_updates, _ = run_concurrently(
            spark,
            lambda: stage(
                self.cursor_moves(entries.filter("failed_requests + waiting_rows > 0"))
            ),
            lambda: warehouse.append(
                LOAD_JOURNAL, entries.withColumn("run_number", run_number_col)
            ),
        )
        cursors.commit_cursor_updates(warehouse, cursor_updates)
        return inserted_count

    def stored(self) -> DataFrame:
        """Return the existing facts for the rounds being loaded, including the `row_key` columns."""
        # A round in `only_rounds` may have been removed from the calendar but still have rows.
        return self._stored_in(
            self._rounds if self.only_rounds is None else self.only_rounds
        )

    def confined_to(self, rounds: DataFrame) -> "FeedLoad":
        """Return a copy of this load restricted to a subset of its rounds."""
        return replace(self, only_rounds=rounds)

    def apart(
        self, incoming: DataFrame, existing: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split `incoming` into rows to check against `existing` and rows known to be new."""
        return incoming, incoming.limit(0)

    def backlog(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        """Return the `incoming` rows whose `row_key` is not in `existing`."""
        key = list(self.row_key)
        incoming, new_rows = self.apart(incoming, existing)
        return incoming.join(
            existing.selectExpr(*key).distinct(), key, "left_anti"
        ).unionByName(new_rows)

    def backlog_counts(self) -> DataFrame:
        """Count `waiting_rows` per round. With a `row_cap` of 0, only changed rounds are parsed."""
        backlog = self.backlog(
            *run_concurrently(self.warehouse.spark, self.offered, lambda: self._stored)
        )
        counts = [
            budget.count_backlog(backlog),
            *self._settled(*ROUND_KEY, "waiting_rows"),
        ]
        return union_all(counts).filter("waiting_rows > 0")

    def versions(self) -> DataFrame:
        """Hash each pending round's inputs into a `version` for change detection."""
        row_hash = F.xxhash64(F.to_json(F.struct("*")))
        return (
            self._inputs()
            .distinct()
            .groupBy(*ROUND_KEY)
            .agg(F.bit_xor(row_hash).alias("version"))
        )

    def write_facts(self, rows: DataFrame) -> int:
        """Append backlog rows to the fact table and return the inserted row count."""
        return self.warehouse.insert(self.table, rows)

    def write_rejects(self) -> None:
        """Sync the reject table with the `rejected` records for the `examined` responses."""
        if self.rejected is not None:
            store_rejects(self.warehouse, self.rejected, self.examined)

    def cursor_moves(self, blocked: DataFrame | None = None) -> DataFrame:
        """Plan cursor updates, stopping at the first round with a missing response.

        `run` overrides this by passing `blocked`: its journal entries for rounds with missing
        responses or a remaining backlog.
        """
        blocked = (
            self.unanswered()
            if blocked is None
            else blocked.filter(F.col("source") == self.source)
        )
        states = [
            self._round_states().withColumn("blocked", ~self._in_season()),
            blocked.selectExpr(*ROUND_KEY, "true AS blocked"),
            *self._settled(*ROUND_KEY, "took_place"),
        ]
        return cursors.plan_cursor_updates(union_all(states)).withColumn(
            "source", F.lit(self.source)
        )

    def _prepare_backlog(self) -> DataFrame:
        """Write the dimensions and rejects, and stage the rows that have not been loaded yet."""
        self.begin()
        columns = sorted(
            {*ROUND_KEY, *self.arrival, *self.table.columns} - {self.table.id}
        )
        backlog = self.backlog(self.offered(), self._stored).selectExpr(*columns)
        return run_concurrently(
            self.warehouse.spark, lambda: stage(backlog), self.write_rejects
        )[0]

    def _report_failed(self, run_number_col: Column) -> DataFrame:
        """Record and return the requests that have no current response."""
        failed = journal.failed_requests(
            self.unanswered(), self.unplanned(), self.consulted()
        )
        failed = stage(
            failed.withColumns(
                {"run_number": run_number_col, "source": F.lit(self.source)}
            )
        )
        if failed_count := self.warehouse.append(FAILED_REQUESTS, failed):
            table_name = FAILED_REQUESTS.name
            log.warning(
                "The %s load lacks %d responses; see %s.",
                self.source,
                failed_count,
                table_name,
            )
        return failed

    def _journal_entries(
        self,
        round_stats: DataFrame,
        backlog: DataFrame,
        batch: DataFrame,
        failed: DataFrame,
    ) -> DataFrame:
        metrics = [
            round_stats,
            self._round_states().filter(self._in_season()),
            backlog.selectExpr(*ROUND_KEY, "1L AS waiting_rows"),
            batch.selectExpr(*ROUND_KEY, "1L AS new_rows"),
            *self._settled(*ROUND_KEY, "waiting_rows", "rejected_rows", "took_place"),
        ]
        if self.rejected is not None:
            rejected_records = self.rejected.select(
                *ROUND_KEY, "response_id", "pos"
            ).distinct()
            metrics.append(
                rejected_records.selectExpr(*ROUND_KEY, "1L AS rejected_rows")
            )
        return journal.entries(self.source, metrics, failed)

    @shared_property
    def _stored(self) -> DataFrame:
        """The keys of the `stored` facts, read once and reused for the counts and the backlog."""
        return stage(self.stored().select(*dict.fromkeys((*ROUND_KEY, *self.row_key))))

    @shared_property
    def _standing(self) -> DataFrame:
        """Each pending round's `version` and `stored_rows` before the run."""
        counts = self._stored.groupBy(*ROUND_KEY).agg(F.count("*").alias("stored_rows"))
        return stage(
            self.versions()
            .join(counts, list(ROUND_KEY), "left")
            .fillna(0, "stored_rows")
        )

    @shared_property
    def _last_entries(self) -> DataFrame | None:
        ignore_journal = self.baseline is not None or self.only_rounds is not None
        return (
            None
            if ignore_journal
            else journal.read_latest_entries(self.warehouse, self.source)
        )

    @shared_property
    def _settled_entries(self) -> DataFrame:
        """The latest journal entries for unchanged rounds that contribute no rows to this run."""
        unchanged_entries = self._last_entries.join(
            self._standing, self._standing.columns, "left_semi"
        )
        return stage(budget.deferred_rounds(unchanged_entries, self.row_cap))

    def _settled(self, *columns: str) -> list[DataFrame]:
        """Return `columns` of `_settled_entries` in a one-item list, or an empty list on a first run."""
        return (
            []
            if self._last_entries is None
            else [self._settled_entries.select(*columns)]
        )

    def _opened(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to the rounds whose response bodies this run must parse."""
        if self._last_entries is None:
            return rows
        return rows.join(self._settled_entries, list(ROUND_KEY), "left_anti")

    @shared_property
    def _listed(self) -> Mapping[str, DataFrame]:
        if self.listings is not None:
            return self.listings
        return self.feeds.at(*self.listing_parsers).flattened(self.listing_parsers)

    def _unlisted_seasons(self, endpoint: str) -> DataFrame:
        """Return seasons at or after the cursor whose listing request never got a readable response."""
        failed = self.feeds.at(endpoint).best_attempts().filter("failure IS NOT NULL")
        seasons = failed.select(
            "series_id", "season", "endpoint", F.lit(2**63 - 1).alias("round")
        )
        return self._pending(seasons).filter(self._in_season()).drop("round")

    @property
    def _at_start(self) -> Warehouse:
        return self.baseline or self.warehouse

    def _pending(self, rows: DataFrame) -> DataFrame:
        if self.only_rounds is not None:
            rows = rows.join(self.only_rounds, list(ROUND_KEY), "left_semi")
        return cursors.pending(rows, self._at_start.read(PROGRESS_LOG), self.source)

    def _in_season(self) -> Column:
        return (
            F.lit(True)
            if self.seasons is None
            else F.col("season").isin(list(self.seasons))
        )

    def _add_members(self, *tables: Table) -> None:
        """Insert new dimension members concurrently. The tables must not reference each other."""
        warehouse, members = self.warehouse, self.members
        map_concurrently(
            warehouse.spark,
            lambda dim: insert_new_members(warehouse, dim, members[dim]),
            tables,
        )
