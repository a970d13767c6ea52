"""Manifest of landed files, so that each run processes new data instead of the full history.

Each feed has a folder `manifest/<feed>` in the warehouse, with these tables:

- `files`: every landed file, with counts of responses, unreadable responses and non-response lines.
- `responses`: the metadata of every response (no body), with its file and its `failure`, if any.
- `listed_<endpoint>`: parsed rows of the small responses used to plan a load (see `listings`).
- `first_appearances`: the roster entry in which each driver code first appears.

A file is validated once, when a run first discovers it. It is read again only when a load needs the
body of a current response. Writes are idempotent: only missing rows are appended and `files` is
written last, so a run after an interruption reprocesses the same files without creating duplicates.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.relational import first_per_key, union_all
from pitwall.runtime.concurrency import run_concurrently, shared_property
from pitwall.runtime.scratch import new_scratch_folder, stage, stage_with_metrics
from pitwall.sources import listings
from pitwall.sources.landing import RESULTS_ENDPOINTS, LandedFiles
from pitwall.sources.responses import (
    IndexedResponses,
    Parser,
    Responses,
    attempt_priority_order,
)
from pitwall.sources.timing_feed import SESSION_KEY
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    FIRST_APPEARANCES,
    LANDED_FILES,
    UNREADABLE_RESPONSES,
    Table,
)

log = logging.getLogger(__name__)

_LISTING_PARSERS = {
    "results": listings.CALENDAR_PARSERS | listings.COORDINATE_PARSERS,
    "timing": listings.SCHEDULE_PARSERS,
    "weather": {},
}


@dataclass(frozen=True)
class RecordedResponses(IndexedResponses):
    """A manifest's best attempt for each request, together with its stored listing tables."""

    kept: Mapping[str, DataFrame]

    def best_attempts(self) -> DataFrame:
        return self.attempts

    def flattened(self, parsers: Mapping[str, Parser]) -> dict[str, DataFrame]:
        endpoints = {endpoint: endpoint for endpoint in parsers}
        if "drivers" in parsers:
            endpoints[FIRST_APPEARANCES.name] = "drivers"
        return {
            name: self.kept[name].join(
                self.at(endpoint).latest(), "response_id", "left_semi"
            )
            for name, endpoint in endpoints.items()
        }


@dataclass
class Manifest:
    """One feed's manifest in `warehouse`. An instance updates once, so create a new one per run.

    Attributes:
        inherited: A warehouse whose manifest is used as a read-only base, for dry runs.
    """

    landed: LandedFiles
    warehouse: Warehouse
    inherited: Warehouse | None = None

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> list["Manifest"]:
        """Open every feed's existing manifest, without a landing folder to update it from."""
        spark, root = warehouse.spark, warehouse.root
        return [
            cls(LandedFiles(spark, root, feed, ()), warehouse)
            for feed in _LISTING_PARSERS
        ]

    @property
    def store(self) -> Warehouse:
        """The store that this manifest writes its tables to."""
        return self._stores[0]

    @property
    def is_listing(self) -> Column:
        """Whether a response's parsed rows are stored in the manifest, so its file is not needed."""
        return F.col("endpoint").isin(*self._parsers) if self._parsers else F.lit(False)

    def files(self) -> DataFrame:
        """Read the files recorded so far. A modified file has one row per version."""
        return self._read(LANDED_FILES)

    def attempts(self) -> DataFrame:
        """Read the responses recorded so far, with one row per response and source file."""
        return self._read(self._index)

    def live_rows(self) -> dict[Table, DataFrame]:
        """Return the rows of each existing table, excluding superseded responses.

        Files from an interrupted run supersede nothing yet, since the next run records them again.
        """
        recorded_df = self.attempts().join(self.files(), "file_id", "left_semi")
        best_ids_df = first_per_key(
            recorded_df, self._blank.request, attempt_priority_order()
        ).select("response_id")
        superseded_ids_df = recorded_df.select("response_id").join(
            best_ids_df, "response_id", "left_anti"
        )
        live_dfs = {LANDED_FILES: self.files()}
        for table in (self._index, *self._listing_tables.values(), FIRST_APPEARANCES):
            live_dfs[table] = self._read(table).join(
                superseded_ids_df, "response_id", "left_anti"
            )
        return {table: df for table, df in live_dfs.items() if self.store.has(table)}

    @shared_property
    def responses(self) -> RecordedResponses:
        """Record any new files and return the responses across all recorded files.

        Old files may be archived. A request whose body is no longer available fails with
        'file_missing', so a round that still needs it waits until it is fetched again.
        """
        known_files_df = self.files().selectExpr("file_id", "true AS known")
        landed_files_df, metrics = stage_with_metrics(
            self.landed.listing().join(known_files_df, "file_id", "left"),
            F.expr("collect_list(if(known, NULL, file)) AS new"),
        )
        if metrics["new"]:
            best_df = self._record(self._responses_in(metrics["new"]), landed_files_df)
        else:
            best_df = stage(self._best(self.attempts(), landed_files_df))
        listing_dfs = {
            name: self._read(table) for name, table in self._listing_tables.items()
        }
        if "drivers" in listing_dfs:
            listing_dfs[FIRST_APPEARANCES.name] = self._read(FIRST_APPEARANCES)
        return RecordedResponses(
            best_df,
            self._blank.request,
            F.col("failure"),
            self.landed.read,
            listing_dfs,
        )

    def _record(
        self, new_responses: Responses, landed_files_df: DataFrame
    ) -> DataFrame:
        """Validate new responses in one pass, write all tables, and return the best attempts."""
        needs_body = F.col("failure").isNotNull() | self.is_listing
        checked_df, metrics = stage_with_metrics(
            new_responses.checked()
            .withColumn("body", F.when(needs_body, F.col("body")))
            .join(
                landed_files_df.filter("known IS NULL").select("file", "file_id"),
                "file",
            ),
            F.expr(
                "count_if(failure IS NOT NULL AND response_id IS NOT NULL) AS failed"
            ),
            F.expr("count_if(response_id IS NULL) AS stray"),
        )
        new_df = checked_df.filter("response_id IS NOT NULL")
        best_df = self._best(
            self.attempts().union(new_df.select(*self._index.columns)), landed_files_df
        )
        readable_df = new_df.filter("failure IS NULL")
        listing_dfs = {
            endpoint: parse(readable_df.dropDuplicates(["endpoint", "response_id"]))
            for endpoint, parse in self._parsers.items()
        }

        writes = [
            partial(stage, best_df),
            partial(self._add, self._index, new_df, new_df),
        ]
        writes += [
            partial(
                self._add, self._listing_tables[name], listing_dfs[name], readable_df
            )
            for name in listing_dfs
        ]
        if "drivers" in listing_dfs:
            writes += [
                partial(
                    self._add_first_appearances,
                    listing_dfs["drivers"],
                    readable_df,
                    best_df,
                )
            ]
        if metrics["failed"]:
            writes += [partial(self._quarantine, new_df)]
        if metrics["stray"]:
            log.warning(
                "%d %s lines hold no response.", metrics["stray"], self.landed.feed
            )
        best_df, *_ = run_concurrently(self.warehouse.spark, *writes)

        counts_df = checked_df.groupBy("file_id").agg(
            F.expr("count(response_id) AS responses"),
            F.expr(
                "count_if(failure IS NOT NULL AND response_id IS NOT NULL) AS unreadable"
            ),
            F.expr("count_if(response_id IS NULL) AS stray_lines"),
        )
        new_files_df = landed_files_df.filter("known IS NULL").join(
            counts_df, "file_id", "left"
        )
        self.store.insert(LANDED_FILES, new_files_df.fillna(0))
        return best_df

    def _best(self, attempts_df: DataFrame, landed_files_df: DataFrame) -> DataFrame:
        """Return each request's current response, falling back to its latest failed attempt."""
        with_file_df = attempts_df.join(
            landed_files_df.select("file_id", "file"), "file_id", "left"
        ).drop("file_id")
        order = [*attempt_priority_order(), F.asc_nulls_last("file")]
        is_file_missing = F.col("file").isNull() & ~self.is_listing
        return first_per_key(with_file_df, self._blank.request, order).withColumn(
            "failure", F.coalesce("failure", F.when(is_file_missing, "file_missing"))
        )

    def _add(self, table: Table, df: DataFrame, responses_df: DataFrame) -> None:
        """Append the rows of `df` not yet in `table`. All rows must come from `responses_df`."""
        existing_df = self._read(table).join(
            responses_df.select("response_id"), "response_id", "left_semi"
        )
        missing_df = df.select(*table.columns).subtract(
            existing_df.select(*table.columns)
        )
        self.store.append(table, missing_df)

    def _add_first_appearances(
        self, roster_df: DataFrame, new_df: DataFrame, best_df: DataFrame
    ) -> None:
        """Append the roster entries, new or old, that are now a driver code's first appearance.

        Only entries from current rosters are eligible. A code's older entries are rescanned only
        when a roster containing its first appearance receives a new response.
        """
        existing_df = self._read(FIRST_APPEARANCES)
        source_dfs = [existing_df, roster_df]
        if any(store.has(FIRST_APPEARANCES) for store in self._stores):
            revised_df = existing_df.join(
                new_df.filter("endpoint = 'drivers'"), list(SESSION_KEY), "left_semi"
            )
            codes_df, metrics = stage_with_metrics(
                revised_df.select(*listings.DRIVER_CODE_KEY), F.count("*").alias("n")
            )
            if metrics["n"]:
                history_df = self._read(self._listing_tables["drivers"])
                source_dfs.append(
                    history_df.join(
                        codes_df, list(listings.DRIVER_CODE_KEY), "left_semi"
                    )
                )
        current_df = best_df.filter("endpoint = 'drivers' AND failure IS NULL")
        candidates_df = union_all(
            df.select(*FIRST_APPEARANCES.columns) for df in source_dfs
        )
        earliest_df = listings.first_appearances(
            candidates_df.join(current_df, "response_id", "left_semi")
        )
        self.store.append(
            FIRST_APPEARANCES,
            earliest_df.join(existing_df, FIRST_APPEARANCES.key, "anti"),
        )

    def _quarantine(self, checked_df: DataFrame) -> None:
        responses = replace(self._blank, attempts=checked_df, failure=F.col("failure"))
        failed_df = responses.unreadable().dropDuplicates(UNREADABLE_RESPONSES.key)
        if count := self.warehouse.append_absent(UNREADABLE_RESPONSES, failed_df):
            feed = self.landed.feed
            table_name = UNREADABLE_RESPONSES.name
            log.warning("%d %s fetches failed; see %s.", count, feed, table_name)

    def _read(self, table: Table) -> DataFrame:
        primary, *inherited = self._stores
        return union_all(
            [
                primary.read(table),
                *(store.read(table) for store in inherited if store.has(table)),
            ]
        )

    def _responses_in(self, files: list[str]) -> Responses:
        factory = (
            Responses.of_weather
            if self.landed.feed == "weather"
            else Responses.of_racing
        )
        return factory(self.landed.read(files))

    @property
    def _parsers(self) -> Mapping[str, Parser]:
        return _LISTING_PARSERS[self.landed.feed]

    @shared_property
    def _stores(self) -> list[Warehouse]:
        warehouses = filter(None, (self.warehouse, self.inherited))
        return [
            Warehouse(wh.spark, f"{wh.root}/manifest/{self.landed.feed}")
            for wh in warehouses
        ]

    @shared_property
    def _blank(self) -> Responses:
        """An empty set of responses, used to derive the table schemas."""
        return self._responses_in([])

    @shared_property
    def _index(self) -> Table:
        columns = dict(self._blank.checked().drop("body", "file").dtypes)
        return Table("responses", {"file_id": "bigint", **columns}, numbered=False)

    @shared_property
    def _listing_tables(self) -> dict[str, Table]:
        empty_df = self._blank.attempts
        return {
            endpoint: Table(
                f"listed_{endpoint}", dict(parse(empty_df).dtypes), numbered=False
            )
            for endpoint, parse in self._parsers.items()
        }


@dataclass(frozen=True)
class TrackedFeeds:
    """A replacement for `Feeds` in the loads, backed by one manifest per feed.

    Each manifest is updated lazily, on first use.
    """

    manifests: Mapping[str, Manifest]

    @classmethod
    def open(
        cls, folder: str, warehouse: Warehouse, inherited: Warehouse | None = None
    ) -> "TrackedFeeds":
        """Track the responses in `folder`. Like `Feeds.open`, raises if it contains none."""
        landed_by_feed = LandedFiles.by_feed(warehouse.spark, folder)
        return cls(
            {
                landed.feed: Manifest(landed, warehouse, inherited)
                for landed in landed_by_feed
            }
        )

    @classmethod
    def on_trial(cls, folder: str, warehouse: Warehouse) -> "TrackedFeeds":
        """Open the manifests for a dry run, writing updates to scratch space, not `warehouse`."""
        spark = warehouse.spark
        return cls.open(
            folder, Warehouse(spark, new_scratch_folder(spark, "trial")), warehouse
        )

    def at(self, *endpoints: str) -> Responses:
        """Return the responses for the given endpoints, which must all belong to one feed."""
        feed = "results" if endpoints[0] in RESULTS_ENDPOINTS else "timing"
        return self.manifests[feed].responses.at(*endpoints)

    @property
    def weather(self) -> Responses:
        """The responses of the weather feed."""
        return self.manifests["weather"].responses
