"""Streaming versions of the three loads, which converge to the batch result in any arrival order.

Readable responses are buffered in an inbox until the rest of their round's inputs arrive. Small
listing responses (races, meetings, sessions and cars) are flattened once, on arrival. After each
micro-batch, every potentially affected round gets a version: a hash of the responses and matches
that its rows derive from. Only rounds whose version changed have their bodies read and are
reloaded, using the batch load's code. Rows that the stream wrote earlier and that no longer match
the feed are updated or deleted: facts, races, sessions, drivers, teams and rejected records.

Stream state is stored in journals, which each batch reads by key. They are compacted every few
batches to the current responses and versions, so the cost of a batch does not grow with history.

A stream uses the cursors as of its first start to decide what is pending, and never advances them.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.dimensions.members import deduplicate_candidates, reconcile_members
from pitwall.operators.relational import first_per_key, union_all
from pitwall.plans.laps import LapLoad
from pitwall.plans.load import FeedLoad
from pitwall.plans.results import ResultsLoad
from pitwall.plans.weather import WeatherLoad
from pitwall.runtime.concurrency import map_concurrently, run_concurrently
from pitwall.runtime.scratch import (
    new_scratch_folder,
    scratch_scope,
    stage,
    stage_with_metrics,
)
from pitwall.sources.responses import (
    RACING_REQUEST_KEY,
    WEATHER_REQUEST_KEY,
    Feeds,
    IndexedResponses,
    Responses,
)
from pitwall.streaming import streams
from pitwall.streaming.state import Journal, Touched, store_responses, schema_ddl
from pitwall.warehouse.facts import read_facts_for_parents, read_facts_since
from pitwall.warehouse.lookups import with_id
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    DRIVERS,
    FEED_RESPONSES,
    RACES,
    REJECTED_RECORDS,
    ROUND_KEY,
    WEATHER_RESPONSES,
    Table,
)

_START_IDS = Table(
    "start_ids",
    {"table_name": "string", "last_id": "bigint"},
    natural_key=("table_name",),
    numbered=False,
)
_VERSIONS_SCHEMA = "series_id bigint, season bigint, round bigint, version bigint"


@dataclass
class ContinuousLoad(ABC):
    """Base class for loads that consume a response stream and resume from `state_dir`.

    `feeds` supplies the responses of the feed that is not streamed.
    """

    warehouse: Warehouse
    feeds: Feeds
    state_dir: str
    _journals: dict[str, Journal] = field(default_factory=dict, init=False)

    # The batch load to delegate to, and the stream's source table.
    load: ClassVar[type[FeedLoad]]
    responses: ClassVar[Table]
    # The request key, and the key that bounds which rounds a single response can affect.
    request: ClassVar[tuple[str, ...]]
    scope: ClassVar[tuple[str, ...]]

    def start(
        self, responses: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Load `responses` every `interval`, or load all available input and stop if it is unset."""
        self._prepare()
        return streams.start(responses, self._absorb, self.state_dir, interval)

    def added(self) -> DataFrame:
        """Read the facts inserted since the stream first started."""
        table = self.load.table
        return read_facts_since(self.warehouse, table, self._start_id(table))

    @abstractmethod
    def _receive(self, batch_df: DataFrame) -> tuple[FeedLoad, Touched]:
        """Store a batch. Return a load of the potentially affected rounds and their `scope` keys."""

    @abstractmethod
    def _reload(
        self, load: FeedLoad, affected_keys: Touched, versions: DataFrame
    ) -> bool:
        """Reload the changed rounds. Return False if more rounds must be reloaded with them."""

    def _prepare(self) -> None:
        """Record each table's highest id as the baseline, on the first start only."""
        if not self._state.has(_START_IDS):
            max_ids = self.warehouse.highest_ids(self.load.tables).items()
            values_sql = ", ".join(
                f"('{name}', {last_id}L)" for name, last_id in max_ids
            )
            start_ids = self.warehouse.spark.sql(f"SELECT inline(array({values_sql}))")
            self._state.append(_START_IDS, start_ids.toDF(*_START_IDS.columns))

    def _absorb(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Apply one micro-batch to the warehouse idempotently."""
        with scratch_scope(self.warehouse.spark):
            load, affected_keys = self._receive(batch_df)
            versions = stage(load.versions())
            while (
                changed_rounds := self._changed_rounds(affected_keys, versions)
            ) is not None:
                if self._reload(
                    load.confined_to(changed_rounds), affected_keys, versions
                ):
                    self._versions.append(changed_rounds.drop("loaded"))
                    break
            # Compacting the other journals reads these two, so they must not change concurrently.
            base_journals = [self._versions, self._journals["index"]]
            for journals in (
                base_journals,
                set(self._journals.values()) - set(base_journals),
            ):
                map_concurrently(self.warehouse.spark, Journal.compact, journals)

    def _extended(
        self,
        name: str,
        df: DataFrame,
        affected_keys: Touched,
        filter_live: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Append `df` to the journal `name` and return all journal rows for the affected keys."""
        spark = self.warehouse.spark
        path = f"{self.state_dir}/{name}"
        key = affected_keys.keys.columns
        journal = self._journals.setdefault(
            name, Journal(spark, path, schema_ddl(df), key, filter_live)
        )
        journal.append(df)
        return journal.read(affected_keys).drop("revision")

    def _indexed(
        self, new_responses: IndexedResponses, affected_keys: Touched
    ) -> IndexedResponses:
        """Index new responses and return the latest response per request for the affected keys."""
        index = self._extended(
            "index", new_responses.attempts, affected_keys, self._current
        )
        return replace(new_responses, attempts=stage(self._current(index)))

    def _current(self, index: DataFrame) -> DataFrame:
        return first_per_key(
            index, self.request, [F.desc("fetched_at"), F.desc("response_id")]
        )

    def _changed_rounds(
        self, affected_keys: Touched, versions: DataFrame
    ) -> DataFrame | None:
        """Return the rounds that changed `version` or were removed, or None if there are none."""
        loaded = _last_entries(self._versions.read(affected_keys)).selectExpr(
            *ROUND_KEY, "version AS loaded"
        )
        changed_rounds, metrics = stage_with_metrics(
            versions.join(loaded, list(ROUND_KEY), "full").filter(
                "NOT version <=> loaded"
            ),
            F.count("*").alias("rounds"),
        )
        return changed_rounds if metrics["rounds"] else None

    def _correct_facts(self, load: FeedLoad, existing_df: DataFrame) -> None:
        """Delete stale facts written by this stream, then insert the new and changed ones."""
        table, key = load.table, list(load.row_key)
        if not self._added_to(table):
            load.write_facts(load.backlog(load.offered(), existing_df))
            return
        row_struct = (
            f"struct({', '.join(name for name in table.columns if name != table.id)})"
        )
        incoming_df = load.offered().selectExpr(*key, f"{row_struct} AS offered")
        incoming_df, new_df = load.apart(incoming_df, existing_df)
        existing_df = first_per_key(existing_df, key, [table.id])
        existing_df = existing_df.selectExpr(*key, table.id, f"{row_struct} AS stored")
        diff_df, metrics = stage_with_metrics(
            union_all([incoming_df.join(existing_df, key, "full"), new_df])
            .filter(f"stored IS NULL OR {table.id} > {self._start_id(table)}")
            .filter("NOT offered <=> stored"),
            F.count("stored").alias("stale"),
        )
        if metrics["stale"]:
            stale_df = diff_df.filter("stored IS NOT NULL").select(table.id, "stored.*")
            self.warehouse.delete(table, stale_df)
        round_columns = [name for name in key if name in ROUND_KEY]
        load.write_facts(
            diff_df.filter("offered IS NOT NULL").select(*round_columns, "offered.*")
        )

    def _added_to(self, table: Table) -> bool:
        return self.warehouse.highest_id(table) > self._start_id(table)

    def _start_id(self, table: Table) -> int:
        return self._baseline.id_limits[table.name]

    @property
    def _state(self) -> Warehouse:
        return Warehouse(self.warehouse.spark, self.state_dir)

    @cached_property
    def _versions(self) -> Journal:
        """The version journal, in which each round's latest entry is its loaded version."""
        path = f"{self.state_dir}/loaded_versions"
        return Journal(
            self.warehouse.spark, path, _VERSIONS_SCHEMA, self.scope, _last_entries
        )

    @cached_property
    def _baseline(self) -> Warehouse:
        return self.warehouse.as_of(dict(self._state.read(_START_IDS).collect()))


class _ContinuousRacingLoad(ContinuousLoad):
    """Base class for results and lap loads, which resolve drivers and teams across a series.

    Each version of a round records its lineage in journals as *claims*: its candidate dimension
    members, and the responses that produced rejected records. A claim is active (`upheld`) while
    that version is current.
    """

    responses = FEED_RESPONSES
    request = RACING_REQUEST_KEY
    scope = ("series_id",)

    def _receive(self, batch_df: DataFrame) -> tuple[FeedLoad, Touched]:
        spark = self.warehouse.spark
        parsers = self.load.listing_parsers
        relevant_responses = Responses.of_racing(batch_df).at(
            *parsers, *self.load.detail_endpoints
        )
        new_responses = store_responses(relevant_responses, f"{self.state_dir}/inbox")
        affected_keys = Touched.by(new_responses.attempts.select(*self.scope))
        inbox, bodies = run_concurrently(
            spark,
            partial(self._indexed, new_responses, affected_keys),
            new_responses.at(*parsers).current,
        )

        def flatten_listing(endpoint: str) -> tuple[str, DataFrame]:
            parsed_df = parsers[endpoint](bodies)
            listing_df = self._extended(
                f"listed_{endpoint}", parsed_df, affected_keys, self._live_listings
            )
            return endpoint, listing_df.distinct().join(
                inbox.attempts, "response_id", "left_semi"
            )

        listings = dict(map_concurrently(spark, flatten_listing, parsers))
        feeds = replace(self.feeds, racing=inbox)
        return (
            self.load(
                self.warehouse, feeds, baseline=self._baseline, listings=listings
            ),
            affected_keys,
        )

    def _live_listings(self, df: DataFrame) -> DataFrame:
        index = self._journals["index"].read(Touched.by(df.select(*self.scope)))
        return _deduplicate(df.join(self._current(index), "response_id", "left_semi"))

    def _live_claims(self, claims: DataFrame) -> DataFrame:
        """Keep the claims of loaded versions. Between batches, stale ones are already retracted."""
        loaded = _last_entries(
            self._versions.read(Touched.by(claims.select(*self.scope)))
        )
        return _deduplicate(claims.join(loaded, [*ROUND_KEY, "version"], "left_semi"))

    def _reload(
        self, load: FeedLoad, affected_keys: Touched, versions: DataFrame
    ) -> bool:
        spark = self.warehouse.spark

        def record_claims(table: Table, df: DataFrame) -> DataFrame:
            df = df.join(versions, list(ROUND_KEY))
            claims = self._extended(
                f"claimed_{table.name}", df, affected_keys, self._live_claims
            )
            current_versions = versions.withColumnRenamed("version", "present")
            is_active = F.expr("version <=> present")
            return claims.join(current_versions, list(ROUND_KEY), "left").withColumn(
                "upheld", is_active
            )

        def reconcile_dimension(table: Table) -> None:
            reconcile_members(
                self.warehouse, table, claims[table], self._start_id(table)
            )

        def reconcile_rejects() -> None:
            responses = load.rejected.select(*ROUND_KEY, "response_id").distinct()
            self._withdraw_rejects(record_claims(REJECTED_RECORDS, responses))
            load.write_rejects()

        members = load.members
        claims = dict(
            map_concurrently(
                spark,
                lambda table: (table, record_claims(table, members[table])),
                members,
            )
        )
        modified_tables = list(filter(self._added_to, members))
        if DRIVERS in modified_tables and self._make_way(
            load, claims[DRIVERS].filter("upheld")
        ):
            return False
        _, existing_df = run_concurrently(spark, load.write_dimensions, load.stored)
        run_concurrently(
            spark, partial(self._correct_facts, load, existing_df), reconcile_rejects
        )
        # Delete facts before the dimension members they reference, and sessions before their races.
        map_concurrently(
            spark,
            reconcile_dimension,
            [table for table in modified_tables if table is not RACES],
        )
        if RACES in modified_tables:
            reconcile_dimension(RACES)
        return True

    def _withdraw_rejects(self, claims: DataFrame) -> None:
        warehouse = self.warehouse
        active_ids = claims.filter("upheld").select("response_id")
        stale_claims = claims.join(active_ids, "response_id", "left_anti")
        stale_claims, metrics = stage_with_metrics(
            stale_claims.select("response_id", "series_id", "season").distinct(),
            F.count("*").alias("rows"),
        )
        if metrics["rows"]:
            warehouse.delete(
                REJECTED_RECORDS,
                read_facts_for_parents(warehouse, REJECTED_RECORDS, stale_claims),
            )

    def _make_way(self, load: FeedLoad, candidates: DataFrame) -> bool:
        """Delete stream-inserted drivers with a lower id than an earlier driver with the same code.

        A shared code resolves to the lowest id, so these drivers must be reinserted and their
        rounds reloaded. Return whether any were deleted.
        """
        warehouse = self.warehouse
        code_window = Window.partitionBy("series_id", "code")
        misordered_drivers, metrics = stage_with_metrics(
            with_id(deduplicate_candidates(DRIVERS, candidates), warehouse, DRIVERS)
            .filter(
                f"code IS NOT NULL AND (driver_id <= {self._start_id(DRIVERS)}) IS NOT TRUE"
            )
            .withColumn(
                "rightful_id", F.min_by("driver_id", "arrival").over(code_window)
            )
            .filter("driver_id IS NOT NULL AND (driver_id >= rightful_id) IS NOT TRUE")
            .select("driver_id")
            .join(warehouse.read(DRIVERS), "driver_id"),
            F.count("*").alias("drivers"),
        )
        if metrics["drivers"]:
            affected_candidates = candidates.join(
                misordered_drivers, list(DRIVERS.natural_key), "left_semi"
            )
            rounds = stage(
                affected_candidates.selectExpr(
                    *ROUND_KEY, "bigint(NULL) AS version"
                ).distinct()
            )
            self._versions.append(rounds)
            facts = replace(load, only_rounds=rounds).stored()
            warehouse.delete(
                load.table, facts.join(misordered_drivers, "driver_id", "left_semi")
            )
            warehouse.delete(DRIVERS, misordered_drivers)
        return metrics["drivers"] > 0


class ContinuousResultsLoad(_ContinuousRacingLoad):
    """Loads results as they land, buffering any that arrive before their calendar."""

    load = ResultsLoad


class ContinuousLapLoad(_ContinuousRacingLoad):
    """Loads a session's laps once its meeting, roster and stints have also landed."""

    load = LapLoad


class ContinuousWeatherLoad(ContinuousLoad):
    """Loads weather as it lands, for the races that are pending when the stream starts."""

    load = WeatherLoad
    responses = WEATHER_RESPONSES
    request = WEATHER_REQUEST_KEY
    scope = ROUND_KEY

    def _prepare(self) -> None:
        super()._prepare()
        spark = self.warehouse.spark
        load = WeatherLoad(self.warehouse, self.feeds, baseline=self._baseline)
        load.write_dimensions()
        targets_dir = new_scratch_folder(spark, "targets")
        self._targets = Journal(
            spark, targets_dir, schema_ddl(load.targets), WEATHER_REQUEST_KEY
        )
        self._targets.append(load.targets)

    def _receive(self, batch_df: DataFrame) -> tuple[FeedLoad, Touched]:
        new_responses = store_responses(
            Responses.of_weather(batch_df), f"{self.state_dir}/inbox"
        )
        request_keys = Touched.by(new_responses.attempts.select(*WEATHER_REQUEST_KEY))
        inbox, targets = run_concurrently(
            self.warehouse.spark,
            partial(self._indexed, new_responses, request_keys),
            lambda: stage(self._targets.read(request_keys).drop("revision")),
        )
        feeds = replace(self.feeds, weather=inbox)
        load = WeatherLoad(self.warehouse, feeds, fixed_targets=targets)
        return load, Touched.by(targets.select(*ROUND_KEY))

    def _reload(
        self, load: WeatherLoad, affected_keys: Touched, versions: DataFrame
    ) -> bool:
        targets = load.targets.join(load.only_rounds, list(ROUND_KEY), "left_semi")
        self._correct_facts(replace(load, fixed_targets=targets), load.stored())
        return True


def _last_entries(versions: DataFrame) -> DataFrame:
    return first_per_key(versions, ROUND_KEY, [F.desc("revision")])


def _deduplicate(df: DataFrame) -> DataFrame:
    """Deduplicate journal rows appended by multiple batches, ignoring `revision`."""
    return df.dropDuplicates([name for name in df.columns if name != "revision"])
