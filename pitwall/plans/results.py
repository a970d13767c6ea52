"""Incremental load of races and their results."""

from pyspark.sql import DataFrame

from pitwall.dimensions import candidates
from pitwall.dimensions.circuits import merged_circuits, store_circuits
from pitwall.dimensions.members import insert_new_names
from pitwall.operators.relational import first_per_key, union_all
from pitwall.plans.load import FeedLoad
from pitwall.runtime.concurrency import run_concurrently, shared_property
from pitwall.runtime.scratch import stage
from pitwall.sources import listings, rejects, results_feed
from pitwall.sources.responses import Responses
from pitwall.warehouse.facts import read_facts_for_parents
from pitwall.warehouse.lookups import with_driver_key, with_id, with_name_id
from pitwall.warehouse.tables import (
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    LOOKUP_NAMES,
    PROGRESS_LOG,
    RACE_RESULTS,
    RACES,
    ROUND_KEY,
    Table,
)


class ResultsLoad(FeedLoad):
    """Loads all pending races in the calendar, along with any available results.

    A round is blocked until its results request has a readable response. An empty response means
    the race has not taken place. Duplicate results and those missing a driver or constructor are
    rejected.
    """

    source = "results"
    table = RACE_RESULTS
    tables = (
        PROGRESS_LOG,
        LOOKUP_NAMES,
        CIRCUITS,
        DRIVERS,
        CONSTRUCTORS,
        RACES,
        RACE_RESULTS,
    )
    row_key = (*ROUND_KEY, "api_driver_id")
    arrival = ("pos", "response_id")
    listing_parsers = listings.CALENDAR_PARSERS
    detail_endpoints = ("results",)

    def write_dimensions(self) -> None:
        run_concurrently(
            self.warehouse.spark,
            lambda: insert_new_names(
                self.warehouse, self._results, *self.members.values()
            ),
            self._merge_circuits,
        )
        self._add_members(RACES, DRIVERS, CONSTRUCTORS)

    def offered(self) -> DataFrame:
        results = with_name_id(
            results_feed.filter_complete_keys(self._results), self.warehouse, "status"
        )
        for dimension in (RACES, DRIVERS, CONSTRUCTORS):
            results = with_id(results, self.warehouse, dimension)
        return first_per_key(
            results, self.row_key, [*self.arrival, *self.table.parents]
        )

    def unanswered(self) -> DataFrame:
        blocked_rounds = self._rounds.join(self._answered, list(ROUND_KEY), "left_anti")
        return blocked_rounds.selectExpr(*ROUND_KEY, "'results' AS endpoint")

    def unplanned(self) -> DataFrame:
        return self._unlisted_seasons("calendar")

    def consulted(self) -> list[Responses]:
        return [self.feeds.at(*self.listing_parsers, *self.detail_endpoints)]

    @shared_property
    def rejected(self) -> DataFrame:
        return stage(rejects.invalid_results(self._results))

    @property
    def examined(self) -> DataFrame:
        return self._results.filter("pos = 0")

    @shared_property
    def members(self) -> dict[Table, DataFrame]:
        return {
            RACES: candidates.extract_calendar_races(self._rounds),
            DRIVERS: candidates.extract_result_drivers(self._results),
            CONSTRUCTORS: candidates.extract_result_constructors(self._results),
        }

    def _merge_circuits(self) -> None:
        races = candidates.extract_calendar_races(self._rounds)
        merged = merged_circuits(self.warehouse.read(CIRCUITS), races)
        store_circuits(self.warehouse, merged.filter("action != 'unchanged'"))

    def _inputs(self) -> DataFrame:
        return self._rounds.drop("response_id").join(
            self._answered, list(ROUND_KEY), "left"
        )

    def _stored_in(self, rounds: DataFrame) -> DataFrame:
        races = self.warehouse.read(RACES).join(rounds, list(ROUND_KEY), "left_semi")
        results = read_facts_for_parents(
            self.warehouse, RACE_RESULTS, races.select("race_id", *ROUND_KEY)
        )
        return with_driver_key(results, self.warehouse)

    def _round_states(self) -> DataFrame:
        completed_rounds = self._results.selectExpr(
            *ROUND_KEY, "true AS took_place", "string(NULL) AS event"
        )
        return union_all([completed_rounds, self._calendar.select(*ROUND_KEY)])

    @shared_property
    def _calendar(self) -> DataFrame:
        return stage(self._pending(self._listed["calendar"]))

    @property
    def _rounds(self) -> DataFrame:
        return self._calendar.filter(self._in_season())

    def _details(self, rounds: DataFrame) -> Responses:
        return self.feeds.at(*self.detail_endpoints).only(rounds.select(*ROUND_KEY))

    @property
    def _answered(self) -> DataFrame:
        return self._details(self._rounds).latest().select(*ROUND_KEY, "response_id")

    @shared_property
    def _results(self) -> DataFrame:
        return stage(
            results_feed.results(self._details(self._opened(self._rounds)).current())
        )
