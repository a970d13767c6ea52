"""Incremental load of sessions and laps."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.dimensions import candidates
from pitwall.dimensions.circuits import insert_new_circuits
from pitwall.dimensions.members import insert_new_names
from pitwall.matching.drivers import resolve_cars
from pitwall.matching.tyres import stints_by_car, with_tyres
from pitwall.operators.relational import first_per_key, split_by_bloom_filter, union_all
from pitwall.plans.load import FeedLoad
from pitwall.runtime.concurrency import run_concurrently, shared_property
from pitwall.runtime.scratch import stage
from pitwall.sources import listings, rejects, timing_feed
from pitwall.sources.responses import Responses
from pitwall.sources.timing_feed import CAR_KEY, MEETING_KEY, SESSION_KEY
from pitwall.warehouse.facts import BITMAP_FILTER_WORDS, read_facts_for_parents
from pitwall.warehouse.lookups import (
    read_sessions_with_race,
    with_driver_key,
    with_id,
    with_name_id,
)
from pitwall.warehouse.tables import (
    CIRCUITS,
    DRIVERS,
    FIRST_APPEARANCES,
    LAP_TIMES,
    LOOKUP_NAMES,
    PROGRESS_LOG,
    RACE_SESSIONS,
    RACES,
    ROUND_KEY,
    Table,
)

# Endpoints that must all have a response before a session's laps can be loaded.
_REQUIRED_ENDPOINTS = ("drivers", "laps", "stints")
_REPORTED_COLUMNS = (
    "lap_number",
    "lap_sec",
    "sector1_sec",
    "sector2_sec",
    "sector3_sec",
    "is_pit_out_lap",
)


@dataclass
class LapLoad(FeedLoad):
    """Loads the race and qualifying sessions of pending meetings, and their valid laps.

    Laps are enriched with the driver from the session roster and the tyres from the stints, so a
    round is blocked until both have landed. Invalid laps, such as duplicates and laps of cars
    missing from the roster, are written to the reject table even while the round is blocked.

    Attributes:
        matched_cars: Car-to-driver matches reused from a parent load, if any. May include rounds
            outside `only_rounds`.
    """

    matched_cars: DataFrame | None = None

    source = "timing"
    table = LAP_TIMES
    tables = (
        PROGRESS_LOG,
        LOOKUP_NAMES,
        CIRCUITS,
        DRIVERS,
        RACES,
        RACE_SESSIONS,
        LAP_TIMES,
    )
    row_key = (*ROUND_KEY, "session_type", "api_driver_id", "lap_number")
    arrival = ("session_key", "pos", "response_id")
    listing_parsers = listings.SCHEDULE_PARSERS
    detail_endpoints = ("laps", "stints", "track_weather")

    def read_ahead(self) -> None:
        tasks = [lambda: self._gaps]
        # After the first run, the rounds to parse depend on the drivers added by the results load.
        if self._last_entries is None:
            tasks.append(lambda: self._stints)
        run_concurrently(self.warehouse.spark, *tasks)

    def write_dimensions(self) -> None:
        run_concurrently(
            self.warehouse.spark,
            lambda: self._gaps,
            lambda: self._stints,
            lambda: self._entries,
            lambda: insert_new_circuits(
                self.warehouse, candidates.extract_meeting_races(self._rounds)
            ),
        )
        insert_new_names(self.warehouse, self._stints, *self.members.values())
        self._add_members(RACES, DRIVERS)
        self._add_members(RACE_SESSIONS)

    def offered(self) -> DataFrame:
        laps = timing_feed.filter_valid_laps(
            self._laps.filter("is_complete AND reason IS NULL").drop("reason")
        )
        # Duplicates of a lap span only a few responses, so skip partial aggregation before the shuffle.
        possible_duplicates = laps.filter("is_contested").repartition(*self.row_key)
        deduplicated = first_per_key(
            possible_duplicates, self.row_key, [*self.arrival, *self.table.parents]
        )
        return (
            laps.filter("NOT is_contested")
            .unionByName(deduplicated)
            .drop("is_contested")
        )

    def confined_to(self, rounds: DataFrame) -> "LapLoad":
        return replace(self, only_rounds=rounds, matched_cars=self._entries)

    def apart(
        self, incoming: DataFrame, existing: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        return split_by_bloom_filter(
            incoming, existing, [*ROUND_KEY, "session_type"], BITMAP_FILTER_WORDS
        )

    def unanswered(self) -> DataFrame:
        unlisted_rounds = self._rounds.filter("wanted IS NULL")
        session_requests = unlisted_rounds.selectExpr(
            *ROUND_KEY, "'sessions' AS endpoint", "meeting_key"
        )
        return union_all([session_requests, self._gaps])

    def unplanned(self) -> DataFrame:
        return self._unlisted_seasons("meetings")

    def consulted(self) -> list[Responses]:
        return [self.feeds.at(*self.listing_parsers, *self.detail_endpoints)]

    @shared_property
    def rejected(self) -> DataFrame:
        laps = self._laps.select(
            "response_id", "pos", *CAR_KEY, *_REPORTED_COLUMNS, "car_known", "reason"
        )
        laps_with_round = laps.join(self._opened(self._sessions), list(SESSION_KEY))
        return stage(rejects.invalid_laps_from_reason(laps_with_round))

    @property
    def examined(self) -> DataFrame:
        responses = self._details.filter("endpoint = 'laps'").select(
            "response_id", *SESSION_KEY
        )
        return responses.join(self._sessions, list(SESSION_KEY))

    @shared_property
    def members(self) -> dict[Table, DataFrame]:
        track_weather = timing_feed.track_weather(self._details)
        return {
            RACES: candidates.extract_meeting_races(self._rounds),
            DRIVERS: candidates.extract_roster_drivers(self._cars),
            RACE_SESSIONS: candidates.extract_scheduled_sessions(
                self._sessions, track_weather
            ),
        }

    def _stored_in(self, rounds: DataFrame) -> DataFrame:
        sessions = read_sessions_with_race(self.warehouse).join(
            rounds, list(ROUND_KEY), "left_semi"
        )
        sessions = sessions.select("session_id", *ROUND_KEY, "session_type")
        return with_driver_key(
            read_facts_for_parents(self.warehouse, LAP_TIMES, sessions), self.warehouse
        )

    def _round_states(self) -> DataFrame:
        return self._schedule.selectExpr(
            *ROUND_KEY, "true AS took_place", "meeting_name AS event"
        )

    def _inputs(self) -> DataFrame:
        # Include matches because a new driver or another session's roster can change a car's driver key.
        driver_matches = self._entries.select(*CAR_KEY, "api_driver_id")
        session_inputs = union_all(
            [driver_matches, self._answered.select(*SESSION_KEY, "response_id")]
        )
        return self._rounds.join(session_inputs, list(SESSION_KEY), "left")

    @shared_property
    def _schedule(self) -> DataFrame:
        """Pending meetings joined to their sessions; `wanted` is null until the session list lands."""
        sessions = self._listed["sessions"].drop("response_id", "pos", "session_name")
        meetings = self._pending(self._listed["meetings"])
        return stage(meetings.join(sessions.distinct(), list(MEETING_KEY), "left"))

    @property
    def _rounds(self) -> DataFrame:
        return self._schedule.filter(self._in_season())

    @property
    def _sessions(self) -> DataFrame:
        return self._rounds.filter("wanted").select(
            *ROUND_KEY, "session_key", "session_type"
        )

    @property
    def _answered(self) -> DataFrame:
        responses = self.feeds.at("drivers", *self.detail_endpoints)
        return responses.only(self._sessions.select(*SESSION_KEY)).latest()

    @shared_property
    def _details(self) -> DataFrame:
        """The large detail responses, limited to the rounds being parsed."""
        sessions = self._opened(self._sessions).select(*SESSION_KEY)
        return (
            self.feeds.at(*self.detail_endpoints).only(sessions).current_by_endpoint()
        )

    @shared_property
    def _stints(self) -> DataFrame:
        return stage(timing_feed.stints(self._details))

    @shared_property
    def _gaps(self) -> DataFrame:
        """The required responses that are still missing, by session and endpoint."""
        request_key = [*SESSION_KEY, "endpoint"]
        required = self._sessions.withColumn(
            "endpoint", F.explode(F.lit(list(_REQUIRED_ENDPOINTS)))
        )
        return stage(
            required.join(self._answered, request_key, "left_anti").drop("session_type")
        )

    @shared_property
    def _entries(self) -> DataFrame:
        """The cars in the sessions to load, with their matched driver, round and session type."""
        if self.matched_cars is not None:
            return stage(
                self.matched_cars.join(self.only_rounds, list(ROUND_KEY), "left_semi")
            )
        rosters = self._listed["drivers"]
        appearances = self._listed.get(FIRST_APPEARANCES.name, rosters)
        rosters = rosters.join(self._sessions, list(SESSION_KEY), "left_semi")
        cars = resolve_cars(rosters, self._at_start.read(DRIVERS), appearances)
        return stage(cars.join(self._sessions, list(SESSION_KEY)))

    @property
    def _cars(self) -> DataFrame:
        return self._entries.join(self._gaps, list(SESSION_KEY), "left_anti")

    @shared_property
    def _laps(self) -> DataFrame:
        """The laps of the rounds being parsed. Dimension IDs are looked up per car, not per lap.

        `is_complete` means the car is on the roster and the session has all required responses.
        `is_contested` flags laps that another car or response may duplicate. The reject `reason` is
        computed while each response's laps are still co-located, which avoids a shuffle.
        """
        warehouse = self.warehouse
        responses = self._details.filter("endpoint = 'laps'")
        flags = [
            self._gaps.selectExpr(*SESSION_KEY, "1 gap"),
            responses.selectExpr(*SESSION_KEY, "1 answer"),
        ]
        session_counts = (
            union_all(flags)
            .groupBy(*SESSION_KEY)
            .agg(F.expr("count(gap) AS gaps"), F.expr("count(answer) AS answers"))
        )
        cars = self._opened(self._entries).join(
            session_counts, list(SESSION_KEY), "left"
        )
        driver_session_key = ("season", "round", "session_type", "api_driver_id")
        cars = cars.selectExpr(
            *CAR_KEY,
            *driver_session_key,
            "answers",
            "zeroifnull(gaps) = 0 AS is_complete"
        )
        cars = with_name_id(cars, warehouse, "session_type")
        for dimension in (DRIVERS, RACES, RACE_SESSIONS):
            cars = with_id(cars, warehouse, dimension)
        response_count = F.sum("answers").over(
            Window.partitionBy("series_id", *driver_session_key)
        )
        cars = cars.withColumn("is_contested", response_count > 1).drop("answers")
        stints = with_name_id(self._stints, warehouse, "compound")
        cars = cars.join(stints_by_car(stints.drop("compound")), list(CAR_KEY), "left")
        laps = with_tyres(timing_feed.laps(self._details, cars))
        laps = laps.select("*", "stint.compound_id").drop("stint")
        return stage(laps.withColumn("reason", rejects.lap_reject_reason()))
