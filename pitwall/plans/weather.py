"""Incremental load of hourly weather for race weekends."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.dimensions.circuits import backfill_circuit_coordinates
from pitwall.functions.dates import weekend_window
from pitwall.operators.relational import skew_join, first_per_key
from pitwall.plans.load import FeedLoad
from pitwall.runtime.concurrency import run_concurrently, shared_property
from pitwall.runtime.scratch import stage
from pitwall.sources import listings, weather_feed
from pitwall.sources.responses import WEATHER_REQUEST_KEY, Responses
from pitwall.warehouse.facts import read_facts_for_parents
from pitwall.warehouse.tables import (
    CIRCUITS,
    PROGRESS_LOG,
    RACE_WEATHER,
    RACES,
    ROUND_KEY,
    SKIPPED_RACES,
)

log = logging.getLogger(__name__)


def with_requests(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Return each race's weather request, with a `skip_reason` if it cannot be built."""
    skip_reason = (
        F.when(F.col("circuit_name").isNull(), "no_circuit")
        .when(F.expr("latitude IS NULL OR longitude IS NULL"), "no_coordinates")
        .when(F.col("start_date").isNull(), "no_date")
    )
    return (
        races.join(circuits, "circuit_id", "left")
        .withColumns(weekend_window("race_date"))
        .select(
            "race_id",
            *ROUND_KEY,
            *WEATHER_REQUEST_KEY,
            skip_reason.alias("skip_reason"),
        )
    )


@dataclass
class WeatherLoad(FeedLoad):
    """Loads race-weekend weather at the circuit of each pending race in the warehouse.

    Races missing a circuit, coordinates or date are skipped and recorded with the reason. Any other
    race blocks its round until its request has a readable response.

    Attributes:
        fixed_targets: Races to load instead of the pending ones, as returned by `with_requests`.
    """

    fixed_targets: DataFrame | None = None

    source = "weather"
    table = RACE_WEATHER
    tables = (PROGRESS_LOG, CIRCUITS, RACES, RACE_WEATHER)
    row_key = ("race_id", "obs_time")
    arrival = ("race_id", "pos")
    listing_parsers = listings.COORDINATE_PARSERS

    @shared_property
    def circuits(self) -> DataFrame:
        """The stored circuits, with missing coordinates backfilled from the results feed."""
        races = self._races.filter(self._in_season())
        coordinates = self._listed["race"]
        return stage(
            backfill_circuit_coordinates(
                self.warehouse.read(CIRCUITS), races, coordinates
            )
        )

    @shared_property
    def targets(self) -> DataFrame:
        """Each pending race's weather request, with a `skip_reason` if it cannot be built."""
        if self.fixed_targets is not None:
            return self.fixed_targets
        return stage(with_requests(self._races, self.circuits))

    def write_coordinates(self) -> None:
        """Upsert the circuits whose coordinates were backfilled."""
        self.warehouse.upsert(CIRCUITS, self.circuits.filter("action = 'filled'"))

    def write_dimensions(self) -> None:
        run_concurrently(
            self.warehouse.spark, self.write_coordinates, self._record_skipped
        )

    def offered(self) -> DataFrame:
        # Flatten each response only once, even when several races share it.
        observations = weather_feed.hours(self._answers).filter("obs_time IS NOT NULL")
        deduplicated = first_per_key(observations, ["response_id", "obs_time"], ["pos"])
        race_weather = skew_join(
            self._opened(self._requests), deduplicated, WEATHER_REQUEST_KEY
        )
        return race_weather.withColumn("source", F.lit(self.source))

    def unanswered(self) -> DataFrame:
        missing = self._requests.join(
            self._answered, list(WEATHER_REQUEST_KEY), "left_anti"
        )
        return missing.selectExpr(
            *ROUND_KEY, "'weather' AS endpoint", *WEATHER_REQUEST_KEY
        )

    def unplanned(self) -> DataFrame:
        without_coordinates = self._rounds.filter("skip_reason = 'no_coordinates'")
        missing = without_coordinates.join(
            self.feeds.at("race").latest(), list(ROUND_KEY), "left_anti"
        )
        return missing.selectExpr(*ROUND_KEY, "'race' AS endpoint")

    def consulted(self) -> list[Responses]:
        spark, feeds = self.warehouse.spark, self.feeds
        return run_concurrently(spark, lambda: feeds.at("race"), lambda: feeds.weather)

    def _inputs(self) -> DataFrame:
        return skew_join(self._rounds, self._answered, WEATHER_REQUEST_KEY, "left")

    def _record_skipped(self) -> None:
        skipped = self._rounds.filter("skip_reason IS NOT NULL")
        if skipped_count := self.warehouse.append_absent(SKIPPED_RACES, skipped):
            log.info(
                "%d races get no weather; %s has the reasons.",
                skipped_count,
                SKIPPED_RACES.name,
            )

    def _stored_in(self, rounds: DataFrame) -> DataFrame:
        races = self.targets.join(rounds, list(ROUND_KEY), "left_semi")
        return read_facts_for_parents(
            self.warehouse, RACE_WEATHER, races.select("race_id", *ROUND_KEY)
        )

    def _round_states(self) -> DataFrame:
        state_exprs = ("skip_reason", "true AS took_place", "string(NULL) AS event")
        return self.targets.selectExpr(*ROUND_KEY, *state_exprs)

    @shared_property
    def _races(self) -> DataFrame:
        return stage(self._pending(self.warehouse.read(RACES)))

    @property
    def _rounds(self) -> DataFrame:
        return self.targets.filter(self._in_season())

    @property
    def _requests(self) -> DataFrame:
        return self._rounds.filter("skip_reason IS NULL")

    def _attempts(self, requests: DataFrame) -> Responses:
        return self.feeds.weather.only(requests.select(*WEATHER_REQUEST_KEY).distinct())

    @property
    def _answered(self) -> DataFrame:
        return (
            self._attempts(self._requests)
            .latest()
            .select(*WEATHER_REQUEST_KEY, "response_id")
        )

    @shared_property
    def _answers(self) -> DataFrame:
        return self._attempts(self._opened(self._requests)).current_by_endpoint()
