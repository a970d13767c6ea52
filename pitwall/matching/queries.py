"""Record linkage queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.matching.circuits import resolve_sites
from pitwall.matching.drivers import resolve_identities, resolve_cars
from pitwall.matching.tyres import stints_by_car, with_tyres
from pitwall.runtime.scratch import stage
from pitwall.sources import timing_feed
from pitwall.sources.responses import Feeds
from pitwall.sources.timing_feed import CAR_KEY
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import CIRCUITS, DRIVERS


def lap_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid lap with its tyre compound and a fresh-tyre flag."""
    responses = Feeds.open(spark, data_dir).racing.current()
    stints = stints_by_car(timing_feed.stints(responses))
    return with_tyres(timing_feed.parse_valid_laps(responses, stints)).select(
        "response_id",
        "pos",
        *CAR_KEY,
        "lap_number",
        F.col("stint.pos").alias("stint_pos"),
        "stint.compound",
        "fresh_tyre",
    )


def resolve_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each roster car to a stored driver, or to the key a new driver would be given."""
    rosters = stage(timing_feed.rosters(Feeds.open(spark, data_dir).racing.current()))
    cars = resolve_cars(rosters, Warehouse.open(spark, data_dir).read(DRIVERS))
    return cars.select(
        *CAR_KEY, "driver_code", "api_driver_id", "driver_id", "matched_by"
    )


def attach_lap_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid lap to its car's driver, dropping laps whose car is not on the roster."""
    cars = resolve_drivers(spark, data_dir).select(
        *CAR_KEY, "api_driver_id", "driver_id"
    )
    laps = timing_feed.parse_valid_laps(
        Feeds.open(spark, data_dir).racing.current(), cars
    )
    return laps.filter("car_known").select(
        "response_id",
        "pos",
        *CAR_KEY,
        "lap_number",
        "lap_time_ms",
        "api_driver_id",
        "driver_id",
    )


def driver_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find driver records that refer to the same person across feeds and series."""
    return resolve_identities(Warehouse.open(spark, data_dir).read(DRIVERS))


def circuit_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circuit records that refer to the same venue under different names or layouts."""
    return resolve_sites(Warehouse.open(spark, data_dir).read(CIRCUITS))
