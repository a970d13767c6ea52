"""Analysis queries over the warehouse in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.analysis import championship, driver_pace, race_replay, tyres
from pitwall.sources.responses import Feeds
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import DRIVERS
from pitwall.warehouse.tables import LAP_TIMES


def championship_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drivers' championship standings after each round of every season."""
    return championship.compute_standings_by_round(Warehouse.open(spark, data_dir))


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare teammates head to head, which controls for car performance."""
    return championship.compute_teammate_head_to_head(Warehouse.open(spark, data_dir))


def stint_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tyre degradation in each stint as the lap time increase per lap."""
    return tyres.compute_stint_degradation(
        Warehouse.open(spark, data_dir).read(LAP_TIMES)
    )


def fresh_tyre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lap time gain from fresh tyres for each compound."""
    return tyres.compute_fresh_tyre_effect(Warehouse.open(spark, data_dir))


def wet_vs_dry_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare wet and dry race pace at each circuit."""
    return tyres.compare_wet_and_dry_pace(Warehouse.open(spark, data_dir))


def qualifying_vs_race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's qualifying pace with their race pace."""
    return driver_pace.compare_qualifying_and_race_pace(Warehouse.open(spark, data_dir))


def ideal_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's best lap with the sum of their best sector times."""
    return driver_pace.compute_ideal_laps(
        Warehouse.open(spark, data_dir).read(LAP_TIMES)
    )


def representative_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each driver's pace and consistency, excluding stoppages and slow laps."""
    return driver_pace.representative_pace(
        Warehouse.open(spark, data_dir).read(LAP_TIMES)
    )


def race_running_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's position and time gaps on every lap of every race."""
    drivers = Warehouse.open(spark, data_dir).read(DRIVERS)
    return race_replay.compute_running_order(
        Feeds.open(spark, data_dir).racing, drivers
    )


def pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every pit stop with its tyre change, time lost and positions lost."""
    drivers = Warehouse.open(spark, data_dir).read(DRIVERS)
    return race_replay.compute_pit_stops(Feeds.open(spark, data_dir).racing, drivers)
