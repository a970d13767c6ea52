"""Model queries over the warehouse in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.models import anomalies, lap_time, podium, ratings, sketches
from pitwall.models.weather_regimes import cluster_regimes
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import LAP_TIMES, RACE_RESULTS, RACE_WEATHER


def driver_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate drivers by finishing position, adjusted for opponent strength."""
    return ratings.fit_strengths(Warehouse.open(spark, data_dir).read(RACE_RESULTS))


def adjusted_driver_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate drivers by their best laps, controlling for circuit and conditions."""
    return ratings.fit_pace_factors(Warehouse.open(spark, data_dir).read(LAP_TIMES))


def lap_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lap time percentiles by season, session type and compound."""
    return sketches.lap_time_percentiles(Warehouse.open(spark, data_dir))


def approx_tyre_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct drivers per compound."""
    return sketches.drivers_per_compound(Warehouse.open(spark, data_dir))


def lap_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier seasons and predict race lap times for the holdout seasons."""
    return lap_time.predict_lap_times(Warehouse.open(spark, data_dir))


def podium_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier seasons and predict podium probabilities for the holdout seasons."""
    return podium.predict_podiums(Warehouse.open(spark, data_dir))


def weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster race weekends into four weather regimes."""
    return cluster_regimes(Warehouse.open(spark, data_dir).read(RACE_WEATHER))


def lap_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lap's anomaly score against its session baseline."""
    return anomalies.score_laps(Warehouse.open(spark, data_dir))
