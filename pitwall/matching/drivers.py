"""Entity resolution for drivers: match cars to drivers and link duplicate driver records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.components import link_by_key, with_component
from pitwall.operators.relational import skew_join, first_per_key
from pitwall.runtime.scratch import stage
from pitwall.sources.timing_feed import CAR_KEY

# Prepended to a car number to form the key of a driver who appears only in the timing feed.
FALLBACK_PREFIX = "timing_"


def resolve_cars(
    rosters: DataFrame, drivers: DataFrame, appearances: DataFrame | None = None
) -> DataFrame:
    """Resolve each car's last roster entry to an `api_driver_id`, with the rule in `matched_by`.

    The three-letter code is the only join key the feeds share; within a series it resolves to the
    stored driver with the lowest id. Unmatched cars get a fallback key built from the car number
    their code first appeared with, which keeps the key stable when a driver changes cars. Cars
    without a code use their own number.

    `appearances` must include the first roster entry for every code. It defaults to `rosters`,
    which is then read twice, so stage it first if it is expensive to compute.
    """
    entries = rosters.dropna(subset=list(CAR_KEY))
    appearances = (
        entries if appearances is None else appearances.dropna(subset=list(CAR_KEY))
    )
    code_key = ["series_id", "driver_code"]
    api_id_key = ["series_id", "api_driver_id"]
    first_numbers = appearances.groupBy(*code_key).agg(
        F.min_by("driver_number", F.struct("session_key", "pos")).alias("first_number")
    )
    drivers_by_code = drivers.groupBy(
        "series_id", F.col("code").alias("driver_code")
    ).agg(F.min(F.struct("driver_id", "api_driver_id")).alias("by_code"))
    drivers_by_api_id = drivers.groupBy(*api_id_key).agg(
        F.min("driver_id").alias("id_by_key")
    )

    cars = first_per_key(entries, CAR_KEY, [F.desc("pos"), F.desc("response_id")])
    cars = skew_join(
        cars, first_numbers.join(drivers_by_code, code_key, "left"), code_key, "left"
    )
    fallback_id = F.concat(
        F.lit(FALLBACK_PREFIX), F.coalesce("first_number", "driver_number")
    )
    cars = cars.withColumn(
        "api_driver_id", F.coalesce("by_code.api_driver_id", fallback_id)
    )
    matched_by = (
        F.when(F.col("by_code").isNotNull(), "code")
        .when(F.col("id_by_key").isNotNull(), "number")
        .otherwise("new")
    )
    return skew_join(cars, drivers_by_api_id, api_id_key, "left").select(
        *CAR_KEY,
        "driver_code",
        "api_driver_id",
        F.coalesce("by_code.driver_id", "id_by_key").alias("driver_id"),
        matched_by.alias("matched_by"),
        "pos",
        "forename",
        "surname",
        "country_code",
    )


def resolve_identities(drivers: DataFrame) -> DataFrame:
    """Group driver records for the same person, using their lowest id as the `identity_id`.

    Records are linked by results-feed key across series, or by code and surname within a series.
    Identities are the resulting connected components.
    """
    results_drivers = drivers.filter(
        ~F.col("api_driver_id").startswith(FALLBACK_PREFIX)
    )
    normalized = drivers.withColumn("surname", F.lower("surname"))
    edges = link_by_key(results_drivers, ["api_driver_id"], "driver_id").unionByName(
        link_by_key(normalized, ["series_id", "code", "surname"], "driver_id")
    )
    members = stage(
        with_component(
            drivers.select("driver_id", "series_id"), "driver_id", edges, "identity_id"
        )
    )
    identity_counts = members.groupBy("identity_id").agg(
        F.count("*").alias("member_count"),
        F.count_distinct("series_id").alias("series_count"),
    )
    return skew_join(members, identity_counts, ["identity_id"]).select(
        "driver_id", "identity_id", "member_count", "series_count"
    )
