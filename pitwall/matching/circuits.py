"""Entity resolution for circuit records that refer to the same venue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.components import with_component
from pitwall.operators.proximity import nearby_links
from pitwall.operators.relational import skew_join
from pitwall.runtime.scratch import stage

_HAS_COORDINATES = "latitude IS NOT NULL AND longitude IS NOT NULL"


def resolve_sites(circuits: DataFrame, within_km: float = 1.0) -> DataFrame:
    """Group circuits into sites, each with its members' lowest id and first known coordinates.

    Two circuits are linked if they are at most `within_km` apart, or if one has no coordinates and
    its name is a whole-word prefix of the other's. Sites are the resulting connected components.
    """
    edges = nearby_links(
        circuits.filter(_HAS_COORDINATES), "circuit_id", within_km
    ).unionByName(_short_name_links(circuits))
    members = stage(
        with_component(circuits.drop("circuit_name"), "circuit_id", edges, "site_id")
    )
    geocoded_id = F.when(F.expr(_HAS_COORDINATES), F.col("circuit_id"))
    sites = members.groupBy("site_id").agg(
        F.count("*").alias("member_count"),
        F.min_by("latitude", geocoded_id).alias("site_latitude"),
        F.min_by("longitude", geocoded_id).alias("site_longitude"),
    )
    return skew_join(members, sites, ["site_id"]).select(
        "circuit_id", "site_id", "member_count", "site_latitude", "site_longitude"
    )


def _short_name_links(circuits: DataFrame) -> DataFrame:
    """Link short names to longer ones with an equi-join on every whole-word prefix."""
    nodes = circuits.withColumnRenamed("circuit_id", "node")
    short_names = nodes.filter(f"NOT ({_HAS_COORDINATES})").selectExpr(
        "circuit_name AS words", "node", "true AS whole"
    )
    prefixes = (
        nodes.filter("contains(circuit_name, ' ')")
        .withColumn(
            "count", F.expr("explode(sequence(1, regexp_count(circuit_name, ' ')))")
        )
        .selectExpr(
            "substring_index(circuit_name, ' ', count) AS words",
            "node",
            "false AS whole",
        )
    )
    candidates = short_names.unionByName(prefixes)
    representatives = (
        candidates.groupBy("words")
        .agg(
            F.expr("min(node) AS other"),
            F.expr("any(whole) AND any(NOT whole) AS matched"),
        )
        .filter("matched")
    )
    return skew_join(candidates, representatives, ["words"]).select("node", "other")
