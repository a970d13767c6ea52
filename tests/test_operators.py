"""Test the general-purpose operators against brute-force reference implementations."""

import math
import random
import statistics
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pitwall.operators.components import with_component
from pitwall.operators.fixed_point import solve
from pitwall.operators.proximity import EARTH_RADIUS_KM, nearby_links
from pitwall.operators.ranking import medians, with_rank, with_row_number
from pitwall.operators.relational import skew_join, first_per_key
from tests.support import make_df, rows_of


@pytest.fixture(scope="module")
def scores():
    """Return (id, team, score) rows with ties and nulls, skewed so one team has about half."""
    rng = random.Random(3)
    return [
        (row_id, rng.choice([0, rng.randrange(30)]), rng.choice([None, *range(-3, 9)]))
        for row_id in range(300)
    ]


@pytest.fixture(scope="module")
def scored(spark, scores):
    return make_df(spark, "id bigint, team bigint, score bigint", scores)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return sorted((node, min(component)) for node, component in components.items())


def haversine_km(point_a, point_b):
    lat1, long1, lat2, long2 = map(math.radians, (*point_a, *point_b))
    long_term = math.cos(lat1) * math.cos(lat2) * math.sin((long1 - long2) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + long_term))
    )


def test_rank_is_equal_for_ties_and_null_for_nulls(scored, scores):
    def rank(team, score):
        team_scores = [s for _, t, s in scores if t == team and s is not None]
        return (
            None if score is None else 1 + sum(other > score for other in team_scores)
        )

    ranked_df = with_rank(scored, "rank", ["team"], ["score"], descending=True)
    assert rows_of(ranked_df, "id", "rank") == [
        (i, rank(team, score)) for i, team, score in scores
    ]


def test_row_numbers_break_ties(scored, scores):
    non_null_rows = [row for row in scores if row[2] is not None]
    expected = [
        (
            row_id,
            sum(t == team and (s, i) <= (score, row_id) for i, t, s in non_null_rows),
        )
        for row_id, team, score in non_null_rows
    ]
    numbered_df = with_row_number(scored.dropna(), "place", ["team"], ["score"], ["id"])
    assert rows_of(numbered_df, "id", "place") == expected


def test_medians_are_exact(scored, scores):
    teams = {}
    for _, team, score in scores:
        if score is not None:
            teams.setdefault(team, []).append(score)
    expected = [
        (team, statistics.median(s), statistics.median_low(s))
        for team, s in teams.items()
    ]
    assert rows_of(medians(scored, ["team"], "score")) == sorted(expected)


def test_first_per_key_applies_group_limit_before_shuffle(scored, capsys):
    first_per_key(scored, ["team"], ["id"]).explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_skew_join_splits_skewed_partition_when_joining_aggregate(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    df = session.range(0, 60_000, numPartitions=8).selectExpr(
        "*", "if(id % 9 = 0, id, 0) AS key"
    )
    joined_df = skew_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_connected_components_handle_long_chains_and_star_graphs(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(-(2**62), 2**62, 2**40), 420)
    chain_nodes = nodes[:200]
    star_nodes = nodes[200:300]
    sparse_nodes = nodes[300:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((max(star_nodes), node) for node in star_nodes),
        *((rng.choice(sparse_nodes), rng.choice(sparse_nodes)) for _ in range(60)),
    ]
    components_df = with_component(
        make_df(spark, "id bigint", [(node,) for node in nodes]),
        "id",
        make_df(spark, "node bigint, other bigint", edges * 2),
        "root",
    )
    assert rows_of(components_df) == reference_connected_components(nodes, edges)


def test_nearby_links_yield_same_components_as_all_pairs_search(spark):
    rng = random.Random(11)

    def sample_points(latitude, longitude, degrees, count):
        return [
            (
                latitude + rng.uniform(-degrees, degrees),
                longitude + rng.uniform(-degrees, degrees),
            )
            for _ in range(count)
        ]

    points = [
        *sample_points(45, 7, 0.07, 200),
        *(
            (lat, (long + 180) % 360 - 180)
            for lat, long in sample_points(0, 180, 0.03, 50)
        ),
        *((90 - rng.uniform(0, 0.04), rng.uniform(-180, 180)) for _ in range(50)),
        # Two dense clusters whose bounding boxes are within range but no cross-cluster pair is.
        *((0.0 + step * 1e-5, 30.0 + step * 1e-5) for step in range(150)),
        *((0.0064 + step * 1e-5, 29.9936 + step * 1e-5) for step in range(150)),
        *[(-20.0, -20.0)] * 20,
    ]
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    points_df = make_df(spark, "id bigint, latitude double, longitude double", rows)
    edges = rows_of(nearby_links(points_df, "id", within_km=1.0))

    nodes = range(len(points))
    pairs = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if haversine_km(points[a], points[b]) <= 1
    ]
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, pairs)
    assert len(edges) < len(pairs) / 10


def test_solve_raises_on_non_convergence(spark):
    def non_converging_step(df):
        return df.select("id", F.lit(1.0).alias("step"), F.lit(1.0).alias("error"))

    with pytest.raises(ArithmeticError):
        solve(spark.range(3), non_converging_step, tolerance=0.1, max_passes=2)
