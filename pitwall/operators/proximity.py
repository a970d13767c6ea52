"""Link nearby geographic locations using a spatial grid instead of an all-pairs comparison."""

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.components import link_by_key
from pitwall.operators.relational import skew_join, union_all
from pitwall.runtime.scratch import stage, stage_with_metrics

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
# Cell side as a fraction of the search radius: under 1/sqrt(3), so all points in a cell are within
# range, and over 1/2, so points separated by a block (two cells wide) are out of range.
_CELL_SIZE = 0.55


def nearby_links(locations: DataFrame, node_col: str, within_km: float) -> DataFrame:
    """Return edges (node, other) with the same connectivity as linking all pairs `within_km`.

    Locations need a `latitude` and a `longitude`. They are binned into a 3D grid, which has no
    discontinuity at the poles or the date line. All locations in a cell are connected, so two cells
    need only one edge. It exists if their minimum-ID locations are within range, and cannot if
    their bounding boxes are not. Only cell pairs that neither test resolves are subdivided and
    retested, so the cost scales with the number of occupied cells regardless of their density.
    """
    chord_length = 2 * math.sin(within_km / (2 * EARTH_RADIUS_KM))
    points = stage(_to_cartesian(locations, node_col, chord_length))
    edge_dfs = [
        link_by_key(
            points.withColumn("cube", F.expr(_cell_index_expr(0))), ["cube"], "node"
        )
    ]
    pairs = _neighbouring_boxes(_bounding_boxes(points, 0))
    level = 0
    while True:
        candidates, metrics = stage_with_metrics(
            _prune_box_pairs(pairs), F.count_if(~F.col("near")).alias("open")
        )
        edges = candidates.filter("near").select("node", "other")
        edge_dfs.append(edges)
        if not metrics["open"]:
            return union_all(edge_dfs)
        level += 1
        pairs = _subdivide_pairs(
            candidates.join(edges, ["node", "other"], "left_anti"),
            _bounding_boxes(points, level),
        )


def _to_cartesian(
    locations: DataFrame, node_col: str, chord_length: float
) -> DataFrame:
    """Convert locations to Cartesian coordinates, scaled so that the search radius is 1."""
    point_expr = f"""struct(
        cos(radians(latitude)) * cos(radians(longitude)) / {chord_length}D AS x,
        cos(radians(latitude)) * sin(radians(longitude)) / {chord_length}D AS y,
        sin(radians(latitude)) / {chord_length}D AS z
    )"""
    return locations.selectExpr(f"{node_col} AS node", f"{point_expr} AS point")


def _vector_expr(template: str) -> str:
    """Build a SQL struct expression by substituting each axis for the `#` in `template`."""
    return f"struct({', '.join(template.replace('#', axis) + ' AS ' + axis for axis in _AXES)})"


def _squared_norm_expr(template: str) -> str:
    return " + ".join(f"pow({template.replace('#', axis)}, 2)" for axis in _AXES)


def _cell_index_expr(level: int) -> str:
    """Return SQL for the cell index of `point`. Each level halves the side; level -1 is a block."""
    return _vector_expr(f"floor(point.# / {_CELL_SIZE}D * {2.0**level}D)")


def _bounding_boxes(points: DataFrame, level: int) -> DataFrame:
    """Return each occupied cell's bounding `box` and the index of its `parent` cell."""
    boxes = points.groupBy(F.expr(f"{_cell_index_expr(level)} AS cube")).agg(
        F.expr("min(node) AS node"),
        F.expr(f"{_vector_expr('min_by(point.#, node)')} AS point"),
        F.expr(f"{_vector_expr('min(point.#)')} AS low"),
        F.expr(f"{_vector_expr('max(point.#)')} AS high"),
    )
    return boxes.selectExpr(
        f"{_cell_index_expr(level - 1)} AS parent", "struct(*) AS box"
    )


def _neighbouring_boxes(boxes: DataFrame) -> DataFrame:
    """Pair each box with those in the 27 blocks around it, which hold at most 8 boxes each."""
    offsets = ", ".join(map(str, product((-1, 0, 1), repeat=3)))
    return (
        boxes.selectExpr("*", f"inline(array({offsets})) AS (x, y, z)")
        .selectExpr(f"{_vector_expr('parent.# + #')} AS parent", "box AS a")
        .join(boxes.toDF("parent", "b"), "parent")
        .filter("a.node < b.node")
        .selectExpr("a.node AS node", "b.node AS other", "a", "b")
    )


def _prune_box_pairs(pairs: DataFrame) -> DataFrame:
    """Drop box pairs that are out of range, and flag confirmed matches as `near`."""
    squared_gap = _squared_norm_expr(
        "greatest(0, a.low.# - b.high.#, b.low.# - a.high.#)"
    )
    squared_distance = _squared_norm_expr("a.point.# - b.point.#")
    return pairs.filter(f"{squared_gap} <= 1").selectExpr(
        "node",
        "other",
        "a.cube AS cube_a",
        "b.cube AS cube_b",
        f"{squared_distance} <= 1 AS near",
    )


def _subdivide_pairs(unresolved_pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Replace both cells of each unresolved pair with their occupied child cells."""
    left_subdivided = skew_join(
        unresolved_pairs, child_boxes.toDF("cube_a", "a"), ["cube_a"]
    )
    return skew_join(left_subdivided, child_boxes.toDF("cube_b", "b"), ["cube_b"])
