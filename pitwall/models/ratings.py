"""Rating drivers against each other although they never all meet.

Both ratings have one unknown per driver. A pass sums over each race or session and hands the sums
back to its entrants, so its cost is linear in the entries, however large a field is.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.fixed_point import solve
from pitwall.operators.ranking import cumulative_counts
from pitwall.operators.relational import skew_join, union_all
from pitwall.runtime.scratch import stage, stage_with_metrics

# Up to this size, a field's own strengths take less room than the sums that would stand for them.
_SMALL_FIELD_SIZE = 100
_RACES_PER_BLOCK = 128


def fit_strengths(results: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Fit Bradley-Terry strengths to who finished ahead of whom, to a relative `tolerance`.

    A driver of strength s is expected to beat one of strength t with the share s / (s + t). The
    duels of one race together weigh 1 for each entrant. One win and one loss against a rival of
    strength 1 keep the unbeaten finite and put all series on one scale.
    """
    entries, widest = stage_with_metrics(
        _pairwise_win_shares(results), F.max("rivals").alias("rivals")
    )
    drivers, most = stage_with_metrics(
        entries.groupBy("driver_id").agg(
            F.count("*").alias("race_count"), F.sum("share_won").alias("share_won")
        ),
        F.max("race_count").alias("races"),
    )
    blocks = stage(_pack_race_blocks(entries.filter(f"rivals < {_SMALL_FIELD_SIZE}")))

    def in_large_fields(log_strengths: DataFrame) -> DataFrame:
        # Rounding the extent up lets the passes share their generated code.
        largest = log_strengths.agg(F.max(F.abs("value"))).first()[0] or 0
        extent = 3 * (math.floor(largest / 3) + 1)
        # An error of e**-precision per duel, summed over a career and divided by the least
        # curvature, stays far below the tolerance. Doubles carry no more than e**-35.
        precision = min(math.log(100 * most["races"] / tolerance) + extent, 35)
        rated = entries.filter(f"rivals >= {_SMALL_FIELD_SIZE}").join(
            log_strengths, "driver_id"
        )
        return _with_expected_share(rated, extent, precision).select(
            "driver_id", "expected_share"
        )

    def correct(log_strengths: DataFrame) -> DataFrame:
        parts = [
            drivers,
            log_strengths,
            _expected_shares_in_blocks(blocks, log_strengths),
        ]
        if (widest["rivals"] or 0) >= _SMALL_FIELD_SIZE:
            parts.append(in_large_fields(log_strengths))
        figures = union_all(parts).filter("driver_id IS NOT NULL")
        careers = figures.groupBy("driver_id").agg(
            F.expr("1 / (1 + exp(-max(value))) AS against_rival"),
            F.expr("sum(share_won) + 1 AS won"),
            F.expr("sum(race_count) + 2 - won AS lost"),
            F.expr("sum(expected_share) + 2 * against_rival AS should_win"),
            F.expr("sum(race_count) + 2 - should_win AS should_lose"),
        )
        # The rival's duels bound the curvature from below, which turns a shortfall into an error.
        return careers.selectExpr(
            "driver_id",
            "ln(won / lost) - ln(greatest(should_win, 1e-9) / greatest(should_lose, 1e-9)) AS step",
            "abs(won - should_win) / (2 * against_rival * (1 - against_rival) + 1e-7) AS error",
        )

    solution = solve(drivers.select("driver_id"), correct, tolerance)
    return drivers.join(solution, "driver_id").selectExpr(
        "driver_id", "race_count", "exp(value) AS strength"
    )


def fit_pace_factors(laps: DataFrame, tolerance: float = 0.0003) -> DataFrame:
    """Split best lap times into a factor per session and one per driver, to a relative `tolerance`.

    This is least squares on the logarithms, with each driver's term also pulled toward the field by
    its own square. A `pace_factor` below 1 means faster than the field.
    """
    bests = stage(
        laps.filter("lap_time_ms > 0")
        .groupBy("session_id", "driver_id")
        .agg(F.expr("ln(min(lap_time_ms)) AS log_time"))
    )
    drivers = stage(bests.groupBy("driver_id").agg(F.count("*").alias("session_count")))

    def correct(driver_terms: DataFrame) -> DataFrame:
        rest = bests.join(driver_terms, "driver_id").withColumn(
            "rest", F.expr("log_time - value")
        )
        session_terms = rest.groupBy("session_id").agg(
            F.avg("rest").alias("session_term")
        )
        # The pull toward the field has curvature 1, so no error is larger than the largest slope.
        return (
            skew_join(rest, session_terms, ["session_id"])
            .groupBy("driver_id")
            .agg(
                F.expr("sum(rest - session_term) - max(value) AS slope"),
                F.expr("count(*) AS n"),
            )
            .selectExpr("driver_id", "slope / (n + 1) AS step", "abs(slope) AS error")
        )

    solution = solve(drivers.select("driver_id"), correct, tolerance)
    return drivers.join(solution, "driver_id").selectExpr(
        "driver_id", "session_count", "exp(value) AS pace_factor"
    )


def _pairwise_win_shares(results: DataFrame) -> DataFrame:
    """Give the share of the other finishers that each one beat, counting a tie as half."""
    places = (
        cumulative_counts(results, ["race_id"], ["position"], descending=True)
        .withColumn("rivals", F.sum("rows_at").over(Window.partitionBy("race_id")) - 1)
        .filter("rivals > 0")
    )
    return skew_join(results, places, ["race_id", "position"]).selectExpr(
        "race_id",
        "driver_id",
        "rivals",
        "(rows_before + (rows_at - 1) / 2) / rivals AS share_won",
    )


def _pack_race_blocks(entries: DataFrame) -> DataFrame:
    """Pack small races into blocks that list their `drivers` once, and their `races` by seat.

    Sorting by line-up brings together the races that share drivers, so a pass moves one strength
    per block and driver instead of one per entry.
    """
    seats = "transform(race.field, id -> int(array_position(drivers, id)) - 1)"
    return (
        entries.groupBy("race_id", "rivals")
        .agg(F.sort_array(F.collect_list("driver_id")).alias("field"))
        .orderBy(F.get("field", 0), "race_id")
        .withColumn(
            "block", F.expr(f"monotonically_increasing_id() DIV {_RACES_PER_BLOCK}")
        )
        .transform(stage)
        .groupBy("block")
        .agg(F.collect_list(F.struct("rivals", "field")).alias("races"))
        .withColumn("drivers", F.array_distinct(F.flatten("races.field")))
        .withColumn(
            "races",
            F.expr(f"transform(races, race -> (race.rivals, {seats} AS seats))"),
        )
    )


def _expected_shares_in_blocks(
    blocks: DataFrame, log_strengths: DataFrame
) -> DataFrame:
    """Give the share of duels that each entrant of the `_blocks` should win, within one row."""
    guesses = (
        blocks.select("block", F.posexplode("drivers").alias("seat", "driver_id"))
        .join(log_strengths, "driver_id")
        .repartition("block")
        .groupBy("block")
        .agg(F.expr("sort_array(collect_list((seat, driver_id, value))) AS seated"))
    )
    field = "transform(race.seats, seat -> seated[seat])"
    edge = "aggregate(others, 0D, (edge, other) -> edge + 1 / (1 + exp(other - value)) - 0.5)"
    return (
        blocks.join(guesses, "block")
        .selectExpr(
            f"inline_outer(transform(races, race -> (race.rivals, {field} AS field)))"
        )
        .selectExpr("rivals", "field", "field.value AS others")
        .selectExpr("rivals", "others", "inline(field)")
        .selectExpr("driver_id", f"0.5 + {edge} / rivals AS expected_share")
    )


def _with_expected_share(
    entries: DataFrame, extent: float, precision: float
) -> DataFrame:
    """Add the share of duels that each entrant should win. No log strength is beyond ±`extent`.

    The share against one rival is the logistic function of the difference d in log strength. To
    within e**-precision that equals its Fourier series 1/2 + d/P + sum(c sin(w d)), whose period P
    covers all differences. Since sin(w (a - b)) = sin(w a) cos(w b) - cos(w a) sin(w b), a race is
    summarized by a few dozen sums, and no pair of entrants is ever formed.
    """
    period = 8 * math.ceil((2 * extent + precision + 2) / 8)
    sums = ["sum(value) AS total"]
    edges = [f"((rivals + 1) * value - field.total) / {period}"]
    for k in range(1, math.ceil(precision * period / (2 * math.pi**2)) + 1):
        frequency = 2 * math.pi * k / period
        weight = 2 * math.pi / period / math.sinh(math.pi * frequency)
        angle = f"{frequency}D * value"
        sums += [f"sum(sin({angle})) AS sin_{k}", f"sum(cos({angle})) AS cos_{k}"]
        edges.append(
            f"{weight}D * (sin({angle}) * field.cos_{k} - cos({angle}) * field.sin_{k})"
        )
    # Scattered entrants would each be shuffled as a whole row of sums, so they are gathered first.
    gathered = entries.repartition(
        "race_id", F.expr("pmod(hash(driver_id), rivals DIV 10000 + 1)")
    )
    fields = gathered.groupBy("race_id").agg(
        F.expr(f"struct({', '.join(sums)}) AS field")
    )
    return skew_join(entries, fields, ["race_id"]).selectExpr(
        *entries.columns, f"0.5 + ({' + '.join(edges)}) / rivals AS expected_share"
    )
