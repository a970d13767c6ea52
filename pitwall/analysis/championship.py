"""Championship standings by round and teammate head-to-head comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.ranking import cumulative_counts
from pitwall.operators.relational import skew_join
from pitwall.reports.standings import classified_results
from pitwall.runtime.scratch import stage
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import RACE_RESULTS, RACES, ROUND_KEY

_SEASON = ("series_id", "season")


def compute_standings_by_round(warehouse: Warehouse) -> DataFrame:
    """Return the driver standings after each round, ranked by points and then by wins."""
    totals = stage(_compute_cumulative_totals(warehouse))
    rank_cols = ["points_to_date", "wins_to_date"]
    leader_points = F.max("points_to_date").over(Window.partitionBy(*ROUND_KEY))
    ranks = cumulative_counts(totals, ROUND_KEY, rank_cols, descending=True).withColumn(
        "lead", leader_points
    )
    return skew_join(totals, ranks, [*ROUND_KEY, *rank_cols]).selectExpr(
        *ROUND_KEY,
        "driver_id",
        *rank_cols,
        "rows_before + 1 AS standing",
        "lead - points_to_date AS gap_to_leader",
    )


def compute_teammate_head_to_head(warehouse: Warehouse) -> DataFrame:
    """Compute head-to-head statistics for each pair of teammates per season.

    The self-join is keyed on race and team, so its fan-out is small. Duplicate rows are
    pre-aggregated into counts, which weight the totals without adding rows to the join.
    """
    entries = (
        warehouse.read(RACE_RESULTS)
        .groupBy("race_id", "constructor_id", "driver_id", "grid", "position")
        .agg(F.expr("count(*) AS copies"), F.expr("sum(coalesce(points, 0)) AS points"))
    )
    metric_conditions = {
        "races_together": "true",
        "a_finished_ahead": "a.position < b.position",
        "b_finished_ahead": "b.position < a.position",
        "a_started_ahead": "0 < a.grid AND a.grid < b.grid",
        "b_started_ahead": "0 < b.grid AND b.grid < a.grid",
    }
    pair_cols = [F.expr("a.driver_id AS driver_a"), F.expr("b.driver_id AS driver_b")]
    return (
        entries.alias("a")
        .join(entries.alias("b"), ["race_id", "constructor_id"])
        .filter("a.driver_id < b.driver_id")
        .join(warehouse.read(RACES), "race_id")
        .groupBy("constructor_id", "season", *pair_cols)
        .agg(
            *(
                F.expr(f"sum(if({condition}, a.copies * b.copies, 0)) AS {name}")
                for name, condition in metric_conditions.items()
            ),
            F.expr("sum(a.points * b.copies) AS a_points"),
            F.expr("sum(b.points * a.copies) AS b_points"),
        )
    )


def _compute_cumulative_totals(warehouse: Warehouse) -> DataFrame:
    """Compute running points and wins for every round from a driver's first result of the season.

    The collected round array and each window partition are bounded by the rounds in a season.
    """
    results = classified_results(warehouse).join(warehouse.read(RACES), "race_id")
    first_rounds = results.groupBy(*_SEASON, "driver_id").agg(
        F.min("round").alias("debut")
    )
    season_rounds = results.groupBy(*_SEASON).agg(
        F.collect_set("round").alias("rounds")
    )
    round_spine = (
        skew_join(first_rounds, season_rounds, _SEASON)
        .withColumn("round", F.explode("rounds"))
        .filter("round >= debut")
        .selectExpr(*ROUND_KEY, "driver_id", "0D AS points", "false AS won")
    )
    round_results = results.selectExpr(
        *ROUND_KEY, "driver_id", "points", "position = 1 AS won"
    )
    cumulative_window = Window.partitionBy(*_SEASON, "driver_id").orderBy("round")
    return (
        round_spine.unionByName(round_results)
        .groupBy(*ROUND_KEY, "driver_id")
        .agg(
            F.sum(F.sum("points")).over(cumulative_window).alias("points_to_date"),
            F.sum(F.count_if("won")).over(cumulative_window).alias("wins_to_date"),
        )
    )
