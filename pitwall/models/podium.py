"""Predict each starter's podium probability from features available once the grid is set."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.models.linear import FIRST_HOLDOUT_SEASON, fit_logistic_regression
from pitwall.operators.relational import skew_join
from pitwall.reports.standings import PODIUM_PLACES
from pitwall.runtime.scratch import stage
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import RACE_RESULTS, RACES, ROUND_KEY

# Pseudocounts that smooth the podium rate and set the prior for entrants with no history.
PRIOR_PODIUMS = 1
PRIOR_STARTS = 4

_FEATURES = ("ln(grid)", "1 / grid", "driver_form", "team_form")


def predict_podiums(
    warehouse: Warehouse, first_holdout_season: int = FIRST_HOLDOUT_SEASON
) -> DataFrame:
    """Predict the podium `probability` for every start from `first_holdout_season` onwards.

    A logistic regression is trained on earlier seasons, using grid position and the driver's and
    team's podium rates in previous races of the same series.
    """
    starts = (
        warehouse.read(RACE_RESULTS)
        .filter("grid > 0")
        .join(warehouse.read(RACES), "race_id")
        .withColumn("on_podium", F.expr(f"(position <= {PODIUM_PLACES}) IS TRUE"))
    )
    features_df = starts
    for entrant_col, output_col in (
        ("driver_id", "driver_form"),
        ("constructor_id", "team_form"),
    ):
        features_df = skew_join(
            features_df,
            _podium_form(starts, entrant_col, output_col),
            [*ROUND_KEY, entrant_col],
        )
    features_df = stage(
        features_df.select(
            "result_id", "season", "on_podium", "grid", "driver_form", "team_form"
        )
    )
    is_training = F.col("season") < first_holdout_season
    train_df = features_df.filter(is_training).withColumn(
        "label", F.expr("double(on_podium)")
    )
    log_odds = fit_logistic_regression(train_df, _FEATURES, ridge=0.02)
    if log_odds is None:
        # No model could be fitted: use grid position, with even odds just behind the podium places.
        log_odds = F.expr(f"3 * ln(({PODIUM_PLACES} + 0.5D) / grid)")
    probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
    return features_df.filter(~is_training).select(
        "result_id", "on_podium", probability
    )


def _podium_form(starts: DataFrame, entrant_col: str, output_col: str) -> DataFrame:
    """Compute a driver's or team's smoothed podium log odds from their starts before each round.

    Starts are pre-aggregated by round, so each window partition has one row per round.
    """
    prior_rounds = (
        Window.partitionBy("series_id", entrant_col)
        .orderBy("season", "round")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_podiums = (
        F.coalesce(F.sum(F.count_if("on_podium")).over(prior_rounds), F.lit(0))
        + PRIOR_PODIUMS
    )
    n_starts = (
        F.coalesce(F.sum(F.count("*")).over(prior_rounds), F.lit(0)) + PRIOR_STARTS
    )
    return starts.groupBy(*ROUND_KEY, entrant_col).agg(
        F.log(n_podiums / (n_starts - n_podiums)).alias(output_col)
    )
