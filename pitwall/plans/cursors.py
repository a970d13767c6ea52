"""Load cursors that track the last fully loaded round for each series and feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.relational import skew_join
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import PROGRESS_LOG, ROUND_KEY

CURSOR_KEY = ("series_id", "source")

_POSITION = (
    "struct(coalesce(last_season, 0) AS season, coalesce(last_round, 0) AS round)"
)


def latest(progress_log: DataFrame) -> DataFrame:
    """Return each cursor's latest write and whether it was `rewound` from a later position."""
    position = F.expr(_POSITION)
    return progress_log.groupBy(*CURSOR_KEY).agg(
        F.max_by("last_season", "write_id").alias("last_season"),
        F.max_by("last_round", "write_id").alias("last_round"),
        F.max_by("last_event", "write_id").alias("last_event"),
        F.count("*").alias("write_count"),
        (F.max(position) > F.max_by(position, "write_id")).alias("rewound"),
    )


def pending(df: DataFrame, progress_log: DataFrame, source: str) -> DataFrame:
    """Return rows whose round is after their series' cursor, or whose series has no cursor."""
    joined = _with_cursor(df.dropna(subset=["season", "round"]), progress_log, source)
    return joined.filter("cursor IS NULL OR struct(season, round) > cursor").drop(
        "cursor"
    )


def passed(df: DataFrame, progress_log: DataFrame, source: str) -> DataFrame:
    """Return rows whose round is at or before their series' cursor."""
    return (
        _with_cursor(df, progress_log, source)
        .filter("struct(season, round) <= cursor")
        .drop("cursor")
    )


def plan_cursor_updates(round_states: DataFrame) -> DataFrame:
    """Find each series' `first_blocked` round in one feed, and the last round `reached` before it.

    `round_states` holds the `blocked` and `took_place` flags of pending rounds, with any number of
    rows per round. A cursor never stops on a round that has not taken place, so future races are
    requested again. The window processes one row per round of a series' calendar.
    """
    rounds = round_states.groupBy(*ROUND_KEY).agg(
        F.expr("struct(season, round) AS place"),
        F.expr("any(blocked) AS blocked"),
        F.expr("any(took_place) AS took_place"),
        F.expr("max(event) AS event"),
    )
    first_blocked = F.expr(
        "min(if(blocked, place, NULL)) OVER (PARTITION BY series_id)"
    )
    is_reachable = "took_place AND (first_blocked IS NULL OR place < first_blocked)"
    return (
        rounds.withColumn("first_blocked", first_blocked)
        .groupBy("series_id", "first_blocked")
        .agg(
            F.expr(
                f"max(if({is_reachable}, struct(season, round, event), NULL)) AS reached"
            )
        )
    )


def commit_cursor_updates(warehouse: Warehouse, updates: DataFrame) -> int:
    """Append the cursors that advanced to the progress log, and return how many were written."""
    log_entries = updates.filter("reached IS NOT NULL").selectExpr(
        *CURSOR_KEY,
        "reached.season AS last_season",
        "reached.round AS last_round",
        "reached.event AS last_event",
    )
    return warehouse.insert(PROGRESS_LOG, log_entries)


def _with_cursor(df: DataFrame, progress_log: DataFrame, source: str) -> DataFrame:
    cursors = (
        progress_log.filter(F.col("source") == source)
        .groupBy("series_id")
        .agg(F.max_by(F.expr(_POSITION), "write_id").alias("cursor"))
    )
    return skew_join(df, cursors, ["series_id"], "left")
