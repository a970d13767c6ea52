"""Split a backlog into batches, with a row cap per series for each run.

The windows run over per-round counts, so no single task has to number all of a series' rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.warehouse.tables import ROUND_KEY

# Default maximum number of new rows per series and feed in a capped run.
DEFAULT_ROW_CAP = 25


def count_backlog(backlog: DataFrame) -> DataFrame:
    """Count the `waiting_rows` of each round."""
    return backlog.groupBy(*ROUND_KEY).agg(F.count("*").alias("waiting_rows"))


def allocate_to_runs(round_counts: DataFrame, row_cap: int) -> DataFrame:
    """Compute how many of each round's rows the next run loads, and its first and last run."""
    if row_cap < 1:
        raise ValueError(f"The row cap must be at least 1, not {row_cap}.")
    return round_counts.withColumn("rows_before", _rows_before()).selectExpr(
        *ROUND_KEY,
        "waiting_rows",
        f"least(waiting_rows, greatest({row_cap} - rows_before, 0)) AS admitted_rows",
        f"rows_before DIV {row_cap} + 1 AS first_run",
        f"(rows_before + waiting_rows - 1) DIV {row_cap} + 1 AS last_run",
    )


def select_next_batch(
    backlog: DataFrame, order_by: Sequence[str], row_cap: int
) -> DataFrame:
    """Select the rows for the next run, prioritized by `order_by` within each round."""
    allocations = allocate_to_runs(count_backlog(backlog), row_cap)
    quotas = allocations.filter("admitted_rows > 0").select(*ROUND_KEY, "admitted_rows")
    row_number = F.row_number().over(Window.partitionBy(*ROUND_KEY).orderBy(*order_by))
    # The constant bound lets Spark limit a large round's rows before the shuffle.
    return (
        backlog.join(quotas, list(ROUND_KEY))
        .withColumn("place", row_number)
        .filter(f"place <= {row_cap} AND place <= admitted_rows")
    )


def deferred_rounds(round_counts: DataFrame, row_cap: int | None) -> DataFrame:
    """Return rounds that the next run loads no rows from, even if `round_counts` is incomplete."""
    is_past_cap = F.lit(False) if row_cap is None else _rows_before() >= row_cap
    flagged = round_counts.withColumn("behind", is_past_cap)
    return flagged.filter("behind OR waiting_rows = 0").drop("behind")


def _rows_before() -> Column:
    window = Window.partitionBy("series_id").orderBy("season", "round")
    return F.sum("waiting_rows").over(window) - F.col("waiting_rows")
