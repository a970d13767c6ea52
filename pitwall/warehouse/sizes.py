"""Row counts and data readiness checks for the warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.relational import union_all
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    CONSTRUCTORS,
    DRIVERS,
    LAP_TIMES,
    RACE_RESULTS,
    RACE_SESSIONS,
    RACE_WEATHER,
    RACES,
    Table,
)

MAIN_TABLES = (
    DRIVERS,
    CONSTRUCTORS,
    RACES,
    RACE_RESULTS,
    RACE_SESSIONS,
    LAP_TIMES,
    RACE_WEATHER,
)

# Minimum number of results, and of laps, required for meaningful reports.
MIN_REQUIRED_ROWS = 100


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Count the rows of the main tables."""
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )
        for table in MAIN_TABLES
    )


def check_readiness(
    warehouse: Warehouse,
    min_rows: int = MIN_REQUIRED_ROWS,
    row_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return one row showing whether there are enough results and laps, and races to join them to.

    Pass current `row_counts` from `count_table_rows`, if available, to avoid counting again.
    """

    def count_rows(table: Table, alias: str) -> DataFrame:
        if row_counts is None:
            return warehouse.read(table).selectExpr(f"count(*) AS {alias}")
        return warehouse.spark.sql(f"SELECT {row_counts[table.name]}L AS {alias}")

    results = warehouse.read(RACE_RESULTS).selectExpr(
        "count(*) AS results_count", "count(DISTINCT race_id) AS races_with_results"
    )
    counts = union_all(
        [results, count_rows(LAP_TIMES, "laps_count"), count_rows(RACES, "total_races")]
    )
    return counts.agg(*(F.max(name).alias(name) for name in counts.columns)).selectExpr(
        "results_count",
        f"results_count >= {min_rows} AS results_requirement_met",
        "laps_count",
        f"laps_count >= {min_rows} AS laps_requirement_met",
        "total_races",
        "races_with_results",
        "total_races > 0 AND races_with_results > 0 AS join_feasible",
    )
