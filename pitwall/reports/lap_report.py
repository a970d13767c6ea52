"""Incremental maintenance of the lap time report table in the warehouse."""

from pyspark.sql import functions as F

from pitwall.reports.pace import to_partial_totals, avg_lap_times, timed_laps
from pitwall.warehouse.facts import read_facts_for_parents
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    LAP_REPORT,
    LAP_TIMES,
    RACE_SESSIONS,
    RACES,
    ROUND_KEY,
)


def create(warehouse: Warehouse) -> None:
    """Build the report table from all loaded laps if it does not exist yet."""
    if not warehouse.has(LAP_REPORT):
        warehouse.append(LAP_REPORT, avg_lap_times(warehouse))


def merge_laps_after(warehouse: Warehouse, last_lap_id: int) -> None:
    """Upsert the report row of each (race, driver) pair that has laps after `last_lap_id`.

    Affected rows are recomputed from all of their sessions rather than incremented, so the merge
    is idempotent.
    """
    sessions_df = warehouse.read(RACE_SESSIONS).select("session_id", "race_id")
    new_laps_df = timed_laps(warehouse).filter(F.col("lap_id") > last_lap_id)
    changed_keys_df = (
        new_laps_df.select("session_id", "driver_id")
        .distinct()
        .join(sessions_df, "session_id")
    )
    session_rounds_df = sessions_df.join(
        warehouse.read(RACES).select("race_id", *ROUND_KEY), "race_id"
    )
    affected_df = (
        changed_keys_df.select("race_id", "driver_id")
        .distinct()
        .join(session_rounds_df, "race_id")
    )
    totals = to_partial_totals(
        read_facts_for_parents(warehouse, LAP_TIMES, affected_df)
    )
    warehouse.upsert(LAP_REPORT, avg_lap_times(warehouse, totals))
