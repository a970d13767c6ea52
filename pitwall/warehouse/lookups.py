"""Lookup joins between the warehouse's surrogate ids and their names or natural keys."""

from pyspark.sql import DataFrame

from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import DRIVERS, LOOKUP_NAMES, RACE_SESSIONS, RACES, Table


def with_name(
    df: DataFrame, warehouse: Warehouse, kind: str, how: str = "left"
) -> DataFrame:
    """Add the `<kind>` name column by looking up `<kind>_id`. An inner join drops unknown ids."""
    names = warehouse.read(LOOKUP_NAMES).selectExpr(
        f"name_id AS {kind}_id", f"name AS {kind}"
    )
    return df.join(names, f"{kind}_id", how)


def with_name_id(df: DataFrame, warehouse: Warehouse, kind: str) -> DataFrame:
    """Add the `<kind>_id` column by looking up `<kind>`. Unknown names get a null id."""
    entries = warehouse.read(LOOKUP_NAMES).filter(f"kind = '{kind}'")
    return df.join(
        entries.selectExpr(f"name AS {kind}", f"name_id AS {kind}_id"), kind, "left"
    )


def with_id(df: DataFrame, warehouse: Warehouse, table: Table) -> DataFrame:
    """Add the surrogate id from `table` for each row's natural key, or null if there is no match.

    Parquet does not enforce unique keys, so callers must deduplicate by key before writing.
    """
    join_key = list(table.natural_key)
    return df.join(
        warehouse.read(table).selectExpr(*join_key, table.id), join_key, "left"
    )


def with_driver_key(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add `api_driver_id`, the driver key used by the feeds, dropping rows with unknown drivers."""
    return df.join(
        warehouse.read(DRIVERS).select("driver_id", "api_driver_id"), "driver_id"
    )


def read_sessions_with_type(warehouse: Warehouse) -> DataFrame:
    """Read sessions with a known type, adding the type name as `session_type`."""
    return with_name(warehouse.read(RACE_SESSIONS), warehouse, "session_type", "inner")


def read_sessions_with_race(warehouse: Warehouse) -> DataFrame:
    """Read sessions with a known type, inner-joined to their races."""
    return read_sessions_with_type(warehouse).join(warehouse.read(RACES), "race_id")
