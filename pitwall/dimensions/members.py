"""Load dimension members from candidate records.

The first candidate for each member is inserted as is, including nulls, and existing members are
left unchanged, so merging candidates is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.relational import first_per_key, union_all
from pitwall.runtime.scratch import stage_with_metrics
from pitwall.warehouse.lookups import with_id, with_name_id
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import DICTIONARIES, DRIVERS, LOOKUP_NAMES, Table


def labels(*dfs: DataFrame) -> DataFrame:
    """Unpivot the columns listed in `DICTIONARIES` into one (kind, name) row per non-null value."""
    unpivoted_dfs = (
        df.unpivot(
            [], [name for name in df.columns if name in DICTIONARIES], "kind", "name"
        )
        for df in dfs
    )
    return union_all(unpivoted_dfs).filter("name IS NOT NULL")


def insert_new_names(warehouse: Warehouse, *dfs: DataFrame) -> int:
    """Insert the `labels` of `dfs` missing from the lookup table and return the insert count."""
    new_names = warehouse.absent(LOOKUP_NAMES, labels(*dfs).distinct())
    return warehouse.insert(LOOKUP_NAMES, new_names)


def unseen(warehouse: Warehouse, table: Table, candidates: DataFrame) -> DataFrame:
    """Return the first candidate for each member that is not yet in the table."""
    return deduplicate_candidates(table, warehouse.absent(table, candidates))


def insert_new_members(
    warehouse: Warehouse, table: Table, candidates: DataFrame
) -> int:
    """Insert new members and return the count. Their lookup names and parent rows must exist."""
    new_members = unseen(
        warehouse, table, _with_parent_ids(warehouse, table, candidates)
    )
    # A code shared by several drivers resolves to the lowest id, so insertion order matters.
    return warehouse.insert(
        table, new_members, order=["arrival"] if table is DRIVERS else []
    )


def reconcile_members(
    warehouse: Warehouse, table: Table, candidates: DataFrame, after_id: int
) -> None:
    """Update members with ids above `after_id`, or delete them if no candidate is `upheld`.

    Used by streaming loads, which must insert a member before all of its source data has arrived.
    `candidates` is the stream's full candidate history; members absent from it are left unchanged.
    """
    candidates = _with_parent_ids(warehouse, table, candidates)
    best_candidates = first_per_key(
        candidates, table.natural_key, [F.desc("upheld"), "arrival", *table.parents]
    )
    existing = warehouse.read(table).filter(f"{table.id} > {after_id}")
    existing = existing.selectExpr(table.id, *table.natural_key, "struct(*) AS stored")
    changes, counts = stage_with_metrics(
        best_candidates.join(existing, list(table.natural_key))
        .filter(f"NOT upheld OR stored != struct({', '.join(table.columns)})")
        .select(*table.columns, "upheld"),
        F.expr("count_if(upheld) AS revised"),
        F.expr("count_if(NOT upheld) AS withdrawn"),
    )
    if counts["revised"]:
        warehouse.upsert(table, changes.filter("upheld"))
    if counts["withdrawn"]:
        warehouse.delete(table, changes.filter("NOT upheld"))


def deduplicate_candidates(table: Table, candidates: DataFrame) -> DataFrame:
    """Deduplicate candidates by natural key, keeping the earliest `arrival`."""
    parent_id_cols = [name for name in candidates.columns if name in table.parents]
    return first_per_key(candidates, table.natural_key, ["arrival", *parent_id_cols])


def _with_parent_ids(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    for column, parent in table.parents.items():
        if parent is LOOKUP_NAMES:
            df = with_name_id(df, warehouse, column.removesuffix("_id"))
        else:
            df = with_id(df, warehouse, parent)
    return df
