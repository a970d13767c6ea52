"""One-off jobs that rebuild tables: normalization, schema migration and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.runtime.concurrency import map_concurrently
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    DICTIONARIES,
    LAP_TIMES,
    LOOKUP_NAMES,
    STORED_TABLES,
    Table,
)

_LAPS_PER_TASK = 250_000


def normalize(source: Warehouse, target: Warehouse) -> list[Table]:
    """Copy the stored tables to `target`, with one table per lookup kind, and return the tables.

    Tables that already exist in `target` are left unchanged.
    """
    names = source.read(LOOKUP_NAMES).withColumnRenamed("name_id", "id")
    table_dfs = {
        table: source.arranged(table)
        for table in STORED_TABLES
        if table is not LOOKUP_NAMES
    }
    table_dfs |= {
        table: names.filter(F.col("kind") == kind)
        for kind, table in DICTIONARIES.items()
    }
    missing = [table for table in table_dfs if not target.has(table)]
    map_concurrently(
        target.spark, lambda table: target.append(table, table_dfs[table]), missing
    )
    return list(table_dfs)


def migrate_schema(source: Warehouse, target: Warehouse, table: Table) -> None:
    """Rewrite a table whose files use older schemas so that every file has all declared columns.

    Reading with the declared schema fills in nulls only for files that lack a column. If the table
    already exists in `target`, it is treated as migrated and skipped.
    """
    if not target.has(table):
        target.append(table, source.arranged(table))


def deduplicate_laps(laps: DataFrame) -> DataFrame:
    """Keep the first stored record of each lap, adding the `copies` and `times_differ` columns.

    Laps with a null lap number cannot be matched, so they are always kept. Most laps are unique, so
    map-side aggregation would only hold a whole input split in memory. The laps are counted and
    repartitioned first, so that each task holds a bounded number of fixed-size groups.
    """
    num_tasks = max(
        laps.count() // _LAPS_PER_TASK,
        laps.sparkSession.sparkContext.defaultParallelism,
    )
    dedup_key = [*LAP_TIMES.natural_key, "unnumbered"]
    unnumbered_lap_id = F.when(F.col("lap_number").isNull(), F.col("lap_id"))
    value_cols = [
        name
        for name in LAP_TIMES.columns
        if name not in ("lap_id", *LAP_TIMES.natural_key)
    ]
    return (
        laps.withColumn("unnumbered", unnumbered_lap_id)
        .repartition(num_tasks, *dedup_key)
        .groupBy(*dedup_key)
        .agg(
            F.min("lap_id").alias("lap_id"),
            *(F.min_by(name, "lap_id").alias(name) for name in value_cols),
            F.count("*").alias("copies"),
            F.expr("NOT min(lap_time_ms) <=> max(lap_time_ms)").alias("times_differ"),
        )
        .select(*LAP_TIMES.columns, "copies", "times_differ")
    )
