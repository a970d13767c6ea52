"""Maintenance queries for the warehouse in a data folder. All writes go to a new folder."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.relational import union_all
from pitwall.runtime.scratch import new_scratch_folder
from pitwall.warehouse import maintenance, sizes
from pitwall.warehouse.facts import cluster_for_write
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import LAP_TIMES


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the seven main tables."""
    return sizes.count_table_rows(Warehouse.open(spark, data_dir))


def data_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether enough data is loaded to produce meaningful reports."""
    return sizes.check_readiness(Warehouse.open(spark, data_dir))


def warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fourteen fully normalized tables and return each one's row count and id range.

    Table creation is then rerun, as at the start of every later job, and leaves them unchanged.
    """
    target = Warehouse(spark, new_scratch_folder(spark, "warehouse"))
    tables = maintenance.normalize(Warehouse.open(spark, data_dir), target)
    target.create(tables)
    return union_all(
        target.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"min({table.id}) AS min_id",
            f"max({table.id}) AS max_id",
        )
        for table in tables
    )


def dedupe_lap_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lap table without the duplicates from replayed loads, and return the result.

    The output files also contain two deduplication audit columns, which warehouse readers ignore.
    """
    deduped_df = maintenance.deduplicate_laps(
        Warehouse.open(spark, data_dir).read(LAP_TIMES)
    )
    output_path = Warehouse(spark, new_scratch_folder(spark, "warehouse")).location(
        LAP_TIMES
    )
    cluster_for_write(LAP_TIMES, deduped_df).write.parquet(output_path)
    return (
        spark.read.schema(deduped_df.schema)
        .parquet(output_path)
        .select(
            "lap_id", *LAP_TIMES.natural_key, "lap_time_ms", "copies", "times_differ"
        )
    )
