"""Helpers for streaming from folders and starting queries that write to warehouse tables."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.runtime import files
from pitwall.runtime.scratch import new_scratch_folder
from pitwall.runtime.session import with_settings
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import Table

# A task buffers one row group per open file.
_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
_ROW_GROUP_OPTIONS = {"parquet.block.size": 16 << 20}


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's Parquet files as they land in `source_dir` or its subfolders."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def replay(warehouse: Warehouse, table: Table, batches: int) -> DataFrame:
    """Replay a table's existing rows as a stream of roughly `batches` micro-batches."""
    spark = warehouse.spark
    replay_dir = new_scratch_folder(spark, "replay")
    # Concurrent writers avoid sorting each task's rows, bodies included, by the partition column.
    source = Warehouse(
        with_settings(spark, _WRITER_SETTINGS), warehouse.root, warehouse.id_limits
    )
    batched_df = source.read(table).withColumn(
        "hand", F.monotonically_increasing_id() % batches
    )
    batched_df.write.options(**_ROW_GROUP_OPTIONS).partitionBy("hand").parquet(
        replay_dir
    )
    file_count = files.count_matches(spark, f"{replay_dir}/hand=*/*.parquet")
    return read_parquet_stream(
        spark, replay_dir, table, math.ceil(file_count / batches)
    )


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    state_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each batch's new or updated rows to `write_batch`, checkpointing in `state_dir`.

    The query triggers every `interval`, or processes all available input and stops if it is unset.
    An interrupted batch is retried, so `write_batch` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{state_dir}/progress")
        .trigger(**trigger)
        .start()
    )
