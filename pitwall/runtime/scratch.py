"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

A staged table survives the loss of any executor and cuts the lineage of iterative jobs. It also
has a true size on disk, so Spark broadcasts it only when it really is small.
"""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pitwall.runtime import files

_active_scope: ContextVar[str | None] = ContextVar("open_scope", default=None)


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory.

    It is optional only in local mode, which falls back to the system temp directory without
    modifying the session config.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _application_folder(spark: SparkSession, parent: str) -> str:
    """Create a per-application scratch directory that is deleted on exit."""
    folder = f"{parent.rstrip('/')}/pitwall-{uuid4().hex}"
    fs, hadoop_path = files.get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up with the active scope, or on exit if there is none."""
    parent = _active_scope.get() or _application_folder(spark, checkpoint_folder(spark))
    return f"{parent}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged in the block on exit, so long jobs do not accumulate files."""
    folder = new_scratch_folder(spark, "scope")
    token = _active_scope.set(folder)
    try:
        yield
    finally:
        _active_scope.reset(token)
        fs, hadoop_path = files.get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` to a scratch table and return a DataFrame that reads from it."""
    return _stage_at(new_scratch_folder(rows.sparkSession, "stage"), rows, partition_by)


def stage_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of `compute` and delete any intermediate tables it staged."""
    folder = new_scratch_folder(spark, "stage")
    with scratch_scope(spark):
        return _stage_at(folder, compute())


def stage_with_metrics(
    rows: DataFrame, *metrics: Column, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `rows` and collect the named aggregate `metrics` in the same pass."""
    observation = Observation()
    staged_df = stage(rows.observe(observation, *metrics), partition_by)
    return staged_df, observation.get


def _stage_at(
    folder: str, rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
