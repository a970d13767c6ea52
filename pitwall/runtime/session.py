"""Spark session creation and tuning."""

import re
from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # One race session or circuit can skew a join. Split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON bodies compress 10x, so even a few megabytes are worth parallelizing across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "512k",
    # A refresh has more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.session.timeZone": "UTC",
    # The streaming monitors have no watermark to evict state, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Capturing the Python call site of every column slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # AQE renders the plan on every update, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
}

_BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_LIMIT = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_REFRESH_BROADCAST_BYTES = 256 * 1024
_REFRESH_DEFAULTS = {
    # Range partitioning collects a sample of keys for every sorted report and fact table.
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "20",
    # Response bodies and laps are staged before they are stored, and both compress well.
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, which `settings` may override.

    These settings do not affect results, so the library also works with an external session.
    """
    builder = SparkSession.builder.appName("pitwall").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a session with the config of `spark` plus SQL overrides, without modifying `spark`."""
    current_conf = spark.conf.getAll
    merged_conf = {**current_conf, **settings}
    return (
        spark
        if merged_conf == current_conf
        else _get_or_create_session(spark, frozenset(merged_conf.items()))
    )


def get_refresh_session(spark: SparkSession) -> SparkSession:
    """Return a session tuned to reduce Spark driver traffic and disk writes during a refresh.

    Spark estimates table size from compressed files and collects the table again for every
    broadcast join. A refresh joins races, sessions and drivers well over a hundred times, so only
    tiny tables are worth broadcasting. A lower threshold set by the caller is preserved.
    """
    current_conf = spark.conf.getAll
    threshold = _REFRESH_BROADCAST_BYTES
    settings = {}
    for key in (_BROADCAST_LIMIT, _ADAPTIVE_BROADCAST_LIMIT):
        threshold = (
            min(_parse_bytes(current_conf[key]), _REFRESH_BROADCAST_BYTES)
            if key in current_conf
            else threshold
        )
        settings[key] = str(threshold)
    return with_settings(spark, {**_REFRESH_DEFAULTS, **current_conf, **settings})


@lru_cache(maxsize=16)
def _get_or_create_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    """Return a cached session, since executors recompile generated code for each new one."""
    session = spark.newSession()
    for key, value in settings.difference(session.conf.getAll.items()):
        session.conf.set(key, value)
    return session


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)
