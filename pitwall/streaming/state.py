"""State storage for streaming loads, laid out so that each batch reads only the keys it affects."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.runtime.scratch import stage
from pitwall.sources.responses import IndexedResponses, Responses
from pitwall.warehouse.folded_log import CompactedLog
from pitwall.warehouse.key_ranges import build_range_filter

# Keep Parquet pages small, because a lookup reads one page per key in each segment.
_PAGE_OPTIONS = {"parquet.page.row.count.limit": 200}


@dataclass(frozen=True)
class Touched:
    """The keys affected by a batch, and the range filter that locates their rows in a journal."""

    keys: DataFrame
    pages: Column

    @classmethod
    def by(cls, keys: DataFrame) -> "Touched":
        """Build an instance from `keys`, whose columns must match the key of the journals to read."""
        hashed_keys = stage(
            keys.distinct().withColumn("key_hash", F.xxhash64(*keys.columns))
        )
        return cls(
            hashed_keys.drop("key_hash"), build_range_filter(hashed_keys, "key_hash")
        )


class Journal:
    """A log of narrow rows, appended per batch and looked up by a hash of their `key`.

    Readers select the current rows, so duplicates from a retried batch are harmless. `filter_live`
    takes any subset of the journal and returns the rows that readers may still need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        filter_live: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._key, self._live = list(key), filter_live
        self._log = CompactedLog(
            spark, path, f"{schema}, key_hash bigint", ["key_hash"], _PAGE_OPTIONS
        )

    def append(self, df: DataFrame) -> None:
        """Append one batch of rows."""
        self._log.append(df.withColumn("key_hash", F.xxhash64(*self._key)))

    def read(self, affected_keys: Touched) -> DataFrame:
        """Read the rows for the given keys, each with the `revision` that appended it."""
        df = self._log.read().filter(affected_keys.pages).drop("key_hash")
        return df.join(affected_keys.keys, self._key, "left_semi")

    def compact(self) -> None:
        """Merge recent batches and drop obsolete rows, if compaction is due."""
        self._log.fold(self._live)


def schema_ddl(df: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string, for creating a journal."""
    return ", ".join(map(" ".join, df.dtypes))


def store_responses(responses: Responses, inbox_dir: str) -> IndexedResponses:
    """Write the readable responses to a new folder under `inbox_dir` and return their index."""
    valid_df = responses.checked().filter("failure IS NULL").drop("failure")

    def read_files(relative_paths: list[str]) -> DataFrame:
        reader = valid_df.sparkSession.read.schema(valid_df.schema)
        df = reader.parquet(*(f"{inbox_dir}/{path}" for path in relative_paths))
        return df.withColumn("file", F.substring_index("_metadata.file_path", "/", -2))

    write_id = uuid4().hex
    valid_df.sortWithinPartitions("response_id").write.parquet(
        f"{inbox_dir}/{write_id}"
    )
    return IndexedResponses(
        read_files([write_id]).drop("body"),
        responses.request,
        F.lit(None).cast("string"),
        read_files,
    )
