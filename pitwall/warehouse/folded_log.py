"""An append-only log of many small writes, compacted periodically to keep reads cheap.

Each write is a numbered *revision* in `<path>.revisions`. Every few revisions are *compacted* into
one folder under `<path>.folded`, retaining only live rows. Compaction also merges earlier compacted
segments unless they are much larger, so segment sizes decrease geometrically: readers open few
segments, these hold at most about twice the live rows, and write amplification stays low.
"""

import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.relational import union_all
from pitwall.runtime import files

FOLD_EVERY = 8

_REVISIONS, _FOLDED = ".revisions", ".folded"
# A compacted segment is committed once an empty sibling file with its name and this suffix exists.
_COMPLETE_MARKER = ".whole"


class Segment(NamedTuple):
    """A folder holding a single revision, or the compacted revisions from `first` to `last`."""

    first: int
    last: int
    path: str


@dataclass
class CompactedLog:
    """A log of rows with `schema` plus a `revision` column, sorted by `order` within each segment.

    Superseded segments written by this instance are deleted one compaction later, giving active
    readers time to finish. Segments from earlier processes are left in place; see `superseded`.
    """

    spark: SparkSession
    path: str
    schema: str = ""
    order: Sequence[str] = ()
    options: Mapping[str, int] = field(default_factory=dict)
    _written: set[str] = field(default_factory=set, init=False)
    _retired: set[str] = field(default_factory=set, init=False)

    def segments(self) -> list[Segment]:
        """List the minimal set of segments that covers all revisions, oldest first."""
        active = []
        for segment in sorted(
            self._all_segments(), key=lambda seg: (-seg.last, seg.first)
        ):
            if not active or segment.last < active[-1].first:
                active.append(segment)
        return active[::-1]

    def superseded(self) -> list[str]:
        """List the folders replaced by a compacted segment, which new readers no longer open."""
        return sorted(
            seg.path for seg in set(self._all_segments()) - set(self.segments())
        )

    def read(self, segments: Sequence[Segment] | None = None) -> DataFrame:
        """Read the given segments, or all active segments by default."""
        segments = self.segments() if segments is None else segments
        schema = f"{self.schema}, revision bigint"
        dfs = []
        if compacted_paths := [seg.path for seg in segments if seg.first < seg.last]:
            dfs.append(self.spark.read.schema(schema).parquet(*compacted_paths))
        if revision_paths := [seg.path for seg in segments if seg.first == seg.last]:
            reader = self.spark.read.schema(schema).option(
                "basePath", self.path + _REVISIONS
            )
            dfs.append(reader.parquet(*revision_paths))
        if not dfs:
            null_df = self.spark.range(1).select(
                F.lit(None).cast(f"struct<{schema}>").alias("row")
            )
            return null_df.select("row.*").limit(0)
        return union_all(dfs)

    def append(self, rows: DataFrame) -> None:
        """Append rows as the next revision. Empty input creates no revision."""
        revision = 1 + max((seg.last for seg in self._all_segments()), default=0)
        rows = self._sorted(rows).withColumn("revision", F.lit(revision))
        folder = self.path + _REVISIONS
        create_append_writer(rows).options(**self.options).partitionBy(
            "revision"
        ).parquet(folder)
        if files.exists(self.spark, path := f"{folder}/revision={revision}"):
            self._written.add(path)

    def fold(self, select_live_rows: Callable[[DataFrame], DataFrame]) -> None:
        """Compact recent revisions once there are enough, keeping rows from `select_live_rows`."""
        segments = self.segments()
        start = sum(seg.first < seg.last for seg in segments)
        if len(segments) - start < FOLD_EVERY:
            return
        sizes = [files.size(self.spark, seg.path) for seg in segments]
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        rows = self._sorted(select_live_rows(self.read(segments[start:])))
        name = f"{segments[start].first}-{segments[-1].last}-{secrets.token_hex(4)}"
        folder = f"{self.path}{_FOLDED}/{name}"
        rows.write.options(**self.options).parquet(folder)
        files.touch(self.spark, folder + _COMPLETE_MARKER)

        for path in self._retired:
            file_system, location = files.get_fs_and_path(self.spark, path)
            file_system.delete(location, True)
        merged = {
            seg.path + suffix
            for seg in segments[start:]
            for suffix in ("", _COMPLETE_MARKER)
        }
        self._retired = self._written & merged
        self._written = (self._written - merged) | {folder, folder + _COMPLETE_MARKER}

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.orderBy(*self.order) if self.order else rows

    def _all_segments(self) -> list[Segment]:
        segments = []
        for name in files.names(self.spark, self.path + _REVISIONS):
            if name.startswith("revision="):
                revision = int(name.removeprefix("revision="))
                segments.append(
                    Segment(revision, revision, f"{self.path}{_REVISIONS}/{name}")
                )
        for name in (names := set(files.names(self.spark, self.path + _FOLDED))):
            if name + _COMPLETE_MARKER in names:
                first, last, _ = name.split("-")
                segments.append(
                    Segment(int(first), int(last), f"{self.path}{_FOLDED}/{name}")
                )
        return segments


def list_superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """List superseded segments that earlier processes left in a warehouse or streaming state."""
    compacted = sorted(
        name for name in files.names(spark, root) if name.endswith(_FOLDED)
    )
    logs = (
        CompactedLog(spark, f"{root}/{name.removesuffix(_FOLDED)}")
        for name in compacted
    )
    return [path for log in logs for path in log.superseded()]


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that commits only its own files.

    By default all jobs stage completed task output in the same folder, so a commit would also
    publish files left by a killed job. A random attempt id gives this job its own staging folder.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )
