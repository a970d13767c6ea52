"""Incremental aggregates of the large fact tables, stored so each run aggregates only new rows.

Facts are appended with increasing ids. A rollup therefore stores each run's partial aggregates as a
*part* in `<table>.totals`, and readers merge the parts. A part is committed by an empty marker file
whose name records the max id and row count covered so far, so incomplete writes are ignored.
The rollup is fully recomputed if stored facts were revised, or if the row counts no longer match
because files were added or removed manually.
"""

import logging
import secrets
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pitwall.runtime import files
from pitwall.runtime.concurrency import map_concurrently
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import LAP_TIMES, RACE_WEATHER, Table

log = logging.getLogger(__name__)

_MARKER = "_part-"


class _RollupPart(NamedTuple):
    """A partial aggregate. Parts `base` to `number` together cover `rows` up to `highest_id`."""

    number: int
    base: int
    revision: int
    highest_id: int
    rows: int
    folder: int


@dataclass(frozen=True)
class Rollup:
    """A table's `row_count`, `last_id` and `measures` by `key`, with one or more rows per key.

    Measures must be mergeable across parts, like sums, counts, minima and maxima.
    """

    table: Table
    key: tuple[str, ...]
    measures: tuple[str, ...] = ()

    def of(self, facts: DataFrame) -> DataFrame:
        """Aggregate the given fact rows without storing the result."""
        measures = (
            "count(*) AS row_count",
            f"max({self.table.id}) AS last_id",
            *self.measures,
        )
        return facts.groupBy(*self.key).agg(*map(F.expr, measures))

    def update(self, warehouse: Warehouse, row_count: int | None = None) -> DataFrame:
        """Store aggregates for rows added since the last update, and return those for all rows.

        The table must not be written to concurrently. Pass its current `row_count`, if known, to
        avoid counting it again.
        """
        facts = warehouse.read(self.table)
        row_count = facts.count() if row_count is None else row_count
        revision = warehouse.last_revision(self.table)
        parts = self._parts(warehouse)
        last_part = parts[-1] if parts else None
        part_number = last_part.number + 1 if last_part else 1

        if last_part and last_part.revision == revision:
            new_facts = facts.filter(F.col(self.table.id) > last_part.highest_id)
            if last_part.rows == row_count and new_facts.isEmpty():
                return self._read(warehouse, parts)
            max_id, added_count, folder = self._write(warehouse, new_facts)
            if last_part.rows + added_count == row_count:
                part = _RollupPart(
                    part_number, last_part.base, revision, max_id, row_count, folder
                )
                return self._commit(warehouse, [*parts, part])
        if last_part:
            log.info(
                "Stored rows of %s have changed, so all are totalled again.",
                self.table.name,
            )
        base_part = _RollupPart(
            part_number, part_number, revision, *self._write(warehouse, facts)
        )
        return self._commit(warehouse, [base_part])

    def _home(self, warehouse: Warehouse) -> str:
        return f"{warehouse.root}/{self.table.name}.totals"

    def _parts(self, warehouse: Warehouse) -> list[_RollupPart]:
        """List the committed parts since the last full recompute, oldest first."""
        names = files.names(warehouse.spark, self._home(warehouse))
        marker_fields = (
            name.split("-")[1:] for name in names if name.startswith(_MARKER)
        )
        parts = sorted(_RollupPart(*map(int, values)) for values in marker_fields)
        return [part for part in parts if part.base == parts[-1].base]

    def _write(self, warehouse: Warehouse, facts: DataFrame) -> tuple[int, int, int]:
        """Write aggregates for `facts`. Return their max id, row count and the output folder id."""
        folder = secrets.randbits(63)
        observation = Observation()
        metrics = (
            "greatest(max(last_id), 0) AS highest_id",
            "coalesce(sum(row_count), 0) AS rows",
        )
        aggregated_df = self.of(facts).observe(observation, *map(F.expr, metrics))
        aggregated_df.write.parquet(f"{self._home(warehouse)}/{folder}")
        return observation.get["highest_id"], observation.get["rows"], folder

    def _commit(self, warehouse: Warehouse, parts: list[_RollupPart]) -> DataFrame:
        marker = _MARKER + "-".join(map(str, parts[-1]))
        files.touch(warehouse.spark, f"{self._home(warehouse)}/{marker}")
        return self._read(warehouse, parts)

    def _read(self, warehouse: Warehouse, parts: list[_RollupPart]) -> DataFrame:
        reader = warehouse.spark.read.schema(self.of(warehouse.read(self.table)).schema)
        return reader.parquet(
            *(f"{self._home(warehouse)}/{part.folder}" for part in parts)
        )


LAP_ROLLUP = Rollup(
    LAP_TIMES,
    ("session_id", "driver_id", "compound_id"),
    (
        "sum(double(lap_time_ms)) AS total",
        "count(lap_time_ms) AS laps",
        "min(lap_time_ms) AS fastest",
        "max(lap_time_ms) AS slowest",
    ),
)
WEATHER_ROLLUP = Rollup(
    RACE_WEATHER,
    ("race_id",),
    (
        "sum(temperature_c) AS degrees",
        "count(temperature_c) AS hours",
        "min(temperature_c) AS coldest",
        "max(temperature_c) AS warmest",
    ),
)


class Totals(NamedTuple):
    """The lap and weather rollups, covering all laps and all hourly weather observations."""

    laps: DataFrame
    weather: DataFrame

    @classmethod
    def from_facts(cls, warehouse: Warehouse) -> "Totals":
        """Aggregate the full fact tables without reading or writing the stored rollups."""
        return cls(
            *(
                rollup.of(warehouse.read(rollup.table))
                for rollup in (LAP_ROLLUP, WEATHER_ROLLUP)
            )
        )

    @classmethod
    def updated(
        cls, warehouse: Warehouse, row_counts: Mapping[str, int] | None = None
    ) -> "Totals":
        """Refresh the stored rollups. `row_counts` holds each table's row count, if known."""

        def update_rollup(rollup: Rollup) -> DataFrame:
            return rollup.update(
                warehouse, row_counts and row_counts[rollup.table.name]
            )

        return cls(
            *map_concurrently(
                warehouse.spark, update_rollup, (LAP_ROLLUP, WEATHER_ROLLUP)
            )
        )
