"""Build range predicates from join keys so that Parquet can skip files, row groups and pages.

A join alone cannot skip data, because it only sees rows after they are read. Predicate pushdown
helps when files are sorted by the key, and never affects results, since the join is still applied.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# More ranges would make the scan's generated code too long for the JVM to compile.
MAX_RANGES = 64
_MAX_CELLS = 4096
# The largest shift yields at most `_MAX_CELLS` grid cells for any input.
_SHIFTS = (0, 4, 8, 12, 16, 24, 36, 52)


def build_range_filter(
    keys: DataFrame, column: str, max_ranges: int = MAX_RANGES
) -> Column:
    """Build a range predicate that matches every value in an integer column of `keys`.

    `keys` may be evaluated several times, so materialize it first.
    """
    return F.expr(
        _ranges_to_sql(column, compute_covering_ranges(keys, column, max_ranges))
    )


def compute_covering_ranges(
    keys: DataFrame, column: str, max_ranges: int
) -> list[tuple[int, int]]:
    """Cover the values with at most `max_ranges` inclusive ranges, split at the widest gaps."""
    cells = _compute_cell_bounds(keys.dropna(subset=[column]), column)
    if not cells:
        return []
    indices_by_gap = sorted(
        range(1, len(cells)), key=lambda i: cells[i - 1][1] - cells[i][0]
    )
    splits = sorted(
        i for i in indices_by_gap[: max_ranges - 1] if cells[i][0] > cells[i - 1][1] + 1
    )
    return [
        (cells[a][0], cells[b - 1][1])
        for a, b in zip([0, *splits], [*splits, len(cells)])
    ]


def _compute_cell_bounds(keys: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return the min and max value per grid cell, coarsening the grid to fit `_MAX_CELLS`."""
    for shift in _iter_candidate_shifts(keys, column):
        bounds_df = keys.groupBy(F.shiftright(column, shift)).agg(
            F.min(column), F.max(column)
        )
        if len(cells := bounds_df.take(_MAX_CELLS + 1)) <= _MAX_CELLS:
            break
    return sorted((low, high) for _, low, high in cells)


def _iter_candidate_shifts(keys: DataFrame, column: str) -> Iterator[int]:
    """Yield the finest shift, then the coarser ones not ruled out by a one-pass cell estimate."""
    finest, *middle, coarsest = _SHIFTS
    yield finest
    counts = keys.agg(
        *(F.approx_count_distinct(F.shiftright(column, x)) for x in middle)
    ).first()
    yield from (
        shift for shift, count in zip(middle, counts) if count <= 1.25 * _MAX_CELLS
    )
    yield coarsest


def _ranges_to_sql(column: str, ranges: Sequence[tuple[int, int]]) -> str:
    if len(ranges) > 1:
        mid = len(ranges) // 2
        return f"({_ranges_to_sql(column, ranges[:mid])} OR {_ranges_to_sql(column, ranges[mid:])})"
    return (
        f"{column} >= {ranges[0][0]}L AND {column} <= {ranges[0][1]}L"
        if ranges
        else "false"
    )
