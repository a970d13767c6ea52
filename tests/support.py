"""Test helpers for building small tables and comparing results."""

import csv
import math
import re
from itertools import count
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import FEED_RESPONSES, STORED_TABLES, WEATHER_RESPONSES

INPUT_TABLES = (FEED_RESPONSES, WEATHER_RESPONSES, *STORED_TABLES)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(columns, rows):
    """Build an Arrow table from dicts or tuples, using null for missing keys or trailing values."""
    schema = pa.schema(
        (name, _to_arrow_type(sql_type)) for name, sql_type in columns.items()
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, schema, rows):
    """Build a DataFrame from rows and a DDL schema such as 'id bigint, name string'."""
    columns = dict(column.split() for column in schema.split(", "))
    return spark.createDataFrame(make_arrow_table(columns, rows))


def append_parquet_file(folder, table, rows):
    """Write rows to a new Parquet file in the folder."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table.columns, rows), Path(folder) / f"{uuid4().hex}.parquet"
    )


def write_tables(folder, **rows_by_table):
    """Write all input tables, empty unless rows are given, and return the folder."""
    for table in INPUT_TABLES:
        append_parquet_file(
            f"{folder}/{table.name}.parquet", table, rows_by_table.pop(table.name, [])
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def open_duckdb(folder):
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(folder) / f"{table.name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table.name} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def read_csv_report(folder):
    """Read the rows of a published CSV report."""
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            yield from csv.DictReader(file)


def list_parquet_files(folder):
    """Recursively list all Parquet files in a folder."""
    return {path for path in Path(folder).rglob("*.parquet") if path.is_file()}


def run_with_interruptions(job):
    """Retry a job until it completes, interrupting each attempt after its first write that changes rows.

    Yields the attempt number after each interruption so callers can inspect the intermediate table state.
    """
    original_append = Warehouse.append
    original_revise = Warehouse._revise

    def append_and_interrupt(*args):
        if original_append(*args):
            raise InterruptedError
        return 0

    def revise_and_interrupt(warehouse, *args, **kwargs):
        files_before = list_parquet_files(warehouse.root)
        original_revise(warehouse, *args, **kwargs)
        if list_parquet_files(warehouse.root) != files_before:
            raise InterruptedError

    for attempt in count(1):
        assert attempt < 20, "the job makes no progress"
        try:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(Warehouse, "append", append_and_interrupt)
                patch.setattr(Warehouse, "_revise", revise_and_interrupt)
                job()
            return
        except InterruptedError:
            yield attempt


def rows_of(result, *columns):
    """Collect a DataFrame, or the selected columns, as sorted tuples with nulls first."""
    return to_sorted_tuples((result.select(*columns) if columns else result).collect())


def to_sorted_tuples(rows):
    """Convert Spark or DuckDB rows to a sorted list of tuples."""
    return sorted(map(_normalize_value, rows), key=_is_close)


def assert_same_rows(actual, expected):
    """Assert that two collections of rows match within floating-point tolerance, ignoring order."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _to_arrow_type(sql_type):
    if sql_type.startswith("struct"):
        return pa.struct(
            (name, _ARROW_TYPES[field_type])
            for name, field_type in re.findall(r"(\w+):(\w+)", sql_type)
        )
    return _ARROW_TYPES[sql_type]


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _is_close(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_is_close, value)))
    if isinstance(value, float):
        return (1, round(value, 6))
    return (0, 0) if value is None else (1, value)


def _close(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-8)
    return left == right
