"""Comparing a query's result with SQL run by DuckDB over the same files."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.samples import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory database with the folder's tables as views."""
    database = duckdb.connect()
    database.execute("SET TimeZone = 'UTC'")
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            database.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    return database


def collect_tuples(frame: DataFrame) -> list[tuple]:
    """The rows as tuples, with times as naive UTC whatever the machine's time zone."""
    columns = [column.to_pylist() for column in frame.toArrow().columns]
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*columns, strict=True)
    ]


def collect_dicts(frame: DataFrame) -> list[dict]:
    """:func:`rows_of` by column name."""
    return [dict(zip(frame.columns, row, strict=True)) for row in collect_tuples(frame)]


def collect_by_key(frame: DataFrame, key: str) -> dict[object, dict]:
    """:func:`records_of` by the value of a column that must be unique."""
    records = collect_dicts(frame)
    by_key = {record[key]: record for record in records}
    assert len(by_key) == len(records), f"{key} repeats"
    return by_key


def _sort_key(row: tuple) -> tuple:
    """Exact values first, so that noise in the last digits of a double cannot reorder rows."""
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return (
        *exact,
        *(f"{value + 0.0:.9g}" for value in row if isinstance(value, float)),
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """The same rows, each as often, in any order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for found, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert len(found) == len(wanted) and all(
            map(_values_equal, found, wanted)
        ), f"{found} instead of {wanted}"


def assert_matches_sql(frame: DataFrame, statement: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as database:
        expected = database.sql(statement)
        assert frame.columns == expected.columns
        assert_same_rows(collect_tuples(frame), expected.fetchall())
