"""Helpers for order-independent row comparison with a floating-point tolerance."""

import csv
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each landing table registered as a view."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_order,
    )
    expected_rows = sorted(map(tuple, expected), key=_order)
    for got, want in zip(actual_rows, expected_rows):
        is_equal = len(got) == len(want) and all(
            _is_close(a, b, tolerance) for a, b in zip(got, want)
        )
        assert (
            is_equal
        ), f"found {got}, expected {want} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert (
            actual.columns == expected.columns
        ), f"found {actual.columns}, expected {expected.columns}"
        assert_rows_equal(actual, expected.fetchall())


def read_report(path: str) -> list[dict[str, str]]:
    """Read the rows of a CSV report in file order, without Spark."""
    rows = []
    for part_path in sorted(Path(path).glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. Unlike capturing ``explain`` output, this is thread-safe."""
    return df._jdf.queryExecution().executedPlan().toString()


def _order(row: tuple) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        (1, float(f"{value:.7g}")) if isinstance(value, float) else (0, 0)
        for value in row
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return a == b
