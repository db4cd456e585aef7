"""Helpers for comparing query results with each other and with reference SQL run in DuckDB."""

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from airledger.queries.catalog import QUERIES
from airledger.schemas import INPUT_TABLES
from airledger.sources.inputs import input_path

# Spark and the reference SQL use different trigonometric formulas or summations for these queries.
_RELAXED_TOLERANCE_QUERIES = {
    "device_daily_travel",
    "stream_geofence_alerts",
    "spherical_daily_center",
    "device_aqi_trend",
}


def get_tolerance(query_name: str) -> float:
    """Return the floating-point tolerance for comparing a query with its reference SQL."""
    return 1e-7 if query_name in _RELAXED_TOLERANCE_QUERIES else 1e-12


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL from the query's `_sql` module, or None if no SQL covers its full result."""
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), query_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(input_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps converted to UTC."""

    def to_python_values(column: pa.ChunkedArray) -> list:
        return (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()

    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*map(to_python_values, table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Return a sort key that compares floats last, so rounding differences do not misalign rows."""
    exact_key = ["float" if isinstance(value, float) else repr(value) for value in row]
    return exact_key, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-12,
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats within `tolerance`."""
    assert actual.schema.names == expected.schema.names
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            _values_match(*pair, tolerance) for pair in zip(row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)
