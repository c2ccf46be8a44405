"""Helpers for comparing DataFrames with expected results from DuckDB or plain Python."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def connect_duckdb(data_dir):
    """Open a DuckDB connection in UTC with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def query_rows(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_rows(df):
    """Collect rows as dictionaries, with timezone-aware timestamps rather than naive local times."""
    return df.toArrow().to_pylist()


def assert_matches_sql(df, data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert _layout(actual) == _layout(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} is not {expected_row}"


def _layout(table):
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    exact_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in values
    ]
    return exact_key, [f"{value:.6g}" for value in values if isinstance(value, float)]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
