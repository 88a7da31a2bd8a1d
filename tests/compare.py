"""Helpers for order-independent comparison of query results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def rows_of(frame: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the local time zone."""
    return frame.toArrow().to_pylist()


def run_duckdb_query(query: str, data_dir: str | Path) -> list[dict]:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            # Parquet statistics exclude NaN, so DuckDB must not infer from them that all values are in range.
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}', can_have_nan = true)"
            )
        return connection.sql(query).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        sorted(rows_of(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected and isinstance(actual, float) == isinstance(
        expected, float
    )


def _sort_key(row: dict) -> tuple[list[str], list[str]]:
    """Build a sort key with floats last, so rounding differences cannot misalign the compared rows."""
    values = [
        value.timestamp().hex() if hasattr(value, "timestamp") else value
        for value in row.values()
    ]
    exact_values = [repr(value) for value in values if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6f}" for value in values if isinstance(value, float)
    ]
