"""Helpers for comparing results as multisets of rows, ignoring row order."""

import math

import duckdb
import pytest

from tunelake.sources.tables import SCHEMAS


def collect_dicts(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def _sort_key(row):
    def value_key(value):
        if isinstance(value, float):
            return (1, 0) if math.isnan(value) else (2, float(f"{value:.9g}"))
        return (0, 0) if value is None else (2, value)

    return [value_key(value) for value in row]


def _to_sorted_tuples(rows):
    rows = collect_dicts(rows) if hasattr(rows, "toArrow") else rows
    return sorted(
        (tuple(row.values() if isinstance(row, dict) else row) for row in rows),
        key=_sort_key,
    )


def _with_tolerance(value):
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, ignoring order.

    Each input is a DataFrame or an iterable of tuples or dictionaries. Floats are compared
    approximately, and NaN equals NaN.
    """
    actual = _to_sorted_tuples(actual)
    expected = _to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_with_tolerance, expected_row))
    assert len(actual) == len(expected)


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, data_dir, query):
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
