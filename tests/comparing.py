"""Helpers for comparing results as multisets of rows, with floating-point tolerance."""

import math
from importlib import import_module

import duckdb

from wickline.plans.catalog import QUERIES
from wickline.sources.tables import INPUT_TABLES, get_table_path

# Maps query name to (query, SQL) for each query that has a DuckDB reference statement.
QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{get_table_path(data_dir, table)}'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _same_value(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, ignoring order. Either may be a DataFrame."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_same_value, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(spark, data_dir, query_name):
    """Assert that the query's result matches its reference SQL and return the row count."""
    query, statement = QUERIES_WITH_SQL[query_name]
    result_df = query(spark, data_dir)
    columns, expected = run_sql(data_dir, statement)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
    return len(expected)
