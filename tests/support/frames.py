"""Helpers for collecting and comparing Spark and DuckDB results."""

import io
import math
from contextlib import redirect_stdout

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shelfprice.schemas import TABLE_SCHEMAS


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, statement, tables=TABLE_SCHEMAS):
    """Run a DuckDB statement against the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def to_sorted_rows(result):
    """Convert a DataFrame or an iterable of rows to a sorted list of nested tuples."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(
        map(_to_nested_tuples, rows),
        key=lambda row: [_sort_key(value) for value in row],
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order. Floats are compared with a tolerance, all other values exactly."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if not (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value):
    if value is None or isinstance(value, float):
        return (0, 0)
    return (1, repr(value) if isinstance(value, tuple) else value)


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
