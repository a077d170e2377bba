"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from ratingmill.ready_made import plain_sql
from ratingmill.sources.dataset import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run `check` on the `name` parameter of every selected test that uses the requesting fixture.

    Small Spark jobs spend most of their time waiting, so running them in threads is much faster.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = {
        test.callspec.params["name"] for test in tests if test.module is request.module
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(check, name) for name in sorted(names)}


def assert_matches_sql(spark: SparkSession, query: Callable, data_dir: str) -> None:
    """Assert that a built-in query returns the same columns, types and rows as its reference SQL."""
    expected = pa.table(connect(data_dir).sql(plain_sql(query)))
    assert_same_table(query(spark, data_dir).toArrow(), expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert table equality, ignoring row order and floating-point error due to summation order."""
    assert actual.column_names == expected.column_names
    assert [_comparable_type(c) for c in actual.columns] == [
        _comparable_type(c) for c in expected.columns
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order. NaN equals NaN."""
    assert sorted(repr(tuple(row)) for row in df.collect()) == sorted(
        map(repr, expected)
    )


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames are equal according to `assert_same_table`."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def _comparable_type(column: pa.ChunkedArray) -> object:
    is_simple_type = not (
        pa.types.is_nested(column.type) or pa.types.is_timestamp(column.type)
    )
    return column.type if is_simple_type else column.type.id


def _sort_table(table: pa.Table) -> pa.Table:
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_nested(column.type):
            column = pa.array(map(repr, column.to_pylist()), pa.string())
        elif pa.types.is_timestamp(column.type):
            column = column.cast(pa.int64())
        columns[name] = column
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])
