"""Helpers for collecting and comparing Spark and DuckDB results."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from dwellmap.sources.tables import SCHEMAS
from dwellmap.specs import with_feeds


def rows(df):
    """Collect a DataFrame's rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def submit_reports(request, reports, spark, tables_dir):
    """Yield futures of Arrow tables for the reports that a fixture's tests select by ``name``.

    Reports run concurrently because Spark planning and scheduling dominate runtime on small tables.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(
            lambda report: report(spark, tables_dir).toArrow(), reports[name]
        )
        for name in names
    }
    pool.shutdown(cancel_futures=True)


def _connect(tables_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
    return connection


def run_sql(tables_dir, query):
    """Run a DuckDB query that may reference the feed definitions."""
    with _connect(tables_dir) as connection:
        return connection.sql(with_feeds(query)).fetchall()


def _sort_rows(records):
    """Sort rows that may contain nulls, comparing non-float values first."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, records), key=sort_key)


def _assert_records_equal(actual, expected):
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def assert_rows(df, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    _assert_records_equal(df.collect(), expected)


def assert_matches_sql(table, tables_dir, statement):
    """Assert that an Arrow table is non-empty and matches a complete SQL statement's columns and rows."""
    with _connect(tables_dir) as connection:
        expected = connection.sql(statement)
        assert table.column_names == expected.columns
        _assert_records_equal(zip(*table.to_pydict().values()), expected.fetchall())
    assert table.num_rows > 0
