"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wickline.plans import sql
from wickline.sources.tables import SCHEMAS


def _plain(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return {name: _plain(field) for name, field in value.items()}
    if isinstance(value, list):
        return [_plain(item) for item in value]
    return value


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps as naive UTC datetimes."""
    return _plain(df.toArrow().to_pylist())


def sql_rows(data_dir: str | Path, query_name: str) -> list[dict]:
    """Run the named SQL query in DuckDB against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                conn.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
        result = conn.sql(sql.build_query(query_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def approx_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def _sort_key(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.5e}" for value in row.values() if isinstance(value, float)
    ]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both results have the same columns, in order, and the same rows, in any order."""
    actual, expected = (
        sorted(
            collect_rows(result) if isinstance(result, DataFrame) else result,
            key=_sort_key,
        )
        for result in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatched_columns = [
            name
            for name in actual_row
            if not approx_equal(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def collect_sorted_values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [
        tuple(row.values())
        for row in collect_rows(df.select(*columns).orderBy(*columns))
    ]


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups: dict[tuple, list[dict]] = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def group_into_series(rows: list[dict]) -> dict[str, list[dict]]:
    """Group rows by symbol, ordering each group by timestamp and sequence number."""
    sorted_rows = sorted(rows, key=lambda row: (row["ts"], row["seq"]))
    return {
        symbol: series
        for (symbol,), series in group_rows(sorted_rows, "symbol").items()
    }


def run_concurrently(
    request, run_job: Callable[[str], DataFrame]
) -> dict[str, Future[list[dict]]]:
    """Collect ``run_job(name)`` concurrently for each selected test that uses the calling fixture.

    Jobs on tiny inputs spend most of their time waiting, so running them concurrently saves
    minutes. A job's exception is raised in the test that calls ``result()`` on its future.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [item.callspec.params["name"] for item in test_items]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda name=name: collect_rows(run_job(name)))
            for name in names
        }
