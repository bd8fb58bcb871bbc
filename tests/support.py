"""Helpers for comparing a job's result with an independently computed one."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.catalog import with_shared_ctes
from skyledger.telemetry import BRONZE_SCHEMA

TABLES = (
    "bronze_telemetry",
    "landing_lines",
    "station_retransmits",
    "visibility_windows",
    "satellites",
    "battery_outcomes",
    "ground_stations",
)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def query(data_dir: str, select_sql: str) -> pa.Table:
    """Run a SELECT in DuckDB with access to the shared CTEs, such as `readings` and `invalid_rows`."""
    return run_sql(data_dir, with_shared_ctes(select_sql))


def collect_as_dicts(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts via Arrow, so timestamps are timezone-aware regardless of the system time zone."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def collect_as_tuples(data: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(data, (DataFrame, pa.Table)):
        return [tuple(row.values()) for row in collect_as_dicts(data)]
    return list(data)


def create_bronze_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def get_parquet_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map each Parquet file under a directory to its modification time, to detect files a job has rewritten."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(str(directory).removeprefix("file:")).rglob("*.parquet")
    }


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


@contextmanager
def crash_after(
    owner: object, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch a method to raise after completing a call that matches `when`, and assert that the block fails."""
    original = getattr(owner, method)

    def call_then_raise(*args, **kwargs):
        result = original(*args, **kwargs)
        if when(*args):
            raise InjectedFailure("on purpose")
        return result

    with mock.patch.object(owner, method, call_then_raise), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot misalign two results."""
    exact_values = [
        v.timestamp() if isinstance(v, datetime) else v
        for v in row
        if not isinstance(v, float)
    ]
    return repr(exact_values), [
        (math.isnan(v), 0 if math.isnan(v) else round(v, 6))
        for v in row
        if isinstance(v, float)
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | Iterable[tuple],
    tolerance: float = 1e-8,
) -> None:
    """Assert that two results are equal as multisets of rows, comparing floats within `tolerance`."""
    actual_rows = sorted(collect_as_tuples(actual), key=_sort_key)
    expected_rows = sorted(collect_as_tuples(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        matches = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            matches
        ), f"found {actual_row}, expected {expected_row} ({len(actual_rows)} against {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"
