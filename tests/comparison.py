"""Helpers for comparing Spark results with DuckDB SQL results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from boxtally.definitions import definition
from boxtally.registry import all_jobs
from boxtally.sources.tables import COLUMN_TYPES, table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in `data_dir`."""
    connection = duckdb.connect()
    for name in COLUMN_TYPES:
        path = Path(table_path(data_dir, name))
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"create view {name} as from read_parquet('{file_pattern}')"
            )
    return connection.sql(sql).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def run_jobs_concurrently(
    spark: SparkSession, job_names: Iterable[str], data_dir: str
) -> dict[str, Future]:
    """Return a future of each job's rows. Jobs run concurrently, as one alone leaves cores idle."""
    jobs_by_name = all_jobs()
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda job: collect_rows(job(spark, data_dir)), jobs_by_name[name]
            )
            for name in job_names
        }


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal, ignoring order. Floats may differ by up to `tolerance`."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        value_pairs = zip(actual_row, expected_row, strict=True)
        assert actual_row == expected_row or all(
            _values_match(*pair, tolerance) for pair in value_pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def assert_matches_definition(result_df: DataFrame, data_dir: str, name: str) -> None:
    assert_matches_sql(result_df, data_dir, definition(name))


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    rounded_floats = [f"{value + 0.0:.5e}" for value in row if isinstance(value, float)]
    return exact_values, rounded_floats


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-12, abs_tol=tolerance
        )
    return actual == expected
