"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from __future__ import annotations

from contextlib import AbstractContextManager
from itertools import count
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter


class Stopped(Exception):
    pass


def fail_at_write(
    table: str, nth_write: int = 1, after: bool = False
) -> AbstractContextManager:
    """Fail just before the nth write to a path ending in `table`, or after it if `after` is set."""
    write_counter = count(1)
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer: DataFrameWriter, path: str, *args, **kwargs) -> None:
        should_fail = path.endswith(table) and next(write_counter) == nth_write
        if after or not should_fail:
            original_write(writer, path, *args, **kwargs)
        if should_fail:
            raise Stopped("stopped by the test")

    return patch.object(DataFrameWriter, "parquet", write_or_fail)


def fail_first_task_attempt(rows: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits all its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    return rows.mapInArrow(yield_then_fail, rows.schema)
