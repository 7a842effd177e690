"""Query plan tuning for costs the optimizer cannot estimate. These helpers never change results."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, stack, xxhash64

from boxtally import limits

# A task can sort or group this many rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 1_000_000


def with_pushdown_barrier(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are evaluated once, however often downstream filters reference them.

    Predicate pushdown inlines the expression of each column a filter references. Spark does not
    push such filters through a generator, so the columns are passed through a single-row generator.
    """
    barrier = stack(lit(1), *columns).alias(*columns)
    return rows.withColumns(dict(columns)).select(*rows.columns, barrier)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition across all shuffle partitions before an operation that multiplies the row count.

    Adaptive query execution sizes tasks by their input, so it would use too few for these rows.
    """
    return rows.repartition(
        limits.shuffle_partitions(rows.sparkSession), xxhash64(*rows.columns)
    )


def task_count(materialized: DataFrame, num_rows: int | None = None) -> int:
    """Return a task count that uses all cores and allows at most `ROWS_PER_TASK` rows per task.

    Adaptive query execution sizes tasks by compressed bytes, a poor estimate of sort memory.
    Pass `num_rows` to avoid counting the rows of the materialized table.
    """
    num_cores = materialized.sparkSession.sparkContext.defaultParallelism
    num_rows = materialized.count() if num_rows is None else num_rows
    return max(num_cores, math.ceil(num_rows / ROWS_PER_TASK))
