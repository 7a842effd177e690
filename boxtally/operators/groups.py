"""Skew detection, so that jobs can handle very large groups separately."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, lit, when

from boxtally import limits
from boxtally.operators.joins import splittable_join
from boxtally.operators.shaping import task_count
from boxtally.sources.literals import create_local_df
from boxtally.workspace import materialize, materialize_with_metric

SAMPLE_ROWS = 200_000


def find_hot_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    num_partitions: int | None = None,
    num_rows: int | None = None,
) -> DataFrame | None:
    """Return the keys of hot groups, or None if there are none.

    A hot group exceeds both the hot-group row limit and the average partition size, so there are
    fewer hot groups than `num_partitions` (by default, the shuffle partition count). Sizes are
    estimated from a sample, which keeps the shuffle small for any table size. The result only
    affects the choice of plan. Pass `num_rows` to avoid counting the rows first.
    """
    spark = rows.sparkSession
    row_limit = limits.hot_group_rows(spark)
    num_rows = rows.count() if num_rows is None else num_rows
    if num_rows <= row_limit:
        return None
    fraction = min(1.0, SAMPLE_ROWS / num_rows)
    threshold = fraction * max(
        row_limit, num_rows / (num_partitions or limits.shuffle_partitions(spark))
    )
    sample_counts = (
        rows.select(*group_cols).sample(fraction, seed=0).groupBy(*group_cols).count()
    )
    hot_groups = sample_counts.filter(col("count") > threshold).drop("count")
    hot_keys = hot_groups.collect()
    return create_local_df(spark, hot_keys, hot_groups.schema) if hot_keys else None


def has_hot_group(rows: DataFrame, group_cols: Sequence[str]) -> bool:
    return find_hot_groups(rows, group_cols) is not None


def process_hot_groups_separately(
    rows: DataFrame,
    hot_keys: DataFrame | None,
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply `transform(rows, is_hot)` to hot and regular groups separately and union the results.

    This limits the more expensive skew-handling plan to the groups that need it.
    """
    if hot_keys is None:
        return transform(rows, False)
    regular_rows, hot_rows = (
        rows.join(hot_keys, hot_keys.columns, how) for how in ("anti", "semi")
    )
    return transform(regular_rows, False).unionByName(transform(hot_rows, True))


def repartition_by_group(
    rows: DataFrame,
    keys: DataFrame,
    salt_cols: Sequence[str],
    num_rows: int | None = None,
) -> DataFrame:
    """Repartition by group, salting hot groups with a hash of `salt_cols`.

    `keys` is a cheap scan of only the group columns, used to estimate group sizes. The salt is
    added as `share` and is null for regular groups. Aggregations and windows whose keys include
    the group columns and `share` then need no further shuffle. Pass `num_rows`, if known, to avoid
    counting the rows.
    """
    group_cols = keys.columns
    num_partitions = task_count(keys, num_rows)
    hot_keys = find_hot_groups(keys, group_cols, num_partitions, num_rows)
    if hot_keys is None:
        return rows.repartition(num_partitions, *group_cols).withColumn(
            "share", lit(None).cast("int")
        )
    flagged = splittable_join(
        rows, broadcast(hot_keys.withColumn("share", lit(0))), group_cols, "left"
    )
    salt = when(isnotnull("share"), F.hash(*salt_cols))
    return flagged.withColumn("share", salt).repartition(
        num_partitions, *group_cols, "share"
    )


def split_oversized(
    rows: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups (None if there are none)."""
    row_limit = limits.task_rows(rows.sparkSession)
    rows, num_rows = materialize_with_metric(rows, "groups", count("*"))
    if num_rows <= row_limit:
        return rows, None
    oversized = rows.groupBy(*group_cols).count().filter(col("count") > row_limit)
    oversized, num_oversized = materialize_with_metric(
        oversized, "oversized", count("*")
    )
    if not num_oversized:
        return rows, None
    return rows.join(oversized, list(group_cols), "left_anti"), rows.join(
        oversized, list(group_cols), "left_semi"
    )


def with_group_totals(
    rows: DataFrame, group_cols: Sequence[str], is_skewed: bool, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, using a join if `is_skewed` or a window otherwise."""
    if not is_skewed:
        window = Window.partitionBy(*group_cols)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
    rows = materialize(rows, "members")
    summary = rows.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return splittable_join(rows, summary, group_cols)
