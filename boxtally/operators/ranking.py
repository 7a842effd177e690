"""Ranks, top-N rows and medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from boxtally.operators.joins import splittable_join
from boxtally.operators.slices import SlicedWindow, preceding_frame, total


def top_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    ties: bool = False,
) -> DataFrame:
    """Return the top `n` rows per group, ranked in `place`. With `ties`, tied rows share a rank.

    Spark recognises this filter and trims every group before the shuffle (`WindowGroupLimit`),
    so a hot group shuffles only `n` rows per input partition.
    """
    rank = (F.rank() if ties else row_number()).over(
        Window.partitionBy(*group_cols).orderBy(*order_by)
    )
    return rows.withColumn("place", rank).filter(col("place") <= n)


def newest(
    rows: DataFrame, keys: Sequence[str], version: str = "fetched_at"
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the latest `version`."""
    return top_rows(rows, keys, [desc(version)], 1).drop("place")


def with_rank(
    rows: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    value_col: str,
    output_col: str,
    sliced: bool,
) -> DataFrame:
    """Add `output_col` as the rank: 1 plus the number of group rows with a greater `value_col`.

    When `sliced`, even rows with the same value are distributed across multiple tasks.
    """
    window = SlicedWindow(group_cols, [desc(value_col), id_col], sliced)
    by_value = Window.partitionBy(*window.keys).orderBy(desc(value_col))
    ranked = window.cut(rows).withColumn(
        output_col, F.rank().over(by_value).cast("bigint")
    )
    if not sliced:
        return ranked

    # Tied rows can span slices, in which case they take their rank from the first of those slices.
    last_tie = struct("least", (col("above") + col("least_rank")).alias("rank"))
    with_offsets = window.carry_in(
        ranked,
        {
            "members": count("*"),
            "least": F.min(value_col),
            "least_rank": F.max(output_col),
        },
        {
            "above": zeroifnull(F.sum("members").over(preceding_frame(window.across))),
            "open_tie": F.min(last_tie).over(preceding_frame(window.across)),
        },
    )
    rank = when(
        col(value_col) == col("open_tie.least"), col("open_tie.rank")
    ).otherwise(zeroifnull("above") + col(output_col))
    return with_offsets.select(*rows.columns, rank.alias(output_col))


def with_median_flag(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Flag the middle row of each group by `order_by`, or the middle two if the row count is even.

    Their mean is the exact median, computed without buffering all values as `median()` does.
    """
    window = SlicedWindow(group_cols, order_by, sliced=True)
    numbered = window.with_earlier(window.cut(rows), before=total(lit(1)))
    group_sizes = numbered.groupBy(*group_cols).agg(count("*").alias("members"))
    num_following = col("members") - col("before") - 1
    is_middle = F.abs(col("before") - num_following) <= 1
    return splittable_join(numbered, group_sizes, group_cols).select(
        *rows.columns, is_middle.alias(output_col)
    )
