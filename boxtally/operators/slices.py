"""Skew-resistant ordered windows that distribute a hot group across tasks.

`Window.partitionBy(group)` sorts each group in a single task, so one hot group can bottleneck the
job. For skewed data, rows are instead range-partitioned into slices of equal size. Window functions
then run within each slice, and the state they need from preceding slices is carried over from one
summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    greatest,
    lag,
    lit,
    max_by,
    row_number,
    size,
    spark_partition_id,
    zeroifnull,
)

from boxtally.workspace import materialize


def preceding_frame(window: WindowSpec, rows: int | None = None) -> WindowSpec:
    """Return a frame of all rows preceding the current row, or only the last `rows` of them."""
    return window.rowsBetween(-rows if rows else Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding each row.

    `over_earlier` aggregates a column over a window's preceding rows. `merge` combines the partial
    aggregates of two row ranges, either of which may be null if its range is empty.
    """

    value: Column
    over_earlier: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Return a running sum of the preceding values, which is 0 if there are none."""
    return RunningAggregate(
        value,
        lambda column, window: zeroifnull(F.sum(column).over(preceding_frame(window))),
        lambda left, right: zeroifnull(left) + zeroifnull(right),
    )


def least(value: Column) -> RunningAggregate:
    """Return a running minimum of the preceding values."""
    return RunningAggregate(
        value,
        lambda column, window: F.min(column).over(preceding_frame(window)),
        F.least,
    )


def previous(value: Column) -> RunningAggregate:
    """Return an aggregate that lags `value` by one row. `value` must not be null."""
    return RunningAggregate(
        value,
        lambda column, window: lag(column).over(window),
        lambda left, right: coalesce(right, left),
    )


def recent(value: Column, n: int) -> RunningAggregate:
    """Return an aggregate that collects the preceding `n` values, including nulls, in an array."""

    def take_last(values: Column) -> Column:
        return F.slice(values, greatest(size(values) - n + 1, lit(1)), n)

    return RunningAggregate(
        array(value),
        lambda column, window: take_last(
            flatten(collect_list(column).over(preceding_frame(window, n)))
        ),
        lambda left, right: coalesce(take_last(concat(left, right)), right),
    )


class SlicedWindow:
    """A window partitioned by `group` and sorted by `order_by`.

    Uses plain Spark windows unless `sliced`. `order_by` must be unique within a group, and the
    group columns must not be null. With no group columns, the whole table is a single group.
    """

    def __init__(
        self, group: Sequence[str], order_by: Sequence[str | Column], sliced: bool
    ) -> None:
        self.group = list(group) or ["whole"]
        self.sliced = sliced
        self.keys = [*self.group, "slice"] if sliced else self.group
        self.inside = Window.partitionBy(*self.keys).orderBy(*order_by)
        self.across = Window.partitionBy(*self.group).orderBy("slice")
        self._sort_key = [*group, *order_by]

    def cut(self, rows: DataFrame) -> DataFrame:
        """Assign each row to a slice."""
        if self.group == ["whole"]:
            rows = rows.withColumn("whole", lit(True))
        if not self.sliced:
            return rows
        return rows.repartitionByRange(*self._sort_key).withColumn(
            "slice", spark_partition_id()
        )

    def with_earlier(
        self, rows: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add one column per running aggregate. `rows` must have been passed through `cut`."""
        aggregated = rows.withColumns(
            {
                name: agg.over_earlier(agg.value, self.inside)
                for name, agg in aggregates.items()
            }
        )
        if not self.sliced:
            return aggregated
        summary, carry_exprs, merged = {}, {}, {}
        for name, agg in aggregates.items():
            summary[name] = max_by(agg.merge(col(name), agg.value), "place_in_slice")
            carry_exprs[f"carried_{name}"] = agg.over_earlier(col(name), self.across)
            merged[name] = agg.merge(col(f"carried_{name}"), col(name))
        numbered = aggregated.withColumn(
            "place_in_slice", row_number().over(self.inside)
        )
        return (
            self.carry_in(numbered, summary, carry_exprs)
            .withColumns(merged)
            .select(*aggregated.columns)
        )

    def with_count_up_to(
        self, rows: DataFrame, day_col: str, offset: int, output_col: str
    ) -> DataFrame:
        """Add the count of rows in the group whose `day_col` is at most this row's plus `offset`."""
        by_day = Window.partitionBy(*self.group).orderBy(day_col)
        frame = by_day.rangeBetween(Window.unboundedPreceding, offset)
        if not self.sliced:
            return rows.withColumn(output_col, count("*").over(frame))
        daily_counts = rows.groupBy(*self.group, day_col).agg(
            count("*").alias(output_col)
        )
        running_counts = daily_counts.withColumn(
            output_col, zeroifnull(F.sum(output_col).over(frame))
        )
        return rows.join(running_counts, [*self.group, day_col])

    def carry_in(
        self,
        rows: DataFrame,
        summary: Mapping[str, Column],
        carry_exprs: Mapping[str, Column],
    ) -> DataFrame:
        """Aggregate each slice with `summary` and join the `carry_exprs` columns back to its rows.

        `carry_exprs` are window expressions over `across` that may reference the summary columns
        and each other. They are null in a group's first slice, so the broadcast side has at most
        one row per range partition.
        """
        # Range bounds vary between executions, so both join sides must read the same stored rows.
        rows = materialize(rows, "slices")
        slices = rows.groupBy(*self.keys).agg(
            *(summary[name].alias(name) for name in summary)
        )
        for name, expr in carry_exprs.items():
            slices = slices.withColumn(name, expr)
        flagged = slices.withColumn("continues", row_number().over(self.across) > 1)
        carry_over = flagged.filter("continues").select(*self.keys, *carry_exprs)
        return rows.join(broadcast(carry_over), self.keys, "left")
