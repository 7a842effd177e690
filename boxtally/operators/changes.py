"""Change data capture (CDC) from successive full snapshots of a dataset."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, stack, when

from boxtally.workspace import materialize


def version_calendar(rows: DataFrame, group: Sequence[str], version: str) -> DataFrame:
    """Return each group's distinct versions with their `previous` and `following` versions."""
    version_window = Window.partitionBy(*group).orderBy(version)
    return (
        rows.select(*group, version)
        .distinct()
        .withColumn("previous", lag(version).over(version_window))
        .withColumn("following", lead(version).over(version_window))
    )


def changes_between_versions(
    rows: DataFrame,
    group: Sequence[str],
    version: str,
    keys: Sequence[str],
    values: Sequence[str],
    counts: Column | None = None,
) -> DataFrame:
    """Compare each version of a group with the previous version and return the changed keys.

    The result has the group, the later version, `previous`, the keys, the flags `was_present`
    and `is_present`, and `old_<value>` and `new_<value>`. Duplicate keys within a version take the
    maximum of each value column. Rows where the `counts` predicate is false are treated as absent,
    but their version is still compared.

    Each row is expanded into its two version comparisons, and one aggregation aligns the old and
    new values. This takes a single shuffle, with duplicates combined map-side.
    """
    calendar = materialize(version_calendar(rows, group, version), "versions")
    comparable_versions = calendar.filter(coalesce("previous", "following").isNotNull())
    flagged_rows = rows.withColumn("counts", lit(True) if counts is None else counts)
    comparison_rows = (
        flagged_rows.join(comparable_versions, [*group, version])
        .select(
            *group,
            *keys,
            *values,
            "counts",
            stack(
                lit(2),
                *(col("previous"), col(version), lit(True)),
                *(col(version), col("following"), lit(False)),
            ).alias("earlier", "later", "is_new"),
        )
        .filter(col("earlier").isNotNull() & col("later").isNotNull())
    )
    in_old = col("counts") & ~col("is_new")
    in_new = col("counts") & col("is_new")
    aligned_rows = comparison_rows.groupBy(
        *group, col("later").alias(version), col("earlier").alias("previous"), *keys
    ).agg(
        F.max(in_old).alias("was_present"),
        F.max(in_new).alias("is_present"),
        *(F.max(when(in_old, col(value))).alias(f"old_{value}") for value in values),
        *(F.max(when(in_new, col(value))).alias(f"new_{value}") for value in values),
    )
    differences = [
        ~col(f"old_{value}").eqNullSafe(col(f"new_{value}")) for value in values
    ]
    return aligned_rows.filter(
        reduce(or_, differences, col("was_present") != col("is_present"))
    )
