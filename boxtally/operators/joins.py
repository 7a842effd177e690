"""Joins structured so that adaptive query execution (AQE) can split skewed partitions.

AQE only optimizes a skewed join when both sides come directly from a shuffle, and it only splits
the left side of a left join. A plain `join` often fails the first condition, because Spark skips
the shuffle for a side that was just aggregated by the join keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from boxtally.workspace import materialize


def splittable_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on `keys`.

    Null-safe join keys hash differently from aggregation keys, which forces both sides to shuffle.
    """
    aliases = {key: f"other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def left_join(
    rows: DataFrame, other: DataFrame, join_key: str, other_is_skewed: bool
) -> DataFrame:
    """Left join, computing matched and unmatched rows separately if `other` is skewed."""
    if not other_is_skewed:
        return splittable_join(rows, other, [join_key], "left")
    rows = rows if rows.isStreaming else materialize(rows, "joining")
    unmatched = splittable_join(
        rows, other.select(join_key).distinct(), [join_key], "anti"
    )
    return splittable_join(rows, other, [join_key]).unionByName(
        unmatched, allowMissingColumns=True
    )
