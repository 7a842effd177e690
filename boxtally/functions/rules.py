"""Named row-level checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, when


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true. Null is treated as false."""
    return concat(
        *(
            when(condition, array(lit(name))).otherwise(array())
            for name, condition in conditions.items()
        )
    )
