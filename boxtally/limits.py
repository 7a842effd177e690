"""Size thresholds at which a job switches from its default plan to one for very large groups.

All are Spark config settings. They affect the execution plan but never the result.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

HOT_GROUP_ROWS = "spark.boxtally.hotGroupRows"
TASK_ROWS = "spark.boxtally.taskRows"


def hot_group_rows(spark: SparkSession) -> int:
    """Return the largest group size that is faster to sort or write in one task than to split."""
    return int(spark.conf.get(HOT_GROUP_ROWS, "500000"))


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows that a Python task may hold in memory at once."""
    return int(spark.conf.get(TASK_ROWS, "2000000"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
