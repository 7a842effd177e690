"""Read and write plain Parquet tables, optionally with Hive-style `key=value` partitioning."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id
from pyspark.sql.types import StructType

from boxtally import limits
from boxtally.functions.text import quoted
from boxtally.sources import files
from boxtally.sources.literals import create_local_df

log = logging.getLogger(__name__)

# Files with this many rows are large enough that compacting them is not worth a shuffle.
ROWS_PER_FILE = 1_000_000

# Codec for tables with one row per chart line. Other tables use the session default, because Spark
# picks broadcast joins by file size and would underestimate a highly compressed table.
HIGH_COMPRESSION_CODEC = "zstd"

# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionSize(NamedTuple):
    """A partition's row count and the number of input splits it spans."""

    row_count: int
    splits: int


# A table's partition sizes, keyed by partition values.
PartitionSizes = dict[tuple, PartitionSize]


class RowCountError(RuntimeError):
    """Raised when the stored row count does not match the expected count."""


def write_table(
    rows: DataFrame,
    out_dir: str,
    name: str,
    partition_by: str | list[str] | None = None,
    compression: str | None = None,
) -> None:
    """Overwrite the table `name` under `out_dir`.

    Use for tables that a rerun rebuilds: an interrupted write leaves the table empty until then.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(
        f"{out_dir}/{name}", partitionBy=partition_by, compression=compression
    )


def save_table(
    rows: DataFrame, out_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write the table with `write_table` and read it back."""
    write_table(rows, out_dir, name, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{out_dir}/{name}")


def save_named_table(
    rows: DataFrame, out_dir: str, name: str, catalog_table: str
) -> DataFrame:
    """Like `save_table`, but register the table as `catalog_table` and read it back by name."""
    # Qualify the path, or the catalog would resolve a relative one against the warehouse directory.
    filesystem, path = files.resolve_hadoop_path(rows.sparkSession, f"{out_dir}/{name}")
    writer = rows.write.option("compression", HIGH_COMPRESSION_CODEC)
    writer.saveAsTable(
        catalog_table, "parquet", "overwrite", path=str(filesystem.makeQualified(path))
    )
    return rows.sparkSession.table(catalog_table)


def measure_partition_sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows and input splits for each value of `keys`, scanning only those columns."""
    return (
        rows.groupBy(*keys, spark_partition_id())
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("row_count"), count("*").alias("splits"))
    )


def to_partition_sizes(size_rows: Iterable[Row], keys: Sequence[str]) -> PartitionSizes:
    return {
        tuple(row[key] for key in keys): PartitionSize(row.row_count, row.splits)
        for row in size_rows
    }


def collect_partition_sizes(rows: DataFrame, keys: Sequence[str]) -> PartitionSizes:
    """Collect partition sizes to the driver. The partition count is bounded by seasons or dates."""
    return to_partition_sizes(measure_partition_sizes(rows, keys).collect(), keys)


def count_rows_by_partition(rows: DataFrame, keys: Sequence[str]) -> dict[tuple, int]:
    """Count the rows in each partition. On a stored table this reads only the Parquet footers."""
    return {tuple(row[:-1]): row[-1] for row in rows.groupBy(*keys).count().collect()}


def clustered(
    rows: DataFrame, keys: Sequence[str], partition_sizes: PartitionSizes | None = None
) -> DataFrame:
    """Distribute rows for a partitioned write: one file per small partition, many per skewed one.

    A rebalance shuffle works for any input. Known `partition_sizes` enable two cheaper strategies.
    """
    if partition_sizes:
        spark = rows.sparkSession
        row_counts, splits = zip(*partition_sizes.values(), strict=True)
        if sum(row_counts) <= limits.hot_group_rows(spark):
            # Opening files dominates the cost, and a rebalance would leave that to a few tasks.
            return rows.repartition(spark.sparkContext.defaultParallelism, *keys)
        if sum(splits) <= 2 * len(partition_sizes) + sum(row_counts) / ROWS_PER_FILE:
            # Already clustered by key, as full fetches and scrapes are, so skip the shuffle.
            return rows
    return rows.hint("rebalance", *keys)


def replace_partitions(
    rows: DataFrame,
    root: str,
    keys: Sequence[str],
    partition_sizes: PartitionSizes | None = None,
) -> None:
    """Overwrite the partitions present in `rows`, leaving all other partitions untouched.

    Spark stages the new files and commits them once every task has succeeded. An interrupted write
    can leave a target partition stale or missing, but never duplicated, and a rerun repairs it.
    """
    (
        clustered(rows, keys, partition_sizes)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(root)
    )


def replace_partitions_checked(
    rows: DataFrame, root: str, keys: Sequence[str], expected_sizes: PartitionSizes
) -> None:
    """Run `replace_partitions`, then validate the stored row counts against `expected_sizes`."""
    if expected_sizes:
        replace_partitions(rows, root, keys, expected_sizes)
        check_row_counts(rows, root, keys, expected_sizes)


def check_row_counts(
    rows: DataFrame, root: str, keys: Sequence[str], expected_sizes: PartitionSizes
) -> None:
    """Raise `RowCountError` unless the written partitions' row counts match `expected_sizes`."""
    if not expected_sizes:
        return
    # List only the directories that were written to, regardless of the table's size.
    written_paths = {f"{root}/{keys[0]}={partition[0]}" for partition in expected_sizes}
    written_df = (
        rows.sparkSession.read.schema(rows.schema)
        .option("basePath", root)
        .parquet(*written_paths)
    )
    actual_counts = count_rows_by_partition(written_df, keys)
    mismatches = {
        partition: (size.row_count, actual_counts.get(partition, 0))
        for partition, size in expected_sizes.items()
        if actual_counts.get(partition) != size.row_count
    }
    if mismatches:
        raise RowCountError(
            f"{root}: delivered and stored row counts differ: {mismatches}"
        )
    total = sum(actual_counts[partition] for partition in expected_sizes)
    log.info("%s: stored %d rows in %d partitions", root, total, len(expected_sizes))


def read_partitioned(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read a partitioned table in `schema` column order. A missing table reads as empty."""
    if not files.exists(spark, root):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(root).select(*map(quoted, schema.names))


def read_partitions(
    spark: SparkSession, root: str, schema: StructType, folders: Collection[str]
) -> DataFrame:
    """Read the given partition `folders`, skipping missing ones. No other directory is listed."""
    paths = [
        path for folder in folders if files.exists(spark, path := f"{root}/{folder}")
    ]
    if not paths:
        return create_local_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", root)
        .parquet(*paths)
        .select(*schema.names)
    )


def partition_folder(keys: Sequence[str], values: Sequence) -> str:
    """A partition's path below its table, such as 'season=1999/season_type=playoffs'."""
    names = (_NULL_PARTITION if value is None else value for value in values)
    return "/".join(f"{key}={name}" for key, name in zip(keys, names, strict=True))
