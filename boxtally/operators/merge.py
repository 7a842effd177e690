"""Incremental upserts and appends to a plain partitioned Parquet table. Assumes a single writer."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.types import StructType

from boxtally.functions.casts import start_of_day
from boxtally.sources import files, parquet
from boxtally.workspace import materialize

IDS_PER_RANGE = "spark.boxtally.idsPerRange"
MAX_RANGES = 1 << 16

# Names that begin with an underscore are hidden from readers of the table.
_STAGED, _STATE = "_staged", "_merge_state"


def id_range_partition(spark: SparkSession, table_path: str, id_col: str) -> Column:
    """Return the partition expression that buckets IDs into ranges for the table at `table_path`.

    The `IDS_PER_RANGE` setting takes effect when the table is created and is persisted with it.
    Ranges wrap around, so the number of partition directories is bounded for any set of IDs.
    """
    configured_width = spark.conf.get(IDS_PER_RANGE, "1024")
    width = files.read_or_create_text(
        spark, f"{table_path}/_ids_per_range", configured_width
    )
    return pmod(expr(f"{id_col} div {int(width)}"), lit(MAX_RANGES)).cast("int")


def merge_into(
    table_path: str,
    batch: DataFrame,
    partition_col: str,
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert `batch` into the table and return a scan of the affected partitions.

    `combine` reduces both incoming and existing rows to one table row per key. If it is insensitive
    to order and duplicates, so is the merge. `partition_col` must be derived from the key, so that
    rows never change partition and only the batch's partitions are read and rewritten.

    A merge reads the rows it overwrites, so the result is staged first. If the job is interrupted
    while swapping partitions, the next merge starts by retrying the swap.
    """
    spark = batch.sparkSession
    updates = materialize(combine(batch), "delivery")
    if files.read_text(spark, f"{table_path}/{_STATE}") == "staged":
        _swap_in_staged(spark, table_path, updates.schema, partition_col)
    affected_partitions = _partition_folders(updates, partition_col)
    existing = parquet.read_partitions(
        spark, table_path, updates.schema, affected_partitions
    )
    if existing.isEmpty():
        parquet.replace_partitions(updates, table_path, [partition_col])
    else:
        parquet.write_table(combine(existing.unionByName(updates)), table_path, _STAGED)
        files.write_text(spark, f"{table_path}/{_STATE}", "staged")
        _swap_in_staged(spark, table_path, updates.schema, partition_col)
    return parquet.read_partitions(
        spark, table_path, updates.schema, affected_partitions
    )


def append_new_rows(table_path: str, batch: DataFrame, partition_col: str) -> DataFrame:
    """Append the distinct rows of `batch` that are not already in the table.

    Returns a scan of the batch's partitions; no other partition is read. The call is idempotent,
    so retrying it completes an interrupted append.
    """
    spark = batch.sparkSession
    affected_partitions = _partition_folders(batch, partition_col)
    existing = parquet.read_partitions(
        spark, table_path, batch.schema, affected_partitions
    )
    # Deduplicate before the anti join, which would shuffle all copies of a row to one task.
    new_rows = batch.distinct().subtract(existing)
    parquet.clustered(new_rows, [partition_col]).write.parquet(
        table_path, "append", partition_col
    )
    return parquet.read_partitions(spark, table_path, batch.schema, affected_partitions)


def arrived_between(arrival_col: str, start: date | None, end: date | None) -> Column:
    """Return a predicate for arrival times in [`start`, `end`), where None means unbounded."""
    in_range = lit(True)
    if start is not None:
        in_range &= col(arrival_col) >= start_of_day(lit(start))
    if end is not None:
        in_range &= col(arrival_col) < start_of_day(lit(end))
    return in_range


def split_into_deliveries(
    rows: DataFrame, arrival_col: str, cutoffs: Sequence[date]
) -> Iterator[DataFrame]:
    """Split rows by arrival time at `cutoffs`, yielding `len(cutoffs) + 1` batches."""
    for start, end in zip([None, *cutoffs], [*cutoffs, None], strict=True):
        yield rows.filter(arrived_between(arrival_col, start, end))


def _partition_folders(rows: DataFrame, partition_col: str) -> Collection[str]:
    partition_counts = parquet.count_rows_by_partition(rows, [partition_col])
    return {
        parquet.partition_folder([partition_col], values) for values in partition_counts
    }


def _swap_in_staged(
    spark: SparkSession, table_path: str, schema: StructType, partition_col: str
) -> None:
    staged = spark.read.schema(schema).parquet(f"{table_path}/{_STAGED}/*.parquet")
    parquet.replace_partitions(staged, table_path, [partition_col])
    files.write_text(spark, f"{table_path}/{_STATE}", "merged")
    parquet.write_table(staged.limit(0), table_path, _STAGED, partition_col)
