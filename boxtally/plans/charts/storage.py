"""Snapshot lake maintenance: provenance, schema drift and compaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    col,
    collect_set,
    count_distinct,
    flatten,
    input_file_name,
    lit,
    regexp_extract,
    sort_array,
    substring_index,
    trunc,
)

from boxtally.functions.casts import start_of_day
from boxtally.plans.charts.gross import SCRAPE_KEY, read_snapshots
from boxtally.registry import job
from boxtally.sources import parquet
from boxtally.sources.footers import read_footers
from boxtally.sources.snapshots import (
    SOURCE_HEADERS,
    folder_pattern,
    read_snapshot_lake,
    write_snapshot_lake,
)
from boxtally.workspace import resolve_output_folder

MONTH_PARTITION_KEYS = ["release_year", "scrape_month"]
MONTHLY_LAKE = "snapshots_by_month"


def with_provenance(snapshots: DataFrame) -> DataFrame:
    """Add each lake row's source partition folder and its partition keys in the mart's format."""
    folder = substring_index(substring_index("source_file", "/", -3), "/", 2)
    return snapshots.select(
        *SOURCE_HEADERS,
        *SCRAPE_KEY,
        folder.alias("folder"),
        col("release_year").cast("string").alias("year_part"),
        start_of_day(col("scraped_date")).alias("loaded_date"),
    )


@job
def check_snapshot_folders(
    spark: SparkSession,
    lake: str,
    required: Sequence[str] = tuple(SOURCE_HEADERS.values()),
) -> DataFrame:
    """Check each scrape partition for missing or extra columns, reading only Parquet footers.

    A column is reported as missing if any file in the partition lacks it.
    """
    required_columns = lit(list(required))

    def extract_partition_value(name: str) -> Column:
        return regexp_extract("path", f".*/{name}=([^/]*)/", 1)

    def concat_distinct_names(columns: Column) -> Column:
        return array_join(
            sort_array(array_distinct(flatten(collect_set(columns)))), ","
        )

    return (
        read_footers(spark, f"{lake}/{folder_pattern()}/*.parquet")
        .groupBy(
            extract_partition_value("release_year")
            .try_cast("int")
            .alias("release_year"),
            extract_partition_value("scraped_date")
            .try_cast("date")
            .alias("scraped_date"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            concat_distinct_names(array_except(required_columns, "columns")).alias(
                "missing_columns"
            ),
            concat_distinct_names(array_except("columns", required_columns)).alias(
                "extra_columns"
            ),
        )
        .withColumn("usable", col("missing_columns") == "")
    )


@job
def compact_by_month(spark: SparkSession, lake: str, out_dir: str) -> DataFrame:
    """Compact daily partitions into monthly ones, validate row counts and read the result back.

    The output, `snapshots_by_month` under `out_dir`, is fully overwritten. The daily lake is never
    modified, so an interrupted run cannot lose data.
    """
    snapshots = (
        read_snapshot_lake(spark, lake)
        .drop("source_file")
        .withColumn("scrape_month", trunc("scraped_date", "month"))
    )
    partition_sizes = parquet.collect_partition_sizes(snapshots, MONTH_PARTITION_KEYS)
    parquet.write_table(
        parquet.clustered(snapshots, MONTH_PARTITION_KEYS, partition_sizes),
        out_dir,
        MONTHLY_LAKE,
        MONTH_PARTITION_KEYS,
    )
    parquet.check_row_counts(
        snapshots, f"{out_dir}/{MONTHLY_LAKE}", MONTH_PARTITION_KEYS, partition_sizes
    )
    return parquet.read_partitioned(
        spark, f"{out_dir}/{MONTHLY_LAKE}", snapshots.schema
    )


def summarize_monthly_partitions(compacted: DataFrame) -> DataFrame:
    """Count the rows, days, titles and files in each partition of a compacted lake."""
    partition_stats = (
        compacted.withColumn("file", input_file_name())
        .groupBy(*MONTH_PARTITION_KEYS, "scraped_date", "file")
        .count()
        .groupBy(*MONTH_PARTITION_KEYS)
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("scraped_date").alias("day_count"),
            count_distinct("file").alias("file_count"),
        )
    )
    title_counts = compacted.groupBy(*MONTH_PARTITION_KEYS).agg(
        count_distinct("release_group").alias("title_count")
    )
    return partition_stats.join(title_counts, MONTH_PARTITION_KEYS).select(
        *MONTH_PARTITION_KEYS, "row_count", "day_count", "title_count", "file_count"
    )


@job
def snapshot_lake_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the snapshots to the lake and read them back with their partition folder and keys."""
    lake = write_snapshot_lake(
        read_snapshots(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    return with_provenance(read_snapshot_lake(spark, lake, check_files=False))


@job
def snapshot_lake_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the snapshots to daily partitions, compact them by month and summarise the result.

    Small files cost more to open than to read. Every row is kept, with its scrape date as a column.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    lake = write_snapshot_lake(read_snapshots(spark, data_dir), out_dir)
    return summarize_monthly_partitions(compact_by_month(spark, lake, out_dir))
