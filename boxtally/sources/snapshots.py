"""The snapshot lake: one `release_year=Y/scraped_date=D` partition per scrape of a yearly chart."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct
from pyspark.sql.types import (
    DateType,
    IntegerType,
    StringType,
    StructType,
    TimestampNTZType,
)

from boxtally import limits
from boxtally.operators.joins import splittable_join
from boxtally.sources import files
from boxtally.sources.literals import create_local_df
from boxtally.sources.parquet import (
    HIGH_COMPRESSION_CODEC,
    to_partition_sizes,
    clustered,
    measure_partition_sizes,
    write_table,
)
from boxtally.sources.tables import validate_file_columns, get_table_schema

FOLDER_KEYS = ("release_year", "scraped_date")

# Columns required in every snapshot file, mapped to the headers the scraper writes.
SOURCE_HEADERS = {
    "release_group": "Release Group",
    "worldwide": "Worldwide",
    "domestic": "Domestic",
    "foreign_gross": "Foreign",
}


def folder_pattern(year: int | None = None) -> str:
    """Return the glob for the lake's partition directories, optionally for one release year."""
    return f"release_year={'*' if year is None else year}/scraped_date=*"


def write_snapshot_lake(
    snapshots: DataFrame, out_dir: str, year: int | None = None
) -> str:
    """Overwrite the lake under `out_dir`, or one release year of it, and return the lake's path.

    This is a full overwrite, so scrapes removed from the source are also removed from the lake.
    """
    lake_path = f"{out_dir}/snapshots"
    output_df = snapshots.withColumnsRenamed(SOURCE_HEADERS)
    if year is not None:
        output_df = output_df.filter(col("release_year") == year)
    output_df = _repartition_for_write(output_df)
    if year is None:
        write_table(
            output_df, out_dir, "snapshots", list(FOLDER_KEYS), HIGH_COMPRESSION_CODEC
        )
    else:
        output_df = output_df.drop("release_year")
        write_table(
            output_df,
            lake_path,
            f"release_year={year}",
            "scraped_date",
            HIGH_COMPRESSION_CODEC,
        )
    return lake_path


def read_snapshot_lake(
    spark: SparkSession, root: str, year: int | None = None, check_files: bool = True
) -> DataFrame:
    """Read the lake, or one release year of it, adding a `source_file` column.

    Only files directly inside a partition directory are read, and if `year` is set, other years are
    not listed. An invalid partition date or a file missing a required column raises here, before
    the caller has written anything. Callers that have just written the lake can disable
    `check_files`.
    """
    if not files.exists(spark, root):
        raise FileNotFoundError(f"no snapshot lake at {root}")
    folders = files.list_matching_paths(spark, root, folder_pattern(year))
    for folder in folders:
        _check_folder_date(folder)
    if not folders:
        return create_local_df(
            spark, [], f"{get_table_schema('chart_snapshots')}, source_file string"
        )

    reader = spark.read.schema(_stored_schema()).options(
        basePath=root, pathGlobFilter="*.parquet"
    )
    raw_df = reader.parquet(f"{root}/{folder_pattern(year)}")
    if check_files:
        raw_df = raw_df.filter(
            col("_metadata.file_path").rlike("/scraped_date=[^/]*/[^/]*$")
        )
        validate_file_columns(raw_df, SOURCE_HEADERS.values())
    return raw_df.select(
        *(col(header).alias(column) for column, header in SOURCE_HEADERS.items()),
        *FOLDER_KEYS,
        "landed_at",
        col("_metadata.file_path").alias("source_file"),
    )


def _repartition_for_write(snapshots: DataFrame) -> DataFrame:
    """Repartition snapshots to limit the number of files written per partition.

    Most of a scrape lands in one batch, but a few late rows spread it across the whole input. Each
    partition's largest batch is therefore handled separately, without a shuffle if it is clustered.
    """
    spark = snapshots.sparkSession
    batch_keys = [*FOLDER_KEYS, "landed_at"]
    largest_batch = F.max(struct("row_count", "splits", "landed_at")).alias("largest")
    partition_stats = (
        measure_partition_sizes(snapshots, batch_keys)
        .groupBy(*FOLDER_KEYS)
        .agg(largest_batch, F.sum("row_count").alias("folder_rows"))
        .select(*FOLDER_KEYS, "largest.*", "folder_rows")
        .collect()
    )
    partition_sizes = to_partition_sizes(partition_stats, FOLDER_KEYS)
    if sum(row.folder_rows for row in partition_stats) <= limits.hot_group_rows(spark):
        return clustered(snapshots, FOLDER_KEYS, partition_sizes)
    key_values = ([row[name] for name in batch_keys] for row in partition_stats)
    largest_batches = broadcast(
        create_local_df(spark, key_values, snapshots.select(*batch_keys).schema)
    )
    bulk_df, remaining_df = (
        splittable_join(snapshots, largest_batches, batch_keys, how)
        for how in ("semi", "anti")
    )
    return clustered(bulk_df, FOLDER_KEYS, partition_sizes).union(
        clustered(remaining_df, FOLDER_KEYS)
    )


def _stored_schema() -> StructType:
    schema = StructType()
    for header in SOURCE_HEADERS.values():
        schema.add(header, StringType())
    return (
        schema.add("landed_at", TimestampNTZType())
        .add("release_year", IntegerType())
        .add("scraped_date", DateType())
    )


def _check_folder_date(folder: str) -> None:
    try:
        datetime.strptime(folder.rpartition("=")[2], "%Y-%m-%d")
    except ValueError:
        raise ValueError(f"the snapshot folder {folder} has no readable date") from None
