"""Migrate a lake from the legacy file-per-partition layout to Hive-style partition directories.

The legacy layout encodes the last partition key in the file name, e.g.
`teamgamelogs/season=1999/season_type=playoffs.parquet`. Partition discovery ignores file names,
so engines cannot prune on that key, and each partition is limited to a single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, regexp_extract

from boxtally.plans.lake.datasets import (
    DATASETS,
    Dataset,
    partition_path,
    write_datasets,
)
from boxtally.registry import job
from boxtally.sources import parquet
from boxtally.sources.drifting import group_partitions_by_schema


def read_legacy_layout(
    spark: SparkSession, old_lake: str, dataset: Dataset
) -> list[DataFrame]:
    """Read a legacy dataset as one DataFrame per schema, parsing partition keys from file paths.

    Stored columns that collide with a partition key are renamed to `source_<name>`.
    """
    path_regex = (
        "/".join(f"{key}=([^/]*)" for key in dataset.keys) + r"\.parquet(/[^/]*)?$"
    )
    key_columns = {
        key: regexp_extract("_metadata.file_path", path_regex, group_index)
        for group_index, key in enumerate(dataset.keys, start=1)
    }
    key_columns["season"] = key_columns["season"].cast("int")

    path_glob = "/".join(
        [old_lake, dataset.name, *(f"{key}=*" for key in dataset.keys)]
    )
    return [
        spark.read.schema(schema)
        .parquet(*paths, recursiveFileLookup=True)
        .toDF(
            *(
                f"source_{name}" if name.lower() in key_columns else name
                for name in schema.names
            )
        )
        .withColumns(key_columns)
        for schema, paths in group_partitions_by_schema(spark, f"{path_glob}.parquet")
    ]


@job
def migrate_lake(spark: SparkSession, old_lake: str, new_lake: str) -> DataFrame:
    """Copy a legacy lake into Hive-style partition directories and validate row counts.

    The source lake is not modified, and each partition keeps its own schema. Returns the old and
    new path of each partition.
    """

    def migrate_dataset(dataset: Dataset) -> parquet.PartitionSizes:
        root = f"{new_lake}/{dataset.name}"
        migrated_sizes = {}
        for source_df in read_legacy_layout(spark, old_lake, dataset):
            source_sizes = parquet.collect_partition_sizes(source_df, dataset.keys)
            parquet.replace_partitions_checked(
                source_df, root, dataset.keys, source_sizes
            )
            migrated_sizes |= source_sizes
        return migrated_sizes

    return write_datasets(spark, list(DATASETS.values()), migrate_dataset).select(
        concat(partition_path(), lit(".parquet")).alias("old_path"),
        partition_path().alias("new_path"),
        "*",
    )
