"""Compare the partitions expected by a full refresh with those fetched from the stats service."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boxtally.functions.seasons import SEASON_TYPE_FOLDERS, season_label
from boxtally.plans.lake import datasets
from boxtally.plans.lake.datasets import CURRENT_SEASON, DATASETS, FIRST_SEASON
from boxtally.registry import job
from boxtally.sources.literals import create_local_df
from boxtally.sources.tables import read_table


def list_expected_partitions(spark: SparkSession, seasons: range) -> DataFrame:
    """List every dataset's expected partitions for `seasons`, including those with no records."""
    season_types = SEASON_TYPE_FOLDERS.values()
    expected_partitions = (
        (dataset.name, season, season_type)
        for dataset in DATASETS.values()
        for season in seasons
        for season_type in (season_types if "season_type" in dataset.keys else [None])
    )
    return create_local_df(
        spark, expected_partitions, datasets.PARTITION_SCHEMA
    ).select(
        datasets.partition_path().alias("partition_key"),
        "dataset",
        "season",
        season_label(col("season")).alias("season_label"),
        "season_type",
    )


@job
def lake_partition_manifest(
    spark: SparkSession,
    data_dir: str,
    current_season: int = CURRENT_SEASON,
    first_season: int = FIRST_SEASON,
) -> DataFrame:
    """List every partition expected by a full refresh, with its fetch statistics.

    Partitions with no source data yet are listed with zero fetches to expose coverage gaps.
    """
    seasons = range(first_season, current_season + 1)
    source_dfs = (
        datasets.with_partition_keys(
            read_table(spark, data_dir, dataset.table), dataset, seasons
        ).select(*datasets.partition_columns(dataset), "fetched_at")
        for dataset in DATASETS.values()
    )
    fetch_stats = datasets.summarize_latest_fetches(
        reduce(DataFrame.union, source_dfs), datasets.PARTITION_KEYS
    ).select(
        datasets.partition_path().alias("partition_key"),
        "fetches",
        col("fetched_at").alias("last_fetched_at"),
        "row_count",
    )
    manifest = list_expected_partitions(spark, seasons).join(
        fetch_stats, "partition_key", "left"
    )
    return manifest.fillna(0, ["fetches", "row_count"])
