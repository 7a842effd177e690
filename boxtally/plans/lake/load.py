"""Lake load jobs. Each dataset's partitions are written in parallel by a single write."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnull, lit, struct

from boxtally.functions.seasons import season_label
from boxtally.operators.merge import arrived_between
from boxtally.plans.lake import datasets
from boxtally.plans.lake.datasets import (
    ALL_SEASONS,
    CURRENT_SEASON,
    FIRST_SEASON,
    Dataset,
)
from boxtally.registry import job
from boxtally.session import run_concurrently
from boxtally.sources import parquet
from boxtally.sources.literals import create_local_df
from boxtally.sources.tables import read_table, get_table_schema
from boxtally.workspace import resolve_output_folder

INITIAL_LOAD_END = date(2025, 4, 1)


def read_dataset(spark: SparkSession, lake: str, dataset: Dataset) -> DataFrame:
    """Read a dataset from the lake."""
    empty_df = create_local_df(spark, [], get_table_schema(dataset.table))
    schema = datasets.with_partition_keys(empty_df, dataset, ALL_SEASONS).schema
    return parquet.read_partitioned(spark, f"{lake}/{dataset.name}", schema)


def land(
    records: DataFrame,
    dataset: Dataset,
    lake: str,
    seasons: range,
    only_stale: bool = False,
) -> parquet.PartitionSizes:
    """Overwrite each partition present in `records` with its latest fetch and validate row counts.

    Partitions with no input records are left unchanged. With `only_stale`, partitions that already
    contain the complete latest fetch, or a newer one, are also skipped.
    """
    spark = records.sparkSession
    keys = list(dataset.keys)
    keyed_df = datasets.with_partition_keys(records, dataset, seasons)
    latest_fetches = datasets.summarize_latest_fetches(keyed_df, dataset.keys)
    if only_stale:
        stored_fetches = datasets.summarize_latest_fetches(
            read_dataset(spark, lake, dataset), dataset.keys
        )
        fetch_version = struct("fetched_at", "row_count")
        joined_df = latest_fetches.join(
            stored_fetches.select(*keys, fetch_version.alias("held")), keys, "left"
        )
        latest_fetches = joined_df.filter(
            isnull("held") | (col("held") < fetch_version)
        ).drop("held")
    # Safe to collect: at most one row per season and season type.
    fetch_rows = latest_fetches.collect()
    fetches_to_load = broadcast(
        create_local_df(spark, fetch_rows, latest_fetches.schema)
    )
    # Unlike the join, this lower bound is pushed down to the scan, which skips earlier seasons.
    min_season = min((row.season for row in fetch_rows), default=seasons.start)
    latest_records = (
        keyed_df.filter(col("season_year") >= season_label(lit(min_season)))
        .join(fetches_to_load, [*keys, "fetched_at"], "left_semi")
        .select(*keyed_df.columns)
    )
    partition_sizes = parquet.to_partition_sizes(fetch_rows, dataset.keys)
    parquet.replace_partitions_checked(
        latest_records, f"{lake}/{dataset.name}", dataset.keys, partition_sizes
    )
    return partition_sizes


@job
def load_lake(
    spark: SparkSession,
    data_dir: str,
    lake: str,
    full_refresh: bool = False,
    current_season: int = CURRENT_SEASON,
    first_season: int = FIRST_SEASON,
    names: Sequence[str] = tuple(datasets.DATASETS),
    only_stale: bool = False,
    fetched_from: date | None = None,
    fetched_before: date | None = None,
) -> DataFrame:
    """Load the current season of every dataset into the lake, or all seasons on a full refresh.

    `names` selects datasets, `only_stale` skips up-to-date partitions, and `fetched_from` and
    `fetched_before` filter by fetch time. Returns one row per written partition with its
    `rows_loaded` and the total loaded for its dataset (`dataset_rows`).
    """
    selected_datasets = [datasets.get_dataset(name) for name in dict.fromkeys(names)]
    seasons = range(
        first_season if full_refresh else current_season, current_season + 1
    )
    in_fetch_window = arrived_between("fetched_at", fetched_from, fetched_before)

    def load_dataset(dataset: Dataset) -> parquet.PartitionSizes:
        records = read_table(spark, data_dir, dataset.table).filter(in_fetch_window)
        return land(records, dataset, lake, seasons, only_stale)

    return datasets.write_datasets(spark, selected_datasets, load_dataset).select(
        datasets.partition_path().alias("partition_key"),
        *datasets.PARTITION_KEYS,
        col("row_count").alias("rows_loaded"),
        F.sum("row_count").over(Window.partitionBy("dataset")).alias("dataset_rows"),
    )


def summarize_lake_partitions(spark: SparkSession, lake: str) -> DataFrame:
    """Return the `row_count` and `fetched_at` of each partition stored in the lake."""

    def read_fetch_times(dataset: Dataset) -> DataFrame:
        stored_df = read_dataset(spark, lake, dataset)
        return stored_df.select(*datasets.partition_columns(dataset), "fetched_at")

    dfs = run_concurrently(
        spark,
        (partial(read_fetch_times, dataset) for dataset in datasets.DATASETS.values()),
    )
    return (
        reduce(DataFrame.union, dfs)
        .groupBy(*datasets.PARTITION_KEYS)
        .agg(count("*").alias("row_count"), F.max("fetched_at").alias("fetched_at"))
    )


@job
def lake_full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    current_season: int = CURRENT_SEASON,
    first_season: int = FIRST_SEASON,
) -> DataFrame:
    """Load every season of every dataset into the lake and report the row counts.

    Each fetch is a full snapshot of a partition, so only the latest fetch is loaded.
    """
    return load_lake(
        spark, data_dir, _lake_path(spark, out_dir), True, current_season, first_season
    )


@job
def lake_incremental_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    current_season: int = CURRENT_SEASON,
    since: date = INITIAL_LOAD_END,
) -> DataFrame:
    """Backfill the lake from fetches before `since`, then reload the current season from the rest.

    Returns every stored partition, with `reloaded` marking those written by the incremental load.
    """
    lake = _lake_path(spark, out_dir)
    run_load = partial(load_lake, spark, data_dir, lake, current_season=current_season)
    run_load(full_refresh=True, fetched_before=since)
    written_partitions = run_load(fetched_from=since).select("partition_key").collect()
    is_reloaded = datasets.partition_path().isin(
        [row.partition_key for row in written_partitions]
    )
    return summarize_lake_partitions(spark, lake).withColumn("reloaded", is_reloaded)


@job
def lake_catch_up_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload only the lake partitions that are stale relative to the source, and list them.

    Incremental loads miss corrections to past seasons. This job gives the same result as a full
    refresh without rewriting every partition. It is a no-op if the lake is up to date.
    """
    return load_lake(
        spark, data_dir, _lake_path(spark, out_dir), full_refresh=True, only_stale=True
    )


@job
def land_team_game_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load team game logs partitioned by season and season type, and return the stored dataset."""
    return _land_table(spark, data_dir, out_dir, datasets.TEAM_GAME_LOGS)


@job
def land_player_game_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load player game logs partitioned by season and season type, and return the stored dataset."""
    return _land_table(spark, data_dir, out_dir, datasets.PLAYER_GAME_LOGS)


@job
def land_player_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the player index partitioned by season, and return the stored dataset."""
    return _land_table(spark, data_dir, out_dir, datasets.PLAYER_INDEX)


def _land_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, dataset: Dataset
) -> DataFrame:
    lake = _lake_path(spark, out_dir)
    land(read_table(spark, data_dir, dataset.table), dataset, lake, ALL_SEASONS)
    return read_dataset(spark, lake, dataset)


def _lake_path(spark: SparkSession, out_dir: str | None) -> str:
    return f"{resolve_output_folder(spark, out_dir)}/lake"
