"""Lake dataset definitions and partitioning helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count, lit, max_by

from boxtally.functions.seasons import (
    SEASON_TYPE_FOLDERS,
    season_start_year,
    season_label,
    season_type_folder,
)
from boxtally.session import run_concurrently
from boxtally.sources.literals import create_local_df
from boxtally.sources.parquet import PartitionSizes, measure_partition_sizes

FIRST_SEASON = 1946
CURRENT_SEASON = 2024
ALL_SEASONS = range(FIRST_SEASON, CURRENT_SEASON + 1)

# Columns that identify a partition in lake-wide reports.
PARTITION_KEYS = ["dataset", "season", "season_type"]
PARTITION_SCHEMA = "dataset string, season int, season_type string"


@dataclass(frozen=True)
class Dataset:
    """A lake dataset: its root directory name, raw source table and partition keys."""

    name: str
    table: str
    keys: tuple[str, ...]


TEAM_GAME_LOGS = Dataset("teamgamelogs", "team_game_logs", ("season", "season_type"))
PLAYER_GAME_LOGS = Dataset(
    "playergamelogs", "player_game_logs", ("season", "season_type")
)
PLAYER_INDEX = Dataset("playerindex", "player_index", ("season",))

DATASETS = {
    dataset.name: dataset
    for dataset in (TEAM_GAME_LOGS, PLAYER_GAME_LOGS, PLAYER_INDEX)
}


def get_dataset(name: str) -> Dataset:
    if name not in DATASETS:
        raise ValueError(f"there is no dataset {name!r}; the lake has {list(DATASETS)}")
    return DATASETS[name]


def with_partition_keys(
    records: DataFrame, dataset: Dataset, seasons: range
) -> DataFrame:
    """Filter to records with valid partition values in `seasons` and put the partition keys first.

    `seasons` must be a contiguous range.
    """
    label = col("season_year")
    # The label range is pushed down to the scan, which skips row groups from other seasons.
    first_label = season_label(lit(seasons.start))
    last_label = season_label(lit(seasons.stop - 1))
    keyed_df = records.filter(label.between(first_label, last_label)).withColumn(
        "season", season_start_year(label)
    )
    keyed_df = keyed_df.filter(label == season_label(col("season")))
    if "season_type" in dataset.keys:
        keyed_df = keyed_df.filter(
            col("season_type").isin(*SEASON_TYPE_FOLDERS)
        ).withColumn("season_type", season_type_folder(col("season_type")))
    data_columns = [name for name in records.columns if name not in dataset.keys]
    return keyed_df.select(*dataset.keys, *data_columns)


def summarize_latest_fetches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each partition's fetch count, plus the timestamp and size of its latest fetch."""
    return (
        measure_partition_sizes(df, [*keys, "fetched_at"])
        .groupBy(*keys)
        .agg(
            count("*").alias("fetches"),
            F.max("fetched_at").alias("fetched_at"),
            *(
                max_by(name, "fetched_at").alias(name)
                for name in ("row_count", "splits")
            ),
        )
    )


def partition_columns(dataset: Dataset) -> list[Column]:
    """Return the `PARTITION_KEYS` column expressions for a dataset."""
    season_type = col("season_type") if "season_type" in dataset.keys else lit(None)
    return [
        lit(dataset.name).alias("dataset"),
        col("season"),
        season_type.cast("string").alias("season_type"),
    ]


def partition_path() -> Column:
    """The folder of a `PARTITION`, like 'playerindex/season=1999'."""
    segments = (
        concat(lit(f"{key}="), col(key).cast("string"))
        for key in ("season", "season_type")
    )
    return concat_ws("/", "dataset", *segments)


def write_datasets(
    spark: SparkSession,
    datasets: Sequence[Dataset],
    write_fn: Callable[[Dataset], PartitionSizes],
) -> DataFrame:
    """Write datasets concurrently and return the `row_count` of each written partition."""
    write_results = run_concurrently(
        spark, (partial(write_fn, dataset) for dataset in datasets)
    )
    rows = (
        (dataset.name, season, season_type[0] if season_type else None, size.row_count)
        for dataset, partition_sizes in zip(datasets, write_results, strict=True)
        for (season, *season_type), size in partition_sizes.items()
    )
    return create_local_df(spark, rows, f"{PARTITION_SCHEMA}, row_count bigint")
