"""Streaming jobs for basketball game logs. Fetches may span batches and arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from boxtally.functions.seasons import venue
from boxtally.operators.merge import append_new_rows, id_range_partition, merge_into
from boxtally.operators.ranking import newest
from boxtally.plans.basketball.logs import (
    MAIN_COUNTS,
    PLAYER_LINE_KEY,
    PLAYER_SEASON_KEY,
    in_regular_season,
)
from boxtally.plans.lake import datasets
from boxtally.registry import job
from boxtally.sources import parquet
from boxtally.sources.literals import create_local_df
from boxtally.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    create_empty_batch,
)
from boxtally.workspace import materialize, resolve_output_folder

GAME_FETCH_KEYS = ["game_id", "fetched_at"]


def land_newest_fetches(
    root: str, keys: Sequence[str], batch: DataFrame, batch_id: int
) -> None:
    """Overwrite each partition with a newer fetch, or append more rows from the stored fetch.

    Rows from older fetches are dropped. Each row records its batch ID in the `batch` column, so a
    replayed batch appends only the rows that its first attempt did not write.
    """
    spark = batch.sparkSession
    batch_df = batch.withColumn("batch", lit(batch_id).cast("bigint"))
    fetches_df = datasets.summarize_latest_fetches(batch, keys)
    # Both collects return at most one row per season and season type.
    incoming_fetches = {row[: len(keys)]: row for row in fetches_df.collect()}
    partition_dirs = [
        parquet.partition_folder(keys, partition) for partition in incoming_fetches
    ]
    stored_df = parquet.read_partitions(spark, root, batch_df.schema, partition_dirs)
    stored_fetches = stored_df.groupBy(*keys).agg(
        F.max("fetched_at").alias("at"), F.max("batch").alias("batch")
    )
    stored_fetches = {row[: len(keys)]: row for row in stored_fetches.collect()}

    def filter_to_fetches(fetches: list[Row]) -> DataFrame:
        selected_df = broadcast(create_local_df(spark, fetches, fetches_df.schema))
        return batch_df.join(selected_df, [*keys, "fetched_at"], "left_semi").select(
            *batch_df.columns
        )

    fetch_pairs = [
        (row, stored_fetches.get(partition))
        for partition, row in incoming_fetches.items()
    ]
    to_overwrite = [
        row for row, stored in fetch_pairs if not stored or row.fetched_at > stored.at
    ]
    to_append = [
        row for row, stored in fetch_pairs if stored and row.fetched_at == stored.at
    ]
    if to_append:
        append_df = filter_to_fetches(to_append)
        if any(row.batch == batch_id for row in stored_fetches.values()):
            append_df = append_df.exceptAll(stored_df.filter(col("batch") == batch_id))
        parquet.clustered(append_df, keys).write.parquet(root, "append", list(keys))
    if to_overwrite:
        parquet.replace_partitions(
            filter_to_fetches(to_overwrite),
            root,
            keys,
            parquet.to_partition_sizes(to_overwrite, keys),
        )


def pair_new_sides(out_dir: str, batch: DataFrame, _: int) -> None:
    """Store a batch's new team logs and append the home/away pairs that they complete.

    Both tables are partitioned by game ID range, and only the batch's partitions are read.
    """
    team_logs_df = append_new_rows(f"{out_dir}/game_sides", batch, "game_range")
    pairs_df = _join_home_and_away(
        team_logs_df.join(
            batch.select(*GAME_FETCH_KEYS).distinct(), GAME_FETCH_KEYS, "semi"
        )
    )
    append_new_rows(
        f"{out_dir}/game_pairs", materialize(pairs_df, "pairs"), "game_range"
    )


def update_player_totals(out_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Upsert a batch of player logs and recompute totals for the affected players.

    Logs are partitioned by game ID range. Each player has one subtotal per game range, partitioned
    by player ID range, so totals are updated without reading logs outside the batch's partitions.
    """
    get_latest_logs = partial(newest, keys=PLAYER_LINE_KEY)
    subtotal_keys = ["player_id", "game_range"]
    logs_df = merge_into(
        f"{out_dir}/totalled_lines", batch, "game_range", get_latest_logs
    )
    updates_df = _compute_subtotals(
        logs_df.join(batch.select(*subtotal_keys).distinct(), subtotal_keys, "semi"),
        batch_id,
    )
    get_latest_subtotals = partial(newest, keys=subtotal_keys, version="batch")
    subtotals_df = merge_into(
        f"{out_dir}/subtotals", updates_df, "player_range", get_latest_subtotals
    )
    parquet.replace_partitions(
        _merge_subtotals(subtotals_df), f"{out_dir}/player_totals", ["player_range"]
    )


@job
def stream_lake_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Stream player game logs into the lake so that each partition converges to its latest fetch.

    Returns summary statistics for each partition.
    """
    dataset = datasets.PLAYER_GAME_LOGS
    root = f"{resolve_output_folder(spark, out_dir)}/streamed_lake/{dataset.name}"
    logs_df = pace.follow(spark, data_dir, dataset.table)
    keyed_df = datasets.with_partition_keys(logs_df, dataset, datasets.ALL_SEASONS)
    pace.feed(keyed_df, partial(land_newest_fetches, root, dataset.keys), root)
    return (
        parquet.read_partitioned(spark, root, keyed_df.schema)
        .groupBy(*dataset.keys)
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            count("*").alias("row_count"),
            count_distinct("player_id").alias("players"),
            F.sum("pts").alias("total_pts"),
        )
    )


@job
def stream_game_pairing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append a game result as soon as both its home and away team logs have arrived.

    Logs are joined within a fetch, so a game that is fetched twice appears twice.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    root = f"{out_dir}/game_pairs"
    team_logs_df = pace.follow(spark, data_dir, "team_game_logs").select(
        *GAME_FETCH_KEYS,
        "team_id",
        "game_date",
        "pts",
        venue(col("matchup")).alias("venue"),
        id_range_partition(spark, root, "game_id").alias("game_range"),
    )
    known_venue_df = team_logs_df.filter(col("venue") != "unknown")
    pace.feed(known_venue_df, partial(pair_new_sides, out_dir), root)
    pairs_df = parquet.read_partitioned(
        spark, root, _join_home_and_away(create_empty_batch(known_venue_df)).schema
    )
    return pairs_df.drop("game_range")


@job
def stream_player_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Incrementally update players' regular-season totals without double-counting corrections."""
    out_dir = resolve_output_folder(spark, out_dir)
    root = f"{out_dir}/player_totals"
    logs_df = (
        pace.follow(spark, data_dir, "player_game_logs")
        .select(
            *PLAYER_LINE_KEY, "season_year", "season_type", *MAIN_COUNTS, "fetched_at"
        )
        .withColumn("game_range", id_range_partition(spark, root, "game_id"))
        .withColumn("player_range", id_range_partition(spark, root, "player_id"))
    )
    pace.feed(logs_df, partial(update_player_totals, out_dir), root)
    totals_df = parquet.read_partitioned(
        spark,
        root,
        _merge_subtotals(_compute_subtotals(create_empty_batch(logs_df), 0)).schema,
    )
    return totals_df.filter(col("games") > 0).drop("player_range")


def _compute_subtotals(logs_df: DataFrame, batch_id: int) -> DataFrame:
    """Return one row per player and game range, with per-season sums in the `seasons` array.

    Seasons with no regular-season games are kept with a game count of zero, so that they overwrite
    subtotals invalidated by a correction.
    """
    sum_exprs = [
        F.sum(when(in_regular_season(), col(name))).alias(name) for name in MAIN_COUNTS
    ]
    return (
        logs_df.groupBy(*PLAYER_SEASON_KEY, "player_range", "game_range")
        .agg(count_if(in_regular_season()).alias("games"), *sum_exprs)
        .groupBy("player_id", "player_range", "game_range")
        .agg(
            collect_list(struct("season_year", "games", *MAIN_COUNTS)).alias("seasons")
        )
        .withColumn("batch", lit(batch_id).cast("bigint"))
    )


def _merge_subtotals(subtotals_df: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(f"total_{name}") for name in MAIN_COUNTS]
    seasons_df = subtotals_df.select("player_id", "player_range", inline("seasons"))
    return seasons_df.groupBy(*PLAYER_SEASON_KEY, "player_range").agg(
        F.sum("games").alias("games"), *sum_exprs
    )


def _join_home_and_away(team_logs_df: DataFrame) -> DataFrame:
    home_df = team_logs_df.filter(col("venue") == "home").alias("home")
    away_df = team_logs_df.filter(col("venue") == "away").alias("away")
    return home_df.join(away_df, GAME_FETCH_KEYS).select(
        *GAME_FETCH_KEYS,
        col("home.team_id").alias("home_team_id"),
        col("away.team_id").alias("away_team_id"),
        "home.game_date",
        col("home.pts").alias("home_pts"),
        col("away.pts").alias("away_pts"),
        "home.game_range",
    )
