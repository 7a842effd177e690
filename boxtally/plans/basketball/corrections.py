"""Change detection and upserts across successive fetches of the player logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    collect_set,
    flatten,
    max_by,
    size,
    struct,
    when,
)

from boxtally.operators.changes import changes_between_versions
from boxtally.operators.merge import (
    split_into_deliveries,
    id_range_partition,
    merge_into,
)
from boxtally.plans.basketball.logs import MAIN_COUNTS, PLAYER_LINE_KEY
from boxtally.registry import job
from boxtally.sources.parquet import read_partitioned
from boxtally.sources.tables import read_table
from boxtally.workspace import resolve_output_folder

DELIVERY_CUTOFFS = (date(2025, 4, 1),)
LINE_DETAILS = [
    "player_name",
    "team_id",
    "season_year",
    "season_type",
    "game_date",
    "mins",
]


def merge_player_lines(table_path: str, batch: DataFrame) -> DataFrame:
    """Upsert a batch of player stat lines and return the full table.

    The table is partitioned by game ID range. Only the partitions in the batch are rewritten.

    The upsert is idempotent and order-independent. Each row stores its distinct fetch timestamps in
    `fetches`, so the array grows by one per fetch of its season, regardless of duplicates.
    """
    value_cols = [*LINE_DETAILS, *MAIN_COUNTS, "fetched_at", "game_range"]

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*PLAYER_LINE_KEY)
            .agg(
                max_by(struct(*value_cols), "fetched_at").alias("newest"),
                array_distinct(flatten(collect_set("fetches"))).alias("fetches"),
            )
            .select(*PLAYER_LINE_KEY, "newest.*", "fetches")
        )

    spark = batch.sparkSession
    extra_cols = {
        "game_range": id_range_partition(spark, table_path, "game_id"),
        "fetches": array("fetched_at"),
    }
    merged = merge_into(
        table_path, batch.withColumns(extra_cols), "game_range", deduplicate
    )
    return read_partitioned(spark, table_path, merged.schema)


def current_lines(lines: DataFrame) -> DataFrame:
    """Return the merged stat lines with their first fetch timestamp and fetch count."""
    audit_cols = {
        "first_fetched_at": array_min("fetches"),
        "fetch_count": size("fetches").cast("bigint"),
    }
    return lines.withColumns(audit_cols).drop("game_range", "fetches")


@job
def player_logs_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[date] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Upsert successive fetches into one current row per player and game, applying corrections.

    Unlike the lake, which holds only a season's latest fetch, this retains rows that are missing
    from later fetches.
    """
    table_path = f"{resolve_output_folder(spark, out_dir)}/player_lines"
    batches = split_into_deliveries(
        read_table(spark, data_dir, "player_game_logs"), "fetched_at", cutoffs
    )
    return current_lines(
        [merge_player_lines(table_path, batch) for batch in batches][-1]
    )


@job
def player_log_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stat lines added, removed or changed by each new fetch of a season.

    A row counts as changed if its points, rebounds or assists differ from the previous fetch.
    """
    partition_cols = ["season_year", "season_type"]
    raw_logs = read_table(spark, data_dir, "player_game_logs")
    changes = changes_between_versions(
        raw_logs, partition_cols, "fetched_at", PLAYER_LINE_KEY, MAIN_COUNTS
    )
    change_type = (
        when(~col("was_present"), "added")
        .when(~col("is_present"), "removed")
        .otherwise("changed")
    )
    return changes.select(
        *partition_cols,
        "fetched_at",
        *PLAYER_LINE_KEY,
        change_type.alias("change_type"),
        *(f"{version}_{name}" for name in MAIN_COUNTS for version in ("old", "new")),
    )
