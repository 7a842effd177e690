"""Helpers for reading deduplicated game logs and pairing team stat lines into games.

The raw tables retain every fetch, so a stat line can appear several times with corrected values.
Any column may be corrected, so filters must be applied after selecting the latest record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, struct

from boxtally.functions.casts import is_finite
from boxtally.functions.seasons import REGULAR_SEASON
from boxtally.operators.groups import find_hot_groups, process_hot_groups_separately
from boxtally.operators.ranking import newest
from boxtally.sources.tables import read_table

TEAM_LINE_KEY = ["game_id", "team_id"]
PLAYER_LINE_KEY = ["game_id", "player_id"]
LEAGUE_SEASON_KEY = ["league_id", "season_year"]
PLAYER_SEASON_KEY = ["player_id", "season_year"]
GAME_ORDER = ["game_date", "game_id"]
MAIN_COUNTS = ["pts", "reb", "ast"]


def team_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return newest(read_table(spark, data_dir, "team_game_logs"), TEAM_LINE_KEY)


def player_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return newest(read_table(spark, data_dir, "player_game_logs"), PLAYER_LINE_KEY)


def compute_per_entity(
    raw_logs: DataFrame, id_col: str, compute: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply `compute(lines, sliced)` to the latest records. Its windows must not span entities.

    `id_col` is the team or player ID column. Only hot keys are sliced. All other rows are
    repartitioned by `id_col` up front, so their windows need no further shuffle.
    """

    def compute_on_latest(df: DataFrame, is_hot: bool) -> DataFrame:
        return compute(
            newest(df if is_hot else df.repartition(id_col), [id_col, "game_id"]),
            is_hot,
        )

    return process_hot_groups_separately(
        raw_logs, find_hot_groups(raw_logs, [id_col]), compute_on_latest
    )


def in_regular_season() -> Column:
    return col("season_type") == REGULAR_SEASON


def has_minutes_played() -> Column:
    return (col("mins") > 0) & is_finite(col("mins"))


def paired_games(
    lines: DataFrame, game_keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return one row per game that has exactly two team rows, both with non-null points.

    `first` is the team with the lower ID and `second` the other, each a struct of `team_id`, `pts`
    and `extra_cols`. Aggregating with min and max avoids collecting all rows of a malformed game.
    """
    team_struct = struct("team_id", "pts", *extra_cols)
    return (
        lines.groupBy(*game_keys)
        .agg(
            ((count("*") == 2) & (count("pts") == 2)).alias("is_pair"),
            F.min(team_struct).alias("first"),
            F.max(team_struct).alias("second"),
        )
        .filter("is_pair")
        .drop("is_pair")
    )


def explode_game_sides(games: DataFrame) -> DataFrame:
    """Explode each paired game into one row per team, with `own` and `opponent` structs."""
    sides = stack(lit(2), "first", "second", "second", "first").alias("own", "opponent")
    return games.select("*", sides).drop("first", "second")


def as_home_and_away(games: DataFrame) -> DataFrame:
    """Return the games with one `home` and one `away` team. Team structs must include `venue`."""
    is_home_vs_away = (col("own.venue") == "home") & (col("opponent.venue") == "away")
    renames = {"own": "home", "opponent": "away"}
    return explode_game_sides(games).filter(is_home_vs_away).withColumnsRenamed(renames)
