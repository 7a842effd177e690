"""Join the three lake datasets into a denormalized fact table for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, nullif, struct, when

from boxtally.functions.seasons import venue
from boxtally.operators.joins import splittable_join
from boxtally.plans.lake.datasets import PLAYER_GAME_LOGS, PLAYER_INDEX, TEAM_GAME_LOGS
from boxtally.plans.lake.load import load_lake, read_dataset
from boxtally.registry import job
from boxtally.sources.parquet import save_table
from boxtally.workspace import resolve_output_folder

GAME_KEYS = ["season", "season_type", "game_id"]
PLAYER_LINE_COLUMNS = [
    *GAME_KEYS,
    "player_id",
    "team_id",
    "league_id",
    "game_date",
    "mins",
    "pts",
    "reb",
    "ast",
]
PROFILE_COLUMNS = ["player_position", "country", "draft_year"]


def build_game_facts(spark: SparkSession, lake: str) -> DataFrame:
    """Enrich deduplicated player game logs with the team score, opponent and player profile.

    The opponent is set only when the game has exactly one row for another team. Unmatched lookups
    yield nulls, and the joins neither drop nor duplicate player rows.
    """
    player_logs = (
        read_dataset(spark, lake, PLAYER_GAME_LOGS)
        .select(*PLAYER_LINE_COLUMNS, "matchup")
        .distinct()
    )
    team_logs = (
        read_dataset(spark, lake, TEAM_GAME_LOGS)
        .select(*GAME_KEYS, "team_id", "pts")
        .distinct()
    )
    profiles = (
        read_dataset(spark, lake, PLAYER_INDEX)
        .select("season", col("person_id").alias("player_id"), *PROFILE_COLUMNS)
        .distinct()
        .withColumn("listed", lit(True))
    )
    team_score = struct("team_id", "pts")
    games = team_logs.groupBy(*GAME_KEYS).agg(
        count("*").alias("sides"),
        F.min(team_score).alias("first"),
        F.max(team_score).alias("second"),
    )
    own_team_scores = team_logs.select(*GAME_KEYS, "team_id", team_score.alias("own"))

    joined_df = splittable_join(player_logs, games, GAME_KEYS, "left")
    joined_df = splittable_join(
        joined_df, own_team_scores, [*GAME_KEYS, "team_id"], "left"
    )
    joined_df = splittable_join(joined_df, profiles, ["season", "player_id"], "left")
    other_team = expr("if(first.team_id = team_id, second, first)")
    opponent = when(col("sides") - isnotnull("own").cast("int") == 1, other_team)
    game_venue = nullif(venue(col("matchup")), lit("unknown"))
    return joined_df.select(
        *PLAYER_LINE_COLUMNS,
        (game_venue == "home").alias("is_home"),
        col("own.pts").alias("team_pts"),
        opponent["team_id"].alias("opponent_team_id"),
        opponent["pts"].alias("opponent_pts"),
        when(col("own.pts") > 0, col("pts") / col("own.pts")).alias("pts_share"),
        *PROFILE_COLUMNS,
        isnotnull("listed").alias("in_index"),
    )


@job
def player_game_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a fact table of player game logs with the team score, opponent and player profile.

    Stale partitions in the lake under `out_dir` are refreshed first.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    load_lake(spark, data_dir, f"{out_dir}/lake", full_refresh=True, only_stale=True)
    return save_table(
        build_game_facts(spark, f"{out_dir}/lake"), out_dir, "player_game_facts"
    )
