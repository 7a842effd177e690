"""Team strength and player impact ratings, fitted to point margins with ridge regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stack

from boxtally.operators.ridge import solve_ridge
from boxtally.plans.basketball import logs
from boxtally.plans.basketball.logs import LEAGUE_SEASON_KEY, TEAM_LINE_KEY
from boxtally.registry import job

AVERAGE_RATING = 100
TEAM_PENALTY = 1.0
PLAYER_PENALTY = 10.0
GAME_MINUTES = 48

# Maximum allowed difference between a rating and the exact solution.
TEAM_TOLERANCE = 0.0001
PLAYER_TOLERANCE = 0.01


def margin_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point margin (`target`) and the team's `sign` per regular-season game and team."""
    lines = logs.team_lines(spark, data_dir).filter(logs.in_regular_season())
    first, second = col("first"), col("second")
    team_signs = stack(lit(2), first.team_id, lit(1.0), second.team_id, lit(-1.0))
    return logs.paired_games(lines, ["game_id", *LEAGUE_SEASON_KEY]).select(
        *LEAGUE_SEASON_KEY,
        "game_id",
        (first.pts.cast("double") - second.pts).alias("target"),
        team_signs.alias("team_id", "sign"),
    )


@job
def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team season by point margin, adjusted for opponent strength.

    Each game's margin is modeled as the difference between the two teams' ratings. The ridge penalty
    is equivalent to one game and shrinks ratings towards the average of 100.
    """
    design_matrix = margin_equations(spark, data_dir).withColumnsRenamed(
        {"game_id": "equation", "team_id": "unknown", "sign": "weight"}
    )
    return solve_ridge(
        design_matrix, LEAGUE_SEASON_KEY, TEAM_PENALTY, TEAM_TOLERANCE
    ).select(
        *LEAGUE_SEASON_KEY,
        col("unknown").alias("team_id"),
        col("equations").alias("games"),
        col("moment").cast("bigint").alias("total_margin"),
        (col("solution") + AVERAGE_RATING).alias("rating"),
    )


@job
def player_impact_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's effect on the point margin, adjusted for teammates and opponents.

    Game margins are regressed on each player's minutes. Impact is in points per 48 minutes, and is
    shrunk towards 0 for players with few minutes.
    """
    minutes = logs.player_lines(spark, data_dir).filter(logs.has_minutes_played())
    design_matrix = (
        minutes.select(*TEAM_LINE_KEY, "player_id", "mins")
        .join(margin_equations(spark, data_dir), TEAM_LINE_KEY)
        .withColumn("weight", col("sign") * col("mins") / GAME_MINUTES)
        .withColumnsRenamed({"game_id": "equation", "player_id": "unknown"})
    )
    return solve_ridge(
        design_matrix, LEAGUE_SEASON_KEY, PLAYER_PENALTY, PLAYER_TOLERANCE
    ).select(
        *LEAGUE_SEASON_KEY,
        col("unknown").alias("player_id"),
        col("equations").alias("games"),
        col("solution").alias("impact"),
    )
