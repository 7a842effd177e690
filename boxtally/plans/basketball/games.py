"""Game results and playoff series derived from the team game logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from boxtally.functions.seasons import PLAYOFFS, venue
from boxtally.operators.joins import splittable_join
from boxtally.plans.basketball.logs import (
    LEAGUE_SEASON_KEY,
    as_home_and_away,
    paired_games,
    team_lines,
)
from boxtally.registry import job
from boxtally.sources.parquet import save_table
from boxtally.workspace import materialize, resolve_output_folder


@job
def game_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save one row per game with its home team, away team and winner, and quarantine unpaired rows.

    A valid game has exactly one home row and one away row, both with non-null points. The winner is
    determined by points.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    lines = team_lines(spark, data_dir)
    detail_cols = [*LEAGUE_SEASON_KEY, "season_type", "game_date"]
    with_venue = lines.withColumn("venue", venue(col("matchup")))
    home, away = col("home"), col("away")
    winner = when(home.pts > away.pts, home.team_id).when(
        home.pts < away.pts, away.team_id
    )
    results = as_home_and_away(
        paired_games(with_venue, ["game_id"], "venue", *detail_cols)
    ).select(
        "game_id",
        *(home[name].alias(name) for name in detail_cols),
        home.team_id.alias("home_team_id"),
        away.team_id.alias("away_team_id"),
        home.pts.alias("home_pts"),
        away.pts.alias("away_pts"),
        winner.alias("winner_team_id"),
    )
    games = save_table(results, out_dir, "games")
    save_table(
        lines.join(games, "game_id", "left_anti"), out_dir, "unpaired_team_lines"
    )
    return games


@job
def playoff_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the playoff series and their winners. The last series to start is the final.

    A series consists of all playoff games between two teams in one league season.
    """
    lines = team_lines(spark, data_dir).filter(col("season_type") == PLAYOFFS)
    first, second = col("first"), col("second")
    series = (
        paired_games(lines, ["game_id", *LEAGUE_SEASON_KEY, "game_date"])
        .groupBy(
            *LEAGUE_SEASON_KEY,
            first.team_id.alias("team_a"),
            second.team_id.alias("team_b"),
        )
        .agg(
            count("*").alias("games"),
            count_if(first.pts > second.pts).alias("wins_a"),
            count_if(first.pts < second.pts).alias("wins_b"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
    )
    series = materialize(series, "series")
    finals = series.groupBy(*LEAGUE_SEASON_KEY).agg(
        F.max("first_date").alias("final_start")
    )
    win_diff = col("wins_a") - col("wins_b")
    return splittable_join(series, finals, LEAGUE_SEASON_KEY).select(
        *series.columns,
        when(win_diff > 0, col("team_a"))
        .when(win_diff < 0, col("team_b"))
        .alias("winner_team_id"),
        (col("first_date") == col("final_start")).alias("is_final"),
    )
