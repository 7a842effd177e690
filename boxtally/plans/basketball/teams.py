"""Regular-season team statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    when,
)

from boxtally.functions.aggregates import safe_divide
from boxtally.functions.seasons import venue
from boxtally.operators.groups import has_hot_group, with_group_totals
from boxtally.operators.ranking import with_rank
from boxtally.operators.slices import SlicedWindow, previous, total
from boxtally.plans.basketball import logs
from boxtally.plans.basketball.logs import GAME_ORDER, LEAGUE_SEASON_KEY
from boxtally.registry import job
from boxtally.sources.tables import read_table

TEAM_SEASON_KEY = [*LEAGUE_SEASON_KEY, "team_id"]

# Weight of each event in the possession estimate, in hundredths of a possession.
POSSESSION_WEIGHTS = {"fga": 100, "fta": 44, "oreb": -100, "tov": 100}


def season_records(lines: DataFrame, sliced: bool) -> DataFrame:
    """Compute each team season's win-loss record and longest winning and losing streaks."""
    won, streak_len = col("won"), col("count")
    results = lines.filter(logs.in_regular_season() & col("wl").isin("W", "L")).select(
        *TEAM_SEASON_KEY, *GAME_ORDER, (col("wl") == "W").alias("won")
    )
    season_window = SlicedWindow(TEAM_SEASON_KEY, GAME_ORDER, sliced)
    running_totals = season_window.with_earlier(
        season_window.cut(results),
        wins=total(won.cast("int")),
        losses=total((~won).cast("int")),
    )
    # Gaps and islands: wins in the same streak share a count of prior losses, and vice versa.
    streak_id = when(won, col("losses")).otherwise(col("wins"))
    win_streak = when(won, streak_len).otherwise(0)
    loss_streak = when(won, 0).otherwise(streak_len)
    return (
        running_totals.groupBy(*TEAM_SEASON_KEY, "won", streak_id)
        .count()
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.sum(win_streak).alias("wins"),
            F.sum(loss_streak).alias("losses"),
            (F.sum(win_streak) / F.sum(streak_len)).alias("win_pct"),
            F.max(win_streak).alias("longest_win_streak"),
            F.max(loss_streak).alias("longest_loss_streak"),
        )
    )


@job
def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standings for each league and season, with the longest winning and losing streaks.

    Only regular-season games with a result count. Teams are ranked by win percentage.
    """
    raw_logs = read_table(spark, data_dir, "team_game_logs")
    records = logs.compute_per_entity(raw_logs, "team_id", season_records)
    sliced = has_hot_group(raw_logs, LEAGUE_SEASON_KEY)
    net_wins = col("wins") - col("losses")
    standings = with_group_totals(
        records, LEAGUE_SEASON_KEY, sliced, best_balance=F.max(net_wins)
    )
    return with_rank(
        standings, LEAGUE_SEASON_KEY, "team_id", "win_pct", "place", sliced
    ).select(
        *TEAM_SEASON_KEY,
        "wins",
        "losses",
        "win_pct",
        col("place").cast("int"),
        ((col("best_balance") - net_wins) / 2).alias("games_behind"),
        "longest_win_streak",
        "longest_loss_streak",
    )


@job
def team_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pace, and points scored and allowed per 100 possessions, for each team season.

    Possessions are estimated from both teams' shot attempts, offensive rebounds and turnovers, so
    seasons that did not record those stats are excluded.
    """
    possessions_x100 = sum(
        col(event).cast("bigint") * weight
        for event, weight in POSSESSION_WEIGHTS.items()
    )
    lines = logs.team_lines(spark, data_dir).filter(logs.in_regular_season())
    games = logs.paired_games(
        lines.withColumn("hundredths", possessions_x100),
        ["game_id"],
        *LEAGUE_SEASON_KEY,
        "hundredths",
    )
    own, opponent = col("own"), col("opponent")
    game_possessions_x100 = own.hundredths + opponent.hundredths
    possessions = F.sum(game_possessions_x100) / 200
    return (
        logs.explode_game_sides(games)
        .filter(game_possessions_x100.isNotNull())
        .groupBy(*(own[key].alias(key) for key in TEAM_SEASON_KEY))
        .agg(
            count("*").alias("games"),
            F.sum(own.pts).alias("pts_for"),
            F.sum(opponent.pts).alias("pts_against"),
            (possessions / count("*")).alias("pace"),
            (100 * safe_divide(F.sum(own.pts), possessions)).alias("offensive_rating"),
            (100 * safe_divide(F.sum(opponent.pts), possessions)).alias(
                "defensive_rating"
            ),
        )
    )


def with_rest(lines: DataFrame, sliced: bool) -> DataFrame:
    """Return regular-season results with `venue` and the team's days of `rest` before each game."""
    partition_cols = ["team_id", "season_year"]
    season_window = SlicedWindow(partition_cols, GAME_ORDER, sliced)
    results = lines.filter(logs.in_regular_season()).select(
        *partition_cols, *GAME_ORDER, venue(col("matchup")).alias("venue"), "wl", "pts"
    )
    rest_days = datediff("game_date", "last_played") - 1
    rest_bucket = (
        when(rest_days.isNull(), "first")
        .when(rest_days >= 3, "3+")
        .otherwise(greatest(rest_days, lit(0)).cast("string"))
    )
    lagged = season_window.with_earlier(
        season_window.cut(results), last_played=previous(col("game_date"))
    )
    return lagged.select(*results.columns, rest_bucket.alias("rest"))


@job
def rest_and_venue_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win percentage and average points by season, venue and days of rest.

    Rest is the number of days off since the team's previous regular-season game.
    """
    wins = count_if(col("wl") == "W")
    return (
        logs.compute_per_entity(
            read_table(spark, data_dir, "team_game_logs"), "team_id", with_rest
        )
        .filter(col("wl").isin("W", "L"))
        .groupBy("season_year", "venue", "rest")
        .agg(
            count("*").alias("games"),
            wins.alias("wins"),
            (wins / count("*")).alias("win_pct"),
            avg("pts").alias("avg_pts"),
        )
    )
