"""Player season stats, career totals, rolling form and team history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sequence,
    split_part,
    struct,
    unix_date,
    when,
)

from boxtally.functions.aggregates import safe_divide
from boxtally.operators.ranking import top_rows
from boxtally.operators.slices import SlicedWindow, previous, recent, total
from boxtally.plans.basketball.logs import (
    GAME_ORDER,
    PLAYER_SEASON_KEY,
    in_regular_season,
    compute_per_entity,
    player_lines,
)
from boxtally.registry import job
from boxtally.sources.tables import read_table

MAIN_STATISTICS = ("pts", "reb", "ast", "stl", "blk")
QUALIFYING_GAMES = 5
FORM_GAMES = 5
FORM_DAYS = 7


@job
def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's totals, averages and shooting per season and season type.

    Stats not recorded in a season stay null rather than 0. A traded player still gets a single row.
    """
    has_shooting = col("fgm").isNotNull() & col("fga").isNotNull()
    made, attempted = (F.sum(when(has_shooting, col(name))) for name in ("fgm", "fga"))
    double_digit_stats = sum(
        when(col(name) >= 10, 1).otherwise(0) for name in MAIN_STATISTICS
    )
    return (
        player_lines(spark, data_dir)
        .groupBy(*PLAYER_SEASON_KEY, "season_type")
        .agg(
            F.count("*").alias("games"),
            count_distinct("team_id").alias("teams"),
            *(
                F.sum(name).alias(f"total_{name}")
                for name in ("mins", "pts", "reb", "ast")
            ),
            avg("pts").alias("pts_per_game"),
            safe_divide(made, attempted).alias("fg_pct"),
            count_if(double_digit_stats >= 2).alias("double_doubles"),
        )
    )


@job
def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each player's regular-season career totals to their latest player index record.

    Players missing from the index are kept, with `in_index` set to false.
    """
    careers = (
        player_lines(spark, data_dir)
        .filter(in_regular_season())
        .groupBy("player_id")
        .agg(
            count_distinct("season_year").alias("seasons"),
            F.count("*").alias("games"),
            F.sum("pts").alias("total_pts"),
            F.max("pts").alias("best_pts"),
        )
    )
    index = read_table(spark, data_dir, "player_index")
    profiles = top_rows(
        index, ["person_id"], [desc("season_year"), desc("fetched_at")], 1
    )
    feet, inches = (
        split_part("height", lit("-"), lit(part)).cast("int") for part in (1, 2)
    )
    return careers.join(profiles, col("player_id") == col("person_id"), "left").select(
        *careers.columns,
        "player_last_name",
        "player_position",
        "country",
        when(col("height").rlike(r"^\d-\d\d?\z"), 12 * feet + inches).alias(
            "height_inches"
        ),
        col("person_id").isNotNull().alias("in_index"),
    )


def form_before_games(lines: DataFrame, sliced: bool) -> DataFrame:
    """Compute rolling stats for each player game from the player's earlier games that season."""
    season_window = SlicedWindow(PLAYER_SEASON_KEY, ["day", "game_id"], sliced)
    day = unix_date("game_date").alias("day")
    games = season_window.with_earlier(
        season_window.cut(
            lines.select("game_id", *PLAYER_SEASON_KEY, day, "pts", "mins")
        ),
        games_before=total(lit(1)),
        pts_before=total(col("pts")),
        last_games=recent(struct("pts", "mins"), FORM_GAMES),
    )
    rolling_stats = season_window.with_count_up_to(
        games, "day", -FORM_DAYS - 1, "games_long_ago"
    )
    return rolling_stats.select(
        "game_id",
        *PLAYER_SEASON_KEY,
        (col("games_before") + 1).cast("int").alias("game_no"),
        _mean_of_last_games("pts").alias("avg_pts_last5"),
        _mean_of_last_games("mins").alias("avg_mins_last5"),
        "pts_before",
        (col("games_before") - col("games_long_ago")).alias("games_last7d"),
    )


@job
def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's pre-game form: rolling averages and season-to-date points.

    Only earlier games of the same season are used, so the features are free of data leakage.
    """
    raw_logs = read_table(spark, data_dir, "player_game_logs")
    return compute_per_entity(raw_logs, "player_id", form_before_games)


def stints(lines: DataFrame, sliced: bool) -> DataFrame:
    """Return one row per player stint, a run of consecutive games with the same team."""
    career_window = SlicedWindow(["player_id"], GAME_ORDER, sliced)
    games = career_window.cut(lines.select("player_id", *GAME_ORDER, "team_id"))
    games = career_window.with_earlier(games, last_team=previous(col("team_id")))
    is_new_stint = ~col("team_id").eqNullSafe(col("last_team"))
    games = career_window.with_earlier(
        games, stint_before=total(is_new_stint.cast("int"))
    )

    # A stint's first game is also emitted for the previous stint to supply its `next_team_id`.
    current_stint = col("stint_before") + is_new_stint.cast("int")
    is_current_stint = col("stint_no") == current_stint
    return (
        games.withColumn("stint_no", explode(sequence("stint_before", current_stint)))
        .filter(col("stint_no") > 0)
        .groupBy("player_id", col("stint_no").cast("int"))
        .agg(
            F.max(when(is_current_stint, col("team_id"))).alias("team_id"),
            F.min(when(is_current_stint, col("game_date"))).alias("first_date"),
            F.max(when(is_current_stint, col("game_date"))).alias("last_date"),
            count_if(is_current_stint).alias("games"),
            F.max(when(~is_current_stint, col("team_id"))).alias("next_team_id"),
        )
    )


@job
def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each player's team history, with one row per continuous stint.

    A stint can span seasons, and returning to a former team starts a new one.
    """
    return compute_per_entity(
        read_table(spark, data_dir, "player_game_logs"), "player_id", stints
    )


@job
def season_leaders(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Rank the top players by per-game average in five stats, for each league and season.

    Qualifying takes five games with the stat recorded. Ties share a rank, so a leaderboard can have
    more than `count` rows.
    """
    player_keys = ["league_id", "season_year", "player_id"]
    averages = (
        player_lines(spark, data_dir)
        .filter(in_regular_season())
        .groupBy(*player_keys)
        .agg(
            *(
                struct(F.count(stat).alias("games"), F.sum(stat).alias("total")).alias(
                    stat
                )
                for stat in MAIN_STATISTICS
            )
        )
        .unpivot(player_keys, list(MAIN_STATISTICS), "stat", "season")
        .select(*player_keys, "stat", "season.*")
        .filter(col("games") >= QUALIFYING_GAMES)
        .withColumn("per_game", col("total") / col("games"))
    )
    leaderboard_keys = ["league_id", "season_year", "stat"]
    leaders = top_rows(averages, leaderboard_keys, [desc("per_game")], count, ties=True)
    return leaders.select(
        *leaderboard_keys, "player_id", "place", "games", "total", "per_game"
    )


def _mean_of_last_games(stat: str) -> Column:
    values = [f"double(get(last_games, {i}).{stat})" for i in range(FORM_GAMES)]
    sum_expr = " + ".join(f"coalesce({value}, 0)" for value in values)
    count_expr = " + ".join(f"int({value} IS NOT NULL)" for value in values)
    return expr(f"try_divide({sum_expr}, {count_expr})")
