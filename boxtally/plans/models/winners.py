"""Predict the home team's win probability from pre-game features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dense_rank,
    exp,
    greatest,
    least,
    lit,
    log,
    stack,
    struct,
    when,
    zeroifnull,
)

from boxtally.functions.seasons import venue
from boxtally.operators.slices import preceding_frame
from boxtally.plans.basketball import logs
from boxtally.plans.models.training import (
    make_feature_assembler,
    fit_and_forecast,
    linear_score,
    select_training_rows,
)
from boxtally.registry import job
from boxtally.workspace import materialize, resolve_output_folder

FORECAST_SEASON = "2024-25"
FEATURES = ("this_season", "last_season")

# Pseudo-count of zero-margin games, which shrinks the mean margin of small samples toward zero.
PRIOR_GAMES = 8

# Predicted probabilities are clipped to stay at least this far from 0 and 1.
MIN_PROBABILITY = 0.001


def get_decided_games(game_logs: DataFrame, season: str) -> DataFrame:
    """Return regular-season games up to `season` with a home team, an away team and a winner."""
    game_logs = game_logs.filter(logs.in_regular_season()).withColumn(
        "venue", venue(col("matchup"))
    )
    games = logs.paired_games(
        game_logs, ["game_id"], "venue", "season_year", "game_date"
    )
    home, away = col("home"), col("away")
    same_season_and_date = (home.season_year == away.season_year) & (
        home.game_date == away.game_date
    )
    return (
        logs.as_home_and_away(games)
        .filter(
            same_season_and_date & (home.pts != away.pts) & (home.season_year <= season)
        )
        .select(
            "game_id",
            "home.season_year",
            "home.game_date",
            home.team_id.alias("home_team_id"),
            away.team_id.alias("away_team_id"),
            (home.pts.cast("double") - away.pts).alias("margin"),
        )
    )


def with_form_features(games: DataFrame) -> DataFrame:
    """Add the home-minus-away mean margin for earlier dates this season and for last season."""
    team_margins = stack(
        lit(2), "home_team_id", "margin", "away_team_id", -col("margin")
    )
    team_day_key = ["team_id", "season_year", "game_date"]
    # Pre-aggregate by team and day so that window size is bounded by the number of dates.
    daily_totals = (
        games.select(
            "season_year", "game_date", team_margins.alias("team_id", "margin")
        )
        .groupBy(*team_day_key)
        .agg(F.sum("margin").alias("margin"), count("*").alias("games"))
    )
    team_window = Window.partitionBy("team_id")

    def smoothed_margin(frame: WindowSpec) -> Column:
        weight = F.sum("games").over(frame) + PRIOR_GAMES
        return zeroifnull(F.sum("margin").over(frame) / weight)

    season_to_date = preceding_frame(
        Window.partitionBy("team_id", "season_no").orderBy("game_date")
    )
    team_form = daily_totals.withColumn(
        "season_no", dense_rank().over(team_window.orderBy("season_year"))
    ).select(
        *team_day_key,
        struct(
            smoothed_margin(season_to_date).alias("this_season"),
            smoothed_margin(
                team_window.orderBy("season_no").rangeBetween(-1, -1)
            ).alias("last_season"),
        ),
    )
    for side in ("home", "away"):
        join_keys = [f"{side}_team_id", "season_year", "game_date"]
        games = games.join(team_form.toDF(*join_keys, side), join_keys)
    margin_diffs = {
        name: col(f"home.{name}") - col(f"away.{name}") for name in FEATURES
    }
    return games.withColumns(margin_diffs).drop("home", "away")


@job
def game_winner_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: str = FORECAST_SEASON,
) -> DataFrame:
    """Forecast a season's home wins with a logistic regression trained on prior seasons.

    The saved report compares its log loss against a baseline of the historical home win rate.
    """
    games = materialize(
        get_decided_games(logs.team_lines(spark, data_dir), season), "games"
    )
    examples = with_form_features(games).withColumns(
        {
            "label": (col("margin") > 0).cast("double"),
            "is_training": col("season_year") < season,
        }
    )
    examples = materialize(examples, "examples")
    home_win_rate = (
        examples.filter("is_training").agg(coalesce(avg("label"), lit(0.5))).scalar()
    )

    def forecast(model: LogisticRegressionModel) -> DataFrame:
        probability = 1 / (1 + exp(-linear_score(model, FEATURES)))
        return examples.filter(~col("is_training")).select(
            "game_id",
            "home_team_id",
            "away_team_id",
            (col("margin") > 0).alias("home_won"),
            _clip_probability(probability).alias("home_win_probability"),
            _clip_probability(home_win_rate).alias("baseline_probability"),
        )

    def log_loss(column: str) -> Column:
        return -avg(log(when(col("home_won"), col(column)).otherwise(1 - col(column))))

    return fit_and_forecast(
        LogisticRegression(regParam=0.001, tol=1e-5),
        make_feature_assembler(*FEATURES)(
            select_training_rows(examples, FEATURES, neutral=[0.0, 1.0])
        ),
        forecast,
        {
            "model_error": log_loss("home_win_probability"),
            "baseline_error": log_loss("baseline_probability"),
        },
        f"{resolve_output_folder(spark, out_dir)}/game_winner_forecast",
    ).drop("baseline_probability")


def _clip_probability(probability: Column) -> Column:
    return least(greatest(probability, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY))
