"""Project a player's points per game from their earlier seasons."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lag,
    lit,
    log,
    row_number,
    sqrt,
)

from boxtally.operators.slices import preceding_frame
from boxtally.plans.basketball.logs import (
    PLAYER_SEASON_KEY,
    in_regular_season,
    player_lines,
)
from boxtally.plans.basketball.players import QUALIFYING_GAMES
from boxtally.plans.models.training import (
    make_feature_assembler,
    fit_and_forecast,
    linear_score,
    select_training_rows,
)
from boxtally.plans.models.winners import FORECAST_SEASON
from boxtally.registry import job
from boxtally.workspace import materialize, resolve_output_folder

FEATURES = (
    "previous_ppg",
    "off_recent_level",
    "uncertainty",
    "uncertain_ppg",
    "experience",
)
RECENT_SEASONS = 3


def build_season_change_examples(game_logs: DataFrame, season: str) -> DataFrame:
    """Build one example per qualifying player season up to `season`, except each player's first.

    The label is the change in points per game. The features let the model regress toward the
    player's recent average and the league mean, more strongly for seasons with fewer games.
    """
    seasons = (
        game_logs.filter(in_regular_season() & (col("season_year") <= season))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            count("pts").alias("games"),
            F.sum("pts").alias("pts"),
            avg("pts").alias("ppg"),
        )
        .filter(col("games") >= QUALIFYING_GAMES)
    )
    career_window = Window.partitionBy("player_id").orderBy("season_year")
    recent_window = preceding_frame(career_window, RECENT_SEASONS)
    previous_ppg = lag("ppg").over(career_window)
    uncertainty = 1 / sqrt(lag("games").over(career_window))
    recent_ppg = F.sum("pts").over(recent_window) / F.sum("games").over(recent_window)
    return seasons.select(
        "player_id",
        col("ppg").alias("actual_ppg"),
        previous_ppg.alias("previous_ppg"),
        (previous_ppg - recent_ppg).alias("off_recent_level"),
        uncertainty.alias("uncertainty"),
        (uncertainty * previous_ppg).alias("uncertain_ppg"),
        log(row_number().over(career_window)).alias("experience"),
        (col("ppg") - previous_ppg).alias("label"),
        (col("season_year") < season).alias("is_training"),
    ).filter(col("previous_ppg").isNotNull())


@job
def player_scoring_projection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: str = FORECAST_SEASON,
) -> DataFrame:
    """Project each player's points per game for a season with a regression fit on prior seasons.

    The saved report compares its RMSE against a baseline that repeats the previous season.
    """
    examples = materialize(
        build_season_change_examples(player_lines(spark, data_dir), season), "examples"
    )

    def forecast(model: LinearRegressionModel) -> DataFrame:
        projected_ppg = greatest(
            col("previous_ppg") + linear_score(model, FEATURES), lit(0.0)
        )
        return examples.filter(~col("is_training")).select(
            "player_id",
            "previous_ppg",
            "actual_ppg",
            projected_ppg.alias("projected_ppg"),
        )

    def rmse(column: str) -> Column:
        return sqrt(avg((col(column) - col("actual_ppg")) ** 2))

    return fit_and_forecast(
        LinearRegression(solver="normal", regParam=0.01),
        make_feature_assembler(*FEATURES)(
            select_training_rows(examples, FEATURES, neutral=[0.0])
        ),
        forecast,
        {"model_error": rmse("projected_ppg"), "baseline_error": rmse("previous_ppg")},
        f"{resolve_output_folder(spark, out_dir)}/player_scoring_projection",
    )
