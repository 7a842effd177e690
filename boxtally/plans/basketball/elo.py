"""Elo ratings over each league's history.

Each date's ratings depend on the previous date's, so work is parallelized across leagues. A league
that fits in one task is replayed there. Larger leagues are split into task-sized date batches, with
ratings carried forward in a state table. A single date too large for one task is rated using joins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dense_rank, floor, lit, max_by, when

from boxtally import limits
from boxtally.functions.seasons import PLAYOFFS, REGULAR_SEASON
from boxtally.operators.groups import split_oversized
from boxtally.operators.joins import splittable_join
from boxtally.plans.basketball import logs
from boxtally.registry import job
from boxtally.workspace import materialize, materialize_with_metric, new_temp_path

START_RATING = 1500.0
K_FACTOR = 20
# The rating difference at which a team is ten times as likely to win as to lose.
ELO_SCALE = 400

TEAM_KEY = ["league_id", "team_id"]
LINE_COLUMNS = ["game_id", "team_id", "league_id", "game_date"]
_RATINGS_SCHEMA = (
    "game_id bigint, team_id bigint, league_id bigint, game_date date,"
    " rating_before double, rating_after double"
)


def rating_change(rating, opponent_rating, result):
    """Return the Elo rating change for one game. Accepts scalars, arrays or Spark columns."""
    return K_FACTOR * (
        result - 1 / (1 + 10 ** ((opponent_rating - rating) / ELO_SCALE))
    )


def elo_ratings(sides: DataFrame) -> DataFrame:
    """Compute Elo ratings from team-game rows with `opponent_id` and `result` (0, 0.5 or 1)."""
    small_leagues, oversized = split_oversized(sides, ["league_id"])
    rated = _replay_in_tasks(small_leagues.withColumn("rating", lit(START_RATING)))
    return rated if oversized is None else rated.union(_replay_date_batches(oversized))


@job
def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating over its league's full history.

    Returns one row per team and regular-season or playoff game. All games on a date use the ratings
    from before that date, and ratings carry over between seasons.
    """
    lines = logs.team_lines(spark, data_dir)
    competitive = lines.filter(col("season_type").isin(REGULAR_SEASON, PLAYOFFS))
    games = logs.paired_games(competitive, ["game_id", "league_id", "game_date"])
    own, opponent = col("own"), col("opponent")
    result = (
        when(own.pts > opponent.pts, 1.0)
        .when(own.pts < opponent.pts, 0.0)
        .otherwise(0.5)
    )
    return elo_ratings(
        logs.explode_game_sides(games)
        .withColumn("team_id", own.team_id)
        .select(
            *LINE_COLUMNS, opponent.team_id.alias("opponent_id"), result.alias("result")
        )
    )


def _replay_in_tasks(sides: DataFrame) -> DataFrame:
    return sides.groupBy("league_id").applyInArrow(_replay, _RATINGS_SCHEMA)


def _replay(sides: pa.Table) -> pa.Table:
    sides = sides.sort_by([("game_date", "ascending"), ("game_id", "ascending")])
    teams, first_row, team_idx = np.unique(
        sides["team_id"], return_index=True, return_inverse=True
    )
    opponent_idx = teams.searchsorted(sides["opponent_id"])
    results = sides["result"].to_numpy()
    ratings = sides["rating"].to_numpy()[first_row]
    date_offsets = np.unique(sides["game_date"], return_index=True)[1]

    ratings_before = np.empty(len(sides))
    ratings_after = np.empty(len(sides))
    for day in map(slice, date_offsets, [*date_offsets[1:], None]):
        ratings_before[day] = ratings[team_idx[day]]
        change = rating_change(
            ratings_before[day], ratings[opponent_idx[day]], results[day]
        )
        np.add.at(ratings, team_idx[day], change)
        ratings_after[day] = ratings[team_idx[day]]
    rated = sides.select(LINE_COLUMNS).append_column("rating_before", [ratings_before])
    return rated.append_column("rating_after", [ratings_after])


def _rate_single_dates(sides: DataFrame) -> DataFrame:
    """Rate one date per league. Its games share starting ratings, so they can run in parallel."""
    opponents = sides.select(
        "game_id", col("team_id").alias("opponent_id"), col("rating").alias("opposed")
    )
    change = rating_change(col("rating"), col("opposed"), col("result"))
    by_team = sides.join(opponents, ["game_id", "opponent_id"]).groupBy(*TEAM_KEY)
    return splittable_join(
        sides, by_team.agg(F.sum(change).alias("change")), TEAM_KEY
    ).select(
        *LINE_COLUMNS,
        col("rating").alias("rating_before"),
        (col("rating") + col("change")).alias("rating_after"),
    )


def _assign_date_batches(sides: DataFrame) -> DataFrame:
    """Assign each league's dates to batches (`era`). An oversized (`crowded`) date gets its own."""
    batch_size = max(limits.task_rows(sides.sparkSession) // 2, 1)
    league_window = Window.partitionBy("league_id")
    rows_before = F.sum("count").over(league_window.orderBy("game_date")) - col("count")
    return (
        sides.groupBy("league_id", "game_date")
        .count()
        .withColumn("stretch", floor(rows_before / batch_size))
        .withColumn("crowded", col("count") > batch_size)
        .withColumn(
            "era", dense_rank().over(league_window.orderBy("stretch", "crowded"))
        )
        .select("league_id", "game_date", "crowded", "era")
    )


def _replay_date_batches(sides: DataFrame) -> DataFrame:
    history_path = new_temp_path(sides.sparkSession, "elo")
    read_ratings = sides.sparkSession.read.schema(_RATINGS_SCHEMA).parquet
    batches, num_batches = materialize_with_metric(
        _assign_date_batches(sides), "eras", F.max("era")
    )
    sides = materialize(
        sides.join(batches, ["league_id", "game_date"]), "sides", partition_by="era"
    )
    ratings = sides.select(*TEAM_KEY, lit(START_RATING).alias("rating")).distinct()
    for batch_id in range(1, num_batches + 1):
        ratings = materialize(ratings, "ratings")
        batch = sides.filter(col("era") == batch_id).join(ratings, TEAM_KEY)
        rated = _replay_in_tasks(batch.filter(~col("crowded")))
        rated.union(_rate_single_dates(batch.filter("crowded"))).write.parquet(
            f"{history_path}/{batch_id}"
        )
        latest_ratings = (
            read_ratings(f"{history_path}/{batch_id}")
            .groupBy(*TEAM_KEY)
            .agg(max_by("rating_after", "game_date").alias("reached"))
        )
        ratings = ratings.join(latest_ratings, TEAM_KEY, "left").select(
            *TEAM_KEY, coalesce("reached", "rating").alias("rating")
        )
    return read_ratings(f"{history_path}/*")
