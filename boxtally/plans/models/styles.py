"""Playing-style features, clustering and nearest-neighbour search for player seasons."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, greatest, lit, stddev_pop

from boxtally.operators.neighbours import nearest_neighbours
from boxtally.plans.basketball import logs
from boxtally.plans.basketball.logs import PLAYER_SEASON_KEY
from boxtally.plans.basketball.players import QUALIFYING_GAMES
from boxtally.plans.models.training import make_feature_assembler
from boxtally.registry import job
from boxtally.session import run_concurrently
from boxtally.sources.literals import create_local_df
from boxtally.sources.parquet import save_table
from boxtally.workspace import materialize_with_metric, resolve_output_folder

FEATURES = ("pts", "reb", "ast", "blk", "fg3a")
NUM_ARCHETYPES = 4

# k-means can converge to a poor local optimum, so it is run with this many different seeds.
NUM_INITIALIZATIONS = 4


def style_profiles(game_logs: DataFrame) -> DataFrame:
    """Return per-minute rates as z-scores across all qualifying player seasons."""
    rates = (
        game_logs.filter(logs.in_regular_season() & logs.has_minutes_played())
        .dropna(subset=list(FEATURES))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.count("*").alias("games"),
            *((F.sum(name) / F.sum("mins")).alias(name) for name in FEATURES),
        )
        .filter(col("games") >= QUALIFYING_GAMES)
    )
    moments = array(*(array(avg(name), stddev_pop(name)) for name in FEATURES))
    rates, feature_stats = materialize_with_metric(rates, "profiles", moments)
    # Treat a rate as constant if its standard deviation is within floating-point error.
    return rates.withColumns(
        {
            name: (
                (col(name) - mean) / stddev
                if stddev and stddev > 1e-12 * abs(mean)
                else lit(0.0)
            )
            for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
        }
    )


@job
def player_archetypes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster player seasons into four playing styles and save the centroids.

    The features are points, rebounds, assists, blocks and three-point attempts per minute.
    """
    profiles = make_feature_assembler(*FEATURES)(
        style_profiles(logs.player_lines(spark, data_dir))
    )
    # k-means needs at least two distinct points, which implies at least one positive z-score.
    if profiles.filter(greatest(*FEATURES) > 0).isEmpty():
        centroids, labelled = [[0.0] * len(FEATURES)], profiles.withColumn(
            "archetype", lit(0)
        )
    else:
        # Each init step finds a new centroid even if one outlier dominates the sampling weights.
        estimator = KMeans(
            k=NUM_ARCHETYPES,
            initSteps=NUM_ARCHETYPES - 1,
            maxIter=200,
            tol=1e-3,
            predictionCol="archetype",
        )
        fit_tasks = (
            partial(estimator.fit, profiles, {estimator.seed: seed})
            for seed in range(NUM_INITIALIZATIONS)
        )
        models = run_concurrently(spark, fit_tasks)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids, labelled = best_model.clusterCenters(), best_model.transform(
            profiles
        )

    schema = ", ".join(["archetype int", *(f"{name} double" for name in FEATURES)])
    centroid_rows = (
        [cluster_id, *centroid] for cluster_id, centroid in enumerate(centroids)
    )
    save_table(
        create_local_df(spark, centroid_rows, schema),
        resolve_output_folder(spark, out_dir),
        "archetypes",
    )
    return labelled.select(*PLAYER_SEASON_KEY, "games", "archetype")


@job
def similar_player_seasons(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """For each player season, find the most similar seasons of other players.

    Seasons are compared by their standardized per-minute rates, across all leagues and years.
    """
    profiles = style_profiles(logs.player_lines(spark, data_dir))
    return nearest_neighbours(profiles, PLAYER_SEASON_KEY, FEATURES, count)
