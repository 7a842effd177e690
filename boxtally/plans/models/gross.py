"""Forecast a title's fourth-week gross from its first-week performance and genres."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Transformer
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    max_by,
    when,
)

from boxtally.operators.ranking import with_median_flag
from boxtally.plans.charts.gross import TITLE_KEY, daily_gross, read_snapshots
from boxtally.plans.draft.genres import parse_genres
from boxtally.plans.models.training import (
    make_feature_assembler,
    fit_and_forecast,
    select_training_rows,
)
from boxtally.registry import job
from boxtally.sources.tables import read_table
from boxtally.workspace import materialize, resolve_output_folder

TRAINING_END = date(2025, 3, 1)
FIRST_WEEK = (0, 6)
FOURTH_WEEK = (21, 27)
GENRE_BUCKETS = 128

# The target is the log growth between the two weeks. Huber loss is linear for residuals above this
# threshold, which limits the influence of scraping errors on the fit.
HUBER_DELTA = 0.2

# Bound on log growth that keeps each forecast a positive, finite double.
MAX_LOG_GROWTH = 600.0

# The share of first-week gross earned by these days measures how front-loaded a title is.
SHAPE_DAYS = (0, 2, 4)

NUMERIC_FEATURES = [
    *(f"share_by_day_{day}" for day in SHAPE_DAYS),
    *(f"opened_on_{weekday}" for weekday in range(7)),
    "days_unseen",
    "log_early_gross",
]


def build_opening_week_examples(
    snapshots: DataFrame, ratings: DataFrame, training_end: date
) -> DataFrame:
    """Build one labelled example per title that is still listed in its fourth week."""
    opening_date = F.min("scraped_date").over(Window.partitionBy(*TITLE_KEY))
    days = daily_gross(snapshots).filter(col("gross") > 0)
    age = col("age")
    early_gross = col("early_gross")

    def last_gross(first_day: int, last_day: int) -> Column:
        return max_by("gross", when(age.between(first_day, last_day), age))

    def first_week_share(day: int) -> Column:
        return _clip(last_gross(0, day) / last_gross(*FIRST_WEEK), 0, 1)

    titles = (
        days.withColumn("age", datediff("scraped_date", opening_date))
        .groupBy(*TITLE_KEY)
        .agg(
            F.min("scraped_date").alias("opened"),
            last_gross(*FIRST_WEEK).alias("early_gross"),
            last_gross(*FOURTH_WEEK).alias("actual_gross"),
            *(first_week_share(day).alias(f"share_by_day_{day}") for day in SHAPE_DAYS),
            F.min(when(age <= FIRST_WEEK[1], FIRST_WEEK[1] - age)).alias("days_unseen"),
        )
        .filter(col("actual_gross").isNotNull())
    )
    genres = (
        ratings.select("movie", explode(parse_genres(col("genres"))).alias("genre"))
        .groupBy(col("movie").alias("title"))
        .agg(collect_set("genre").alias("genres"))
    )
    return titles.join(genres, "title", "left").withColumns(
        {
            **{
                f"opened_on_{day}": (F.weekday("opened") == day).cast("int")
                for day in range(7)
            },
            "log_early_gross": log(early_gross),
            "genres": coalesce("genres", array()),
            "growth": col("actual_gross") / early_gross,
            "label": log(col("actual_gross") / early_gross),
            "is_training": col("opened") < lit(training_end),
        }
    )


@job
def gross_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Forecast the fourth-week gross of later titles with a regression trained on earlier ones.

    The saved report compares its mean absolute log error against a median-growth baseline.
    """
    ratings = read_table(spark, data_dir, "movie_ratings")
    examples = build_opening_week_examples(
        read_snapshots(spark, data_dir), ratings, training_end
    )
    examples = materialize(examples, "examples")
    baseline_growth = _median_growth(examples)
    genre_hasher = HashingTF(
        inputCol="genres", outputCol="slots", numFeatures=GENRE_BUCKETS, binary=True
    )

    def with_features(df: DataFrame) -> DataFrame:
        return make_feature_assembler(*NUMERIC_FEATURES, "slots")(
            genre_hasher.transform(df)
        )

    def forecast(model: Transformer) -> DataFrame:
        growth = exp(_clip(col("prediction"), -MAX_LOG_GROWTH, MAX_LOG_GROWTH))
        return model.transform(
            with_features(examples.filter(~col("is_training")))
        ).select(
            *TITLE_KEY,
            "early_gross",
            "actual_gross",
            (col("early_gross") * growth).alias("predicted_gross"),
            (col("early_gross") * baseline_growth).alias("baseline_gross"),
        )

    def mean_abs_log_error(column: str) -> Column:
        return avg(F.abs(log(col(column) / col("actual_gross"))))

    # Approximate Huber regression with reweighted least squares, starting from the baseline.
    estimator = LinearRegression(solver="normal", regParam=0.01, weightCol="weight")
    train_df = with_features(
        select_training_rows(examples, [*NUMERIC_FEATURES, "genres"], neutral=[0.0])
    )
    initial_model = estimator.fit(
        _with_huber_weights(
            train_df.withColumn("prediction", log(lit(baseline_growth)))
        )
    )
    return fit_and_forecast(
        estimator,
        _with_huber_weights(initial_model.transform(train_df)),
        forecast,
        {
            "model_error": mean_abs_log_error("predicted_gross"),
            "baseline_error": mean_abs_log_error("baseline_gross"),
        },
        f"{resolve_output_folder(spark, out_dir)}/gross_forecast",
    ).drop("baseline_gross")


def _with_huber_weights(predictions: DataFrame) -> DataFrame:
    floored_residual = greatest(
        F.abs(col("label") - col("prediction")), lit(HUBER_DELTA)
    )
    return predictions.withColumn("weight", HUBER_DELTA / floored_residual).drop(
        "prediction"
    )


def _median_growth(examples: DataFrame) -> float:
    train_df = examples.filter("is_training").select(
        "is_training", "growth", *TITLE_KEY
    )
    flagged = with_median_flag(
        train_df, ["is_training"], ["growth", *TITLE_KEY], "is_middle"
    )
    return flagged.filter("is_middle").agg(avg("growth")).first()[0] or 1.0


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
