"""Shared helpers to train forecast models, save them and evaluate them on held-out data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.ml import Predictor, Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import ArrayType

from boxtally.session import run_concurrently
from boxtally.sources.literals import create_local_df
from boxtally.sources.parquet import save_table

log = logging.getLogger(__name__)


def select_training_rows(
    examples: DataFrame, feature_columns: Sequence[str], neutral: list[float]
) -> DataFrame:
    """Return the features and label of the examples marked `is_training`.

    If there are none, return one placeholder row with zero or empty features per `neutral` label,
    so that the model predicts a neutral outcome.
    """
    train_df = examples.filter("is_training").select(*feature_columns, "label")
    if not train_df.isEmpty():
        return train_df
    empty_features = [
        [] if isinstance(field.dataType, ArrayType) else 0
        for field in train_df.schema[:-1]
    ]
    return create_local_df(
        train_df.sparkSession,
        ([*empty_features, label] for label in neutral),
        train_df.schema,
    )


def make_feature_assembler(*feature_columns: str) -> Callable[[DataFrame], DataFrame]:
    return VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel,
    feature_columns: Sequence[str],
) -> Column:
    """Return the linear predictor as a column expression, avoiding a feature vector per row."""
    weights = zip(feature_columns, model.coefficients.toArray().tolist(), strict=True)
    return sum((col(name) * weight for name, weight in weights), lit(model.intercept))


def fit_and_forecast(
    estimator: Predictor,
    train_df: DataFrame,
    forecast: Callable[[Transformer], DataFrame],
    metrics: dict[str, Column],
    model_dir: str,
) -> DataFrame:
    """Fit a model and return its forecasts, saving both and their `metrics` under `model_dir`."""
    spark = train_df.sparkSession
    model = estimator.fit(train_df)
    forecasts, _ = run_concurrently(
        spark,
        [
            lambda: save_table(forecast(model), model_dir, "forecasts"),
            lambda: model.write().overwrite().save(f"{model_dir}/model"),
        ],
    )
    report = forecasts.agg(
        count("*").alias("forecasts"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    log.info(
        "%s: %s", model_dir, save_table(report, model_dir, "report").first().asDict()
    )
    return forecasts
