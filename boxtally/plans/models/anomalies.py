"""Estimate the probability that each scraped gross value is a scraping error.

Runs follow a common growth curve, steep at first and then flat, which is estimated as the median
growth at each stage of a run. Using this curve, each neighbouring observation predicts a value, and
the median prediction is robust to an erroneous neighbour. The typical residual of valid values is
also estimated per stage.

Films that share a title are first split into separate runs by revenue path.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_distinct,
    datediff,
    exp,
    expm1,
    first,
    floor,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    log10,
    log2,
    percentile_approx,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from boxtally.operators.joins import splittable_join
from boxtally.operators.shaping import task_count
from boxtally.plans.charts.gross import TITLE_KEY, read_snapshots
from boxtally.plans.charts.paths import (
    RUN_KEY,
    RUN_DAY_KEYS,
    assign_revenue_paths,
    level,
    aggregate_run_days,
)
from boxtally.registry import job
from boxtally.sources.parquet import HIGH_COMPRESSION_CODEC, save_table
from boxtally.workspace import materialize, resolve_output_folder

# Each early day is its own stage. Later days are binned into this many stages per doubling of age.
STAGES_PER_DOUBLING = 8

NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)

# Prior: one in this many values is an error, typically off by an order of magnitude.
FIGURES_PER_ERROR = 200
ERROR_SCALE = math.log(10)

# Lower bound on the residual scale. A relative error this small is normal even in a flat run.
MIN_SPREAD = 0.005

# Partitions with fewer rows than this do not justify a separate percentile sketch.
SKETCH_ROWS = 50_000


def run_window() -> WindowSpec:
    return Window.partitionBy(*RUN_KEY).orderBy("scraped_date")


def group_for_percentiles(materialized: DataFrame, *keys: str) -> GroupedData:
    """Coalesce and group a materialized table, as each sketch merge shifts the percentiles."""
    return materialized.coalesce(materialized.count() // SKETCH_ROWS + 1).groupBy(*keys)


def build_run_day_stages(figures: DataFrame) -> DataFrame:
    """Return `aggregate_run_days` with each day's `stage` and daily change in log gross (`step`).

    Runs that predate scraping may be older than they appear, so they get separate stages. So do
    titles with many revenue paths, binned by log10 of the count, as their paths are less reliable.
    """
    chart_starts = figures.groupBy("release_year").agg(
        F.min("scraped_date").alias("began")
    )
    path_count_bins = figures.groupBy(*TITLE_KEY).agg(
        floor(log10(count_distinct("path"))).alias("crowd")
    )
    age_bin = floor(STAGES_PER_DOUBLING * log2(datediff("scraped_date", "opened") + 1))
    stage = struct(
        age_bin.alias("age"),
        (col("opened") == col("began")).alias("was_running"),
        zeroifnull("crowd").alias("crowd"),
    )
    days = aggregate_run_days(figures)
    return (
        splittable_join(
            days,
            materialize(path_count_bins.filter("crowd > 0"), "crowds"),
            TITLE_KEY,
            "left",
        )
        .withColumns(
            {
                "opened": first("scraped_date").over(run_window()),
                "days": datediff(
                    "scraped_date", lag("scraped_date").over(run_window())
                ),
                "rise": level() - lag(level()).over(run_window()),
            }
        )
        .join(materialize(chart_starts, "charts"), "release_year")
        .withColumns({"stage": stage, "step": col("rise") / col("days")})
        .drop("opened", "began", "rise", "crowd")
    )


def with_expected_level(days: DataFrame) -> DataFrame:
    """Add the stage's median daily `growth` and the log gross `expected` from neighbouring days."""
    # One row per stage.
    growth_curve = group_for_percentiles(days, "stage").agg(
        percentile_approx("step", 0.5, 1000).alias("growth")
    )
    cumulative_growth = F.sum(zeroifnull(col("growth") * col("days"))).over(
        run_window()
    )
    detrended = col("size")
    neighbours = array(
        *(lead(detrended, offset).over(run_window()) for offset in NEIGHBOUR_OFFSETS)
    )
    # The descending sort puts missing (null) neighbours last.
    neighbour_count = sum(
        get("sizes", i).isNotNull().cast("int") for i in range(len(NEIGHBOUR_OFFSETS))
    )
    high = get("sizes", shiftright(neighbour_count - 1, 1))
    low = get("sizes", shiftright(neighbour_count, 1))
    # Use the closer of two middle values so that one bad neighbour cannot cause a false positive.
    median = when(F.abs(high - detrended) < F.abs(low - detrended), high).otherwise(low)
    return (
        days.repartition(task_count(days), *RUN_KEY)
        .join(broadcast(growth_curve), "stage")
        .withColumn("size", level() - cumulative_growth)
        .withColumn("sizes", sort_array(neighbours, asc=False))
        .withColumn("expected", level() + median - detrended)
        .drop("days", "step", "size", "sizes")
    )


def join_figures_to_days(figures: DataFrame, days: DataFrame) -> DataFrame:
    """Attach the run-day columns to each gross value. Days with a single value skip the join."""
    multi_value_days = days.filter("figure_count > 1").drop("gross", "row_count")
    joined = splittable_join(
        figures.filter("is_tangled").drop("is_tangled"), multi_value_days, RUN_DAY_KEYS
    )
    joined = materialize(joined, "crowded-days")
    return days.filter("figure_count = 1").unionByName(joined).drop("figure_count")


def error_probability(residual: Column, scale: Column) -> Column:
    """Return the posterior probability of an error (Laplace) vs. a valid value (t, 3 d.f.)."""
    valid_likelihood = 2 / (
        math.pi * math.sqrt(3) * scale * (1 + (residual / scale) ** 2 / 3) ** 2
    )
    error_likelihood = exp(-least(F.abs(residual) / ERROR_SCALE, lit(1))) / (
        2 * ERROR_SCALE
    )
    return error_likelihood / (
        error_likelihood + (FIGURES_PER_ERROR - 1) * valid_likelihood
    )


@job
def gross_anomaly_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each distinct parseable gross value per title and day by its error probability.

    Saves the fitted growth curve. Values without neighbours get the prior probability, and
    negative totals always score 1.
    """
    figures = assign_revenue_paths(read_snapshots(spark, data_dir)).filter(
        isnotnull("gross")
    )
    days = with_expected_level(
        materialize(
            build_run_day_stages(figures), "days", compression=HIGH_COMPRESSION_CODEC
        )
    )
    figures = join_figures_to_days(
        figures, materialize(days, "levels", compression=HIGH_COMPRESSION_CODEC)
    )
    residual = level() - col("expected")
    residual_scale = greatest(
        percentile_approx(F.abs(residual), 0.8, 1000), lit(MIN_SPREAD)
    )
    model = group_for_percentiles(figures, "stage", "growth").agg(
        residual_scale.alias("spread")
    )
    model = save_table(model, resolve_output_folder(spark, out_dir), "run_shape")
    score = when(col("gross") < 0, 1.0).otherwise(
        coalesce(error_probability(residual, col("spread")), lit(1 / FIGURES_PER_ERROR))
    )
    return figures.join(model, "stage").select(
        *TITLE_KEY,
        "scraped_date",
        "gross",
        "row_count",
        expm1("expected").alias("expected_gross"),
        score.alias("anomaly_score"),
    )
