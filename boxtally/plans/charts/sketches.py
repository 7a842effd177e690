"""Sketch-based approximate aggregates that avoid shuffling every title or amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from boxtally.plans.charts.gross import (
    SCRAPE_KEY,
    TITLE_KEY,
    parse_chart_lines,
    read_snapshots,
)
from boxtally.registry import job
from boxtally.sources.parquet import save_table
from boxtally.workspace import resolve_output_folder

# 2^14 HyperLogLog registers: a standard error of 0.8%.
DISTINCT_PRECISION = 14

# KLL sketch size: a rank error of about 0.2%.
QUANTILE_SKETCH_SIZE = 1600
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A title is a heavy hitter if it has more than 1 / HEAVY_HITTER_DIVISOR of a year's rows.
HEAVY_HITTER_DIVISOR = 100

# Number of counters in the frequent-items sketch. It never undercounts, and overcounts by at most
# 0.05% of the rows.
MAX_TRACKED_TITLES = 5000


def title_summaries(snapshots: DataFrame) -> DataFrame:
    """Return the row count and a mergeable HyperLogLog sketch of titles for each scrape."""
    # Hash the titles first because the sketch would skip empty strings.
    title_hash = when(col("release_group").isNotNull(), xxhash64("release_group"))
    return snapshots.groupBy(*SCRAPE_KEY).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(title_hash, DISTINCT_PRECISION).alias("titles"),
    )


def estimate_distinct_titles(summaries: DataFrame) -> DataFrame:
    """Merge scrape sketches to estimate distinct titles per month, per release year and overall."""
    aggregates = (
        zeroifnull(F.sum("row_count")).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("titles")).alias("approx_titles"),
    )
    monthly = summaries.withColumn("scrape_month", trunc("scraped_date", "month"))
    grouping_sets = [["release_year", "scrape_month"], ["release_year"]]
    return (
        monthly.groupingSets(grouping_sets, "release_year", "scrape_month")
        .agg(*aggregates)
        .unionByName(summaries.agg(*aggregates), allowMissingColumns=True)
    )


@job
def approx_distinct_titles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct titles per month, per release year and overall from saved summaries.

    A null month marks a release year subtotal, and a null year marks the grand total.
    """
    summaries = title_summaries(read_snapshots(spark, data_dir))
    return estimate_distinct_titles(
        save_table(summaries, resolve_output_folder(spark, out_dir), "title_summaries")
    )


@job
def approx_gross_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper quantiles of worldwide gross for every scrape.

    All rows with a parseable amount are included, and each estimate is one of the input values.
    """
    # Unlike percentile_approx, this sketch returns amounts with full 64-bit precision.
    sketches = (
        parse_chart_lines(read_snapshots(spark, data_dir))
        .filter(col("gross").isNotNull())
        .groupBy(*SCRAPE_KEY)
        .agg(
            count("gross").alias("amount_count"),
            kll_sketch_agg_bigint("gross", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    return sketches.withColumns(
        {
            name: kll_sketch_get_quantile_bigint("sketch", lit(quantile))
            for name, quantile in QUANTILES.items()
        }
    ).drop("sketch")


@job
def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: titles with over 1% of a release year's rows, such as placeholders.

    There are no false negatives, but titles just below the threshold may be included.
    """
    top_titles = expr(
        f"approx_top_k(release_group, {2 * HEAVY_HITTER_DIVISOR}, {MAX_TRACKED_TITLES})"
    )
    return (
        read_snapshots(spark, data_dir)
        .filter(col("release_group").isNotNull())
        .groupBy("release_year")
        .agg(count("*").alias("year_rows"), top_titles.alias("frequent"))
        .select("*", inline("frequent").alias("title", "approx_rows"))
        .filter(col("approx_rows") * HEAVY_HITTER_DIVISOR > col("year_rows"))
        .select(*TITLE_KEY, "year_rows", "approx_rows")
    )
