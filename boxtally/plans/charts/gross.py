"""Daily gross per title, the base dataset for the chart reports.

A placeholder title can account for a third of all snapshot rows. `daily_gross` pre-aggregates them
to one row per day before the shuffle, so a title's window partition is bounded by the day count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from boxtally.functions.casts import parse_money
from boxtally.operators.shaping import with_pushdown_barrier
from boxtally.sources.tables import read_table

TITLE_KEY = ["release_year", "title"]
SCRAPE_KEY = ["release_year", "scraped_date"]


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chart_snapshots")


def parse_chart_lines(snapshots: DataFrame) -> DataFrame:
    """Extract each snapshot row's `title` and worldwide `gross`, which is null if unparseable."""
    return with_pushdown_barrier(snapshots, {"gross": parse_money("worldwide")}).select(
        "release_year", col("release_group").alias("title"), "scraped_date", "gross"
    )


def valid_chart_lines(snapshots: DataFrame) -> DataFrame:
    """Return the chart rows that have both a title and a gross."""
    return parse_chart_lines(snapshots).dropna()


def daily_gross(snapshots: DataFrame) -> DataFrame:
    """Return the maximum valid worldwide gross per release year, title and day."""
    by_title_and_date = valid_chart_lines(snapshots).groupBy(*TITLE_KEY, "scraped_date")
    return by_title_and_date.agg(F.max("gross").alias("gross"))


def title_run_window() -> WindowSpec:
    """Return a window partitioned by release year and title, ordered by scrape date."""
    return Window.partitionBy(*TITLE_KEY).orderBy("scraped_date")
