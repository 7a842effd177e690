"""Revenue and ranking trends over each title's run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_sub,
    datediff,
    desc,
    expr,
    lag,
    max_by,
    try_subtract,
    try_sum,
    unix_date,
    when,
)

from boxtally import limits
from boxtally.functions.aggregates import safe_divide
from boxtally.operators.groups import process_hot_groups_separately
from boxtally.operators.ranking import top_rows, with_rank
from boxtally.plans.charts.gross import (
    SCRAPE_KEY,
    TITLE_KEY,
    title_run_window,
    daily_gross,
    read_snapshots,
    valid_chart_lines,
)
from boxtally.registry import job
from boxtally.workspace import materialize, materialize_with_metric

DAYS_PER_WEEK = 7


@job
def daily_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative gross into incremental revenue per scrape, with a rolling 7-day sum.

    The first row after a gap covers all the elapsed days. `takings` is null on a title's first day.
    """
    date_window = Window.partitionBy(*TITLE_KEY).orderBy("day")
    deltas = (
        daily_gross(read_snapshots(spark, data_dir))
        .withColumn("day", unix_date("scraped_date"))
        .withColumns(
            {
                "days_elapsed": col("day") - lag("day").over(date_window),
                "takings": try_subtract("gross", lag("gross").over(date_window)),
            }
        )
    )
    rolling_window = date_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    return deltas.withColumn(
        "takings_7d", try_sum("takings").over(rolling_window)
    ).drop("day")


@job
def weekly_top_titles(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Find the titles with the largest gain per chart and week (Monday to Sunday).

    The gain is the week's last gross minus the last one before that week. Ties are broken by title.
    """
    weekday = F.weekday("scraped_date")
    # Taking one maximum per weekday finds the week's last gross in a single hash aggregation.
    gross_latest_first = [
        F.max(when(weekday == day, col("gross")))
        for day in reversed(range(DAYS_PER_WEEK))
    ]
    weekly = (
        valid_chart_lines(read_snapshots(spark, data_dir))
        .groupBy(*TITLE_KEY, date_sub("scraped_date", weekday).alias("week_start"))
        .agg(coalesce(*gross_latest_first).alias("week_gross"))
    )
    previous_gross = lag("week_gross", 1, 0).over(
        Window.partitionBy(*TITLE_KEY).orderBy("week_start")
    )
    gains = weekly.withColumn("gain", try_subtract("week_gross", previous_gross))
    top_titles = top_rows(
        gains, ["release_year", "week_start"], [desc("gain"), "title"], count
    )
    return top_titles.select(
        "release_year", "week_start", "place", "title", "week_gross", "gain"
    )


@job
def title_run_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each title's run: opening week gross, final gross and duration.

    `multiple` is the final gross divided by the opening week gross. `days_to_90` is the number of
    days taken to reach 90% of the final gross.
    """
    title_window = Window.partitionBy(*TITLE_KEY)
    daily = daily_gross(read_snapshots(spark, data_dir)).withColumns(
        {
            "age": datediff("scraped_date", F.min("scraped_date").over(title_window)),
            "final": max_by("gross", "scraped_date").over(title_window),
        }
    )
    age_days = col("age")
    final_gross = col("final")
    ceil_90_percent = final_gross - expr("final div 10")
    reached_90_percent = (final_gross > 0) & (col("gross") >= ceil_90_percent)
    opening_gross = max_by("gross", when(age_days < DAYS_PER_WEEK, age_days))
    return daily.groupBy(*TITLE_KEY).agg(
        F.min("scraped_date").alias("first_date"),
        F.max("scraped_date").alias("last_date"),
        F.count("*").alias("days_listed"),
        opening_gross.alias("opening_gross"),
        F.max(final_gross).alias("final_gross"),
        safe_divide(F.max(final_gross), opening_gross).alias("multiple"),
        F.min(when(reached_90_percent, age_days)).alias("days_to_90"),
    )


@job
def daily_chart_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every title on every scrape date, including its previous rank and best rank to date.

    Equal grosses share a rank. A title absent from the previous scrape has a null previous rank.
    """
    charts = materialize(daily_gross(read_snapshots(spark, data_dir)), "charts")
    date_window = Window.partitionBy("release_year").orderBy("scraped_date")
    scrape_counts = charts.groupBy(*SCRAPE_KEY).count()
    is_hot_group = col("count") > limits.hot_group_rows(spark)
    scrape_dates, has_hot_groups = materialize_with_metric(
        scrape_counts.withColumn("previous", lag("scraped_date").over(date_window)),
        "calendar",
        bool_or(is_hot_group),
    )
    ranked = process_hot_groups_separately(
        charts,
        (
            scrape_dates.filter(is_hot_group).select(*SCRAPE_KEY)
            if has_hot_groups
            else None
        ),
        lambda df, sliced: with_rank(
            df, SCRAPE_KEY, "title", "gross", "chart_rank", sliced
        ),
    )
    rank_history = ranked.withColumns(
        {
            "last_listed": lag("scraped_date").over(title_run_window()),
            "last_rank": lag("chart_rank").over(title_run_window()),
            "best_rank": F.min("chart_rank").over(title_run_window()),
        }
    )
    previous_rank = when(col("last_listed") == col("previous"), col("last_rank"))
    return rank_history.join(scrape_dates, SCRAPE_KEY).select(
        *SCRAPE_KEY,
        "title",
        "gross",
        "chart_rank",
        previous_rank.alias("previous_rank"),
        "best_rank",
    )
