"""Current and daily historical draft standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    explode,
    lead,
    nullifzero,
    size,
    struct,
)

from boxtally import limits
from boxtally.functions.aggregates import sum_scores
from boxtally.functions.casts import date_array
from boxtally.operators.joins import splittable_join
from boxtally.operators.ranking import with_rank
from boxtally.plans.draft import scores
from boxtally.plans.mart.build import DRAFT_YEAR
from boxtally.plans.mart.sheets import (
    Sheets,
    read_sheets_from_tables,
    get_suppressed_titles,
)
from boxtally.registry import job
from boxtally.sources.parquet import count_rows_by_partition
from boxtally.sources.tables import read_table


@job
def draft_standings(
    spark: SparkSession, data_dir: str, year: int = DRAFT_YEAR
) -> DataFrame:
    """Rank drafters by total score, where each title scores its latest revenue times multiplier.

    Titles are deduplicated per drafter. Tied scores get the same rank.
    """
    sheets = read_sheets_from_tables(spark, data_dir)
    snapshots = read_table(spark, data_dir, "chart_snapshots")
    totals = (
        scores.with_scores(scores.holdings(sheets), snapshots, sheets, year)
        .groupBy("name")
        .agg(
            count("*").alias("titles"),
            F.sum("revenue").alias("total_revenue"),
            sum_scores(col("score")).alias("total_score"),
            F.min(struct(-col("score"), "title")).getField("title").alias("best_title"),
        )
    )
    return with_rank(totals, [], "name", "total_score", "standing", sliced=True)


def forward_fill_daily_revenue(
    snapshots: DataFrame, sheets: Sheets, year: int
) -> DataFrame:
    """Return the latest known `revenue` for each drafted title on each scrape date (`as_of`).

    Each value is forward-filled across scrape dates until the title's next revenue record.
    """
    drafted_titles = sheets.picks.select(col("movie").alias("title")).distinct()
    eligible_titles = drafted_titles.join(
        get_suppressed_titles(sheets), "title", "left_anti"
    )
    revenue_by_day = (
        splittable_join(
            scores.get_scraped_revenue(snapshots, year),
            eligible_titles,
            ["title"],
            "semi",
        )
        .unionByName(scores.manual_revenue(sheets))
        .groupBy("title", "day")
        .agg(F.max("revenue").alias("revenue"))
    )
    # There is at most one scrape date per calendar day, so they fit in a single array literal.
    scrape_counts = count_rows_by_partition(
        snapshots.filter(col("release_year") == year), ["scraped_date"]
    )
    scrape_dates = date_array(day for (day,) in scrape_counts)
    # A manual revenue entry may fall between two scrape dates or have a null date.
    start_index = coalesce(
        nullifzero(array_position(scrape_dates, col("day"))).cast("int"),
        size(F.filter(scrape_dates, lambda day: day < col("day"))) + 1,
    )
    end_index = lead("start", 1, len(scrape_counts) + 1).over(
        Window.partitionBy("title").orderBy("day")
    )
    return (
        revenue_by_day.withColumn("start", start_index)
        .withColumn(
            "stands_on", F.slice(scrape_dates, "start", end_index - col("start"))
        )
        .select("title", explode("stands_on").alias("as_of"), "revenue")
    )


@job
def draft_standings_by_day(
    spark: SparkSession, data_dir: str, year: int = DRAFT_YEAR
) -> DataFrame:
    """Compute the standings for every scrape date using forward-filled revenue.

    Returns one row per date and drafter who has a title with known revenue as of that date.
    Undated manual revenue applies from the first scrape date.
    """
    sheets = read_sheets_from_tables(spark, data_dir)
    totals = (
        forward_fill_daily_revenue(
            read_table(spark, data_dir, "chart_snapshots"), sheets, year
        )
        .transform(splittable_join, scores.holdings(sheets), ["title"])
        .groupBy("as_of", "name")
        .agg(
            count("*").alias("titles"), sum_scores(scores.score()).alias("total_score")
        )
    )
    # The total pick count is an upper bound on the number of drafters per date.
    use_sliced_rank = sheets.picks.count() > limits.hot_group_rows(spark)
    return with_rank(
        totals, ["as_of"], "name", "total_score", "standing", use_sliced_rank
    )
