"""Revenue by genre and age rating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    explode,
    lit,
    lower,
    size,
    split,
    trim,
    upper,
    when,
    zeroifnull,
)

from boxtally.plans.draft.scores import get_latest_revenue
from boxtally.plans.mart.build import DRAFT_YEAR
from boxtally.plans.mart.sheets import read_sheets_from_tables
from boxtally.registry import job
from boxtally.sources.tables import read_table


def parse_genres(genres: Column) -> Column:
    """Split a comma-separated string into trimmed, lowercase genres, dropping empty entries."""
    return array_remove(split(trim(lower(genres)), " *, *"), "")


@job
def genre_rating_totals(
    spark: SparkSession, data_dir: str, year: int = DRAFT_YEAR
) -> DataFrame:
    """Sum the latest revenue by genre, age rating, both and overall, without double counting.

    A null genre or rating marks a total across that dimension. A title with several genres counts
    towards each of them, so the genre rows do not sum to the grand total.
    """
    sheets = read_sheets_from_tables(spark, data_dir)
    revenue = get_latest_revenue(
        read_table(spark, data_dir, "chart_snapshots"), sheets, year
    )
    genres = parse_genres(col("genres"))
    rating = upper(trim("rated"))
    ratings = sheets.ratings.distinct().withColumnRenamed("movie", "title")
    enriched = revenue.join(ratings, "title", "left").select(
        "title",
        "revenue",
        explode(when(size(genres) > 0, genres).otherwise(lit(["unknown"]))).alias(
            "genre"
        ),
        when(rating != "", rating).otherwise("UNKNOWN").alias("rated"),
    )
    # Deduplicate titles within each group before summing.
    grouping_sets = [["genre", "rated"], ["genre"], ["rated"]]
    deduplicated = enriched.groupingSets(
        [["title", "revenue", *group_keys] for group_keys in grouping_sets],
        *enriched.columns,
    ).count()
    aggregates = count("*").alias("titles"), zeroifnull(F.sum("revenue")).alias(
        "total_revenue"
    )
    return (
        deduplicated.groupBy("genre", "rated")
        .agg(*aggregates)
        .unionByName(revenue.agg(*aggregates), allowMissingColumns=True)
    )
