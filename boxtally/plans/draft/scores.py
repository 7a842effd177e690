"""The mart's two scoring inputs: each title's revenue, and its drafters and their multipliers.

A title's mart rows are the Cartesian product of its revenue records and its picks. The best row
therefore pairs the highest revenue with the highest multiplier, so the reports aggregate each side
before joining instead of building the full product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from boxtally.functions.aggregates import last_amount
from boxtally.functions.casts import is_finite
from boxtally.operators.joins import splittable_join
from boxtally.plans.mart.build import parse_scraped_amount
from boxtally.plans.mart.sheets import (
    Sheets,
    split_rules,
    cast_manual_adds,
    get_suppressed_titles,
)


def get_scraped_revenue(snapshots: DataFrame, year: int) -> DataFrame:
    """Return `title`, `day` and `revenue` for a year's snapshot rows with a non-null title."""
    return snapshots.filter(
        (col("release_year") == year) & col("release_group").isNotNull()
    ).select(
        col("release_group").alias("title"),
        col("scraped_date").alias("day"),
        parse_scraped_amount("worldwide").alias("revenue"),
    )


def manual_revenue(sheets: Sheets) -> DataFrame:
    """Return `title`, `day` and `revenue` for manual entries. `day` and `revenue` may be null."""
    return cast_manual_adds(sheets.manual_adds).select(
        "title", col("first_seen_date").alias("day"), "revenue"
    )


def get_latest_per_title(df: DataFrame) -> DataFrame:
    """Return each title's latest day and its maximum revenue on that day. Nulls sort lowest."""
    latest = F.max(struct("day", "revenue")).alias("latest")
    return df.groupBy("title").agg(latest).select("title", "latest.*")


def get_latest_scraped_revenue(scraped: DataFrame, sheets: Sheets) -> DataFrame:
    """Like `get_latest_per_title`, for scraped rows, excluding titles suppressed by the sheets."""
    revenue = last_amount(col("revenue"), unix_date("day"), "int")
    return (
        scraped.groupBy("title")
        .agg(F.max("day").alias("day"), revenue.alias("revenue"))
        .join(get_suppressed_titles(sheets), "title", "left_anti")
    )


def get_latest_revenue(
    snapshots: DataFrame, sheets: Sheets, year: int, blank_is_least: bool = False
) -> DataFrame:
    """Return one row per mart title, with its latest `day` and maximum `revenue` on that day.

    A blank manual revenue is treated as 0. With `blank_is_least`, which scoring uses, a blank is
    only selected if the day has no other value, not even a negative one.
    """
    scraped = get_latest_scraped_revenue(get_scraped_revenue(snapshots, year), sheets)
    manual = manual_revenue(sheets)
    manual = get_latest_per_title(
        manual if blank_is_least else manual.fillna(0, ["revenue"])
    )
    return scraped.unionByName(manual.fillna(0, ["revenue"]))


def get_max_multipliers(sheets: Sheets, group_keys: Sequence[str]) -> DataFrame:
    """Return the maximum finite multiplier per `group_keys` and title, omitting groups with none.

    `group_keys` may include any of the mart columns `round_drafted`, `overall_pick` and `name`.
    Rules are first aggregated to one row per movie and per round, so duplicates cause no join
    fan-out.
    """
    rules = split_rules(sheets.rules)
    movie_multipliers = rules.movie_multipliers.groupBy("movie").agg(
        _max_finite(col("multiplier")).alias("by_movie"),
        bool_and(isnotnull("multiplier")).alias("movie_decides"),
    )
    round_multipliers = rules.round_multipliers.groupBy("round").agg(
        _max_finite(coalesce("multiplier", lit(1))).alias("by_round"),
        lit(True).alias("round_decides"),
    )
    fallback_multiplier = when(col("round_decides"), col("by_round")).otherwise(1)
    # An unparseable movie rule produces a mart row that falls back to the round's multiplier.
    max_multiplier = when(col("movie_decides"), col("by_movie")).otherwise(
        greatest("by_movie", fallback_multiplier)
    )
    return (
        sheets.picks.transform(splittable_join, movie_multipliers, ["movie"], "left")
        .transform(splittable_join, round_multipliers, ["round"], "left")
        .withColumnsRenamed(
            {"round": "round_drafted", "drafter_name": "name", "movie": "title"}
        )
        .groupBy(*group_keys, "title")
        .agg(F.max(max_multiplier).cast("double").alias("multiplier"))
        .filter(col("multiplier").isNotNull())
    )


def holdings(sheets: Sheets) -> DataFrame:
    """Return each named drafter's distinct titles with their multipliers."""
    return get_max_multipliers(sheets, ["name"]).filter(col("name") != "")


def score() -> Column:
    return zeroifnull("revenue") * col("multiplier")


def with_scores(
    picks: DataFrame, snapshots: DataFrame, sheets: Sheets, year: int
) -> DataFrame:
    """Add `revenue` and `score` to drafted titles, dropping titles that are not in the mart."""
    revenue = get_latest_revenue(snapshots, sheets, year, blank_is_least=True)
    return splittable_join(picks, revenue, ["title"]).withColumn("score", score())


def _max_finite(value: Column) -> Column:
    return F.max(when(is_finite(value), value))
