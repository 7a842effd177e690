"""The mart as DataFrame steps: revenue figures on one side, what the sheets say on the other.

The sheets are first combined into one table of terms per title. The figures, which are the large
side, then meet a single join: a broadcast while the terms are small, and otherwise one shuffle in
which adaptive execution splits a hot title.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from boxtally.functions.casts import start_of_day, parse_money
from boxtally.operators.groups import has_hot_group
from boxtally.operators.joins import left_join
from boxtally.plans.mart.sheets import (
    Sheets,
    split_rules,
    cast_manual_adds,
    get_suppression_rows,
)
from boxtally.workspace import materialize

DRAFT_YEAR = 2025

# The mart's amounts, with the snapshot columns they are read from.
AMOUNT_SOURCE_COLUMNS = {
    "revenue": "worldwide",
    "domestic_rev": "domestic",
    "foreign_rev": "foreign_gross",
}


class TitleTerms(NamedTuple):
    """What the sheets say about each title, and whether one title dominates the sheets."""

    rows: DataFrame
    has_hot_title: bool


def parse_scraped_amount(column: str, int_type: str = "int") -> Column:
    """Money text as the mart counts it: 0 if it is missing, unreadable or too large."""
    return coalesce(parse_money(column, int_type), lit(0))


def parse_scraped_figures(snapshots: DataFrame, int_type: str = "int") -> DataFrame:
    """One typed row per snapshot row."""
    return snapshots.select(
        col("release_group").alias("title"),
        *(
            parse_scraped_amount(source, int_type).alias(name)
            for name, source in AMOUNT_SOURCE_COLUMNS.items()
        ),
        start_of_day(col("scraped_date")).alias("loaded_date"),
        "release_year",
    )


def parse_figures_for_year(snapshots: DataFrame, year: int) -> DataFrame:
    return parse_scraped_figures(snapshots.filter(col("release_year") == year)).drop(
        "release_year"
    )


def parse_manual_figures(manual_adds: DataFrame, int_type: str = "int") -> DataFrame:
    """One typed row per hand-entered row, dated by its release."""
    return cast_manual_adds(manual_adds, int_type).select(
        "title",
        *AMOUNT_SOURCE_COLUMNS,
        start_of_day(col("first_seen_date")).alias("loaded_date"),
    )


def title_terms(sheets: Sheets) -> TitleTerms:
    """Per title, one row for each combination of its picks, ratings and rules.

    Repeated sheet rows multiply on purpose: a title picked twice counts for both picks. The table
    is written so that its true size decides how it is joined.
    """
    rules = split_rules(sheets.rules)
    by_title = [
        sheets.picks,
        sheets.ratings,
        rules.movie_multipliers.toDF("movie", "by_movie"),
    ]
    mentions = (
        get_suppression_rows(sheets)
        .select("title", lit(True))
        .toDF("movie", "withheld")
    )
    for sheet in by_title:
        mentions = mentions.union(sheet.select("movie", lit(False)))
    hot = has_hot_group(mentions, ["movie"])

    terms = mentions.groupBy("movie").agg(F.max("withheld").alias("withheld"))
    for sheet in by_title:
        terms = left_join(terms, sheet, "movie", hot)
    terms = terms.join(
        rules.round_multipliers.toDF("round", "by_round"), "round", "left"
    ).select(
        col("movie").alias("title"),
        "withheld",
        col("round").alias("round_drafted"),
        "overall_pick",
        coalesce("by_movie", "by_round").alias("multiplier"),
        col("drafter_name").alias("name"),
        "rated",
        "genres",
    )
    return TitleTerms(materialize(terms, "terms"), hot)


def build_mart_rows(
    scraped: DataFrame, manual: DataFrame | None, terms: TitleTerms
) -> DataFrame:
    """Every figure that counts, with its pick, its rating and its multiplier.

    Scraped figures count unless their title is overridden or excluded. Hand-entered ones always
    do; pass None for them when adding to a mart that already has them.
    """
    figures = scraped.withColumn("is_scraped", lit(True))
    if manual is not None:
        figures = figures.unionByName(manual.withColumn("is_scraped", lit(False)))
    return (
        left_join(figures, terms.rows, "title", terms.has_hot_title)
        .filter(~(col("is_scraped") & col("withheld").eqNullSafe(True)))
        .select(
            *scraped.columns,
            "round_drafted",
            "overall_pick",
            coalesce("multiplier", lit(1).cast("float")).alias("multiplier"),
            "name",
            "rated",
            "genres",
        )
    )
