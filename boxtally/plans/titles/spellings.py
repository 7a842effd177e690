"""Detect misspelled titles and spelling variants by edit distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from boxtally.functions.text import normalize_title
from boxtally.operators.graphs import connected_components
from boxtally.operators.joins import splittable_join
from boxtally.operators.spelling import one_edit_links, edit_distance_join
from boxtally.plans.draft import scores
from boxtally.plans.mart.audits import read_chart_for_year
from boxtally.plans.mart.build import DRAFT_YEAR
from boxtally.plans.mart.sheets import read_sheets_from_tables
from boxtally.registry import job
from boxtally.sources.tables import read_table
from boxtally.workspace import materialize

MAX_SUGGESTION_EDITS = 2


@job
def title_match_suggestions(
    spark: SparkSession, data_dir: str, year: int = DRAFT_YEAR
) -> DataFrame:
    """Suggest a chart title for each drafted title that has no exact match.

    The suggestion is the closest title within an edit distance of two, ignoring case and leading or
    trailing spaces. It is null if there is no such title.
    """
    sheets = read_sheets_from_tables(spark, data_dir)
    all_titles = (
        read_chart_for_year(spark, data_dir, year)
        .select("title", lit(True).alias("charted"), lit(True).alias("known"))
        .union(sheets.manual_adds.select("title", lit(False), lit(True)))
        .union(sheets.picks.select("movie", lit(False), lit(False)))
    )
    titles = materialize(
        all_titles.filter(col("title") != "")
        .groupBy("title")
        .agg(F.max("charted").alias("charted"), F.max("known").alias("known"))
        .withColumn("form", normalize_title(col("title"))),
        "titles",
    )
    unmatched = (
        titles.filter(~col("known")).select("title", "form").toDF("movie", "probe")
    )
    candidates = (
        titles.filter("charted")
        .groupBy(col("form").alias("candidate"))
        .agg(F.min("title").alias("suggestion"))
    )
    best_matches = (
        edit_distance_join(
            unmatched.select("probe").distinct(),
            candidates.select("candidate"),
            MAX_SUGGESTION_EDITS,
        )
        .join(candidates, "candidate")
        .groupBy("probe")
        .agg(F.min(struct("distance", "suggestion")).alias("best"))
        .select("probe", "best.*")
    )
    return unmatched.join(best_matches, "probe", "left").select(
        "movie", "suggestion", "distance"
    )


@job
def draft_typo_losses(
    spark: SparkSession, data_dir: str, year: int = DRAFT_YEAR
) -> DataFrame:
    """Compute the score that each drafter loses to misspelled picks.

    A misspelled pick matches no revenue record and scores nothing. This job scores it as its
    suggested title, unless the drafter already holds that title.
    """
    sheets = read_sheets_from_tables(spark, data_dir)
    suggestions = title_match_suggestions(spark, data_dir, year).dropna()
    corrected_picks = (
        splittable_join(sheets.picks, suggestions, ["movie"])
        .withColumn("movie", col("suggestion"))
        .select(*sheets.picks.columns)
    )
    snapshots = read_table(spark, data_dir, "chart_snapshots")
    corrected_holdings = scores.holdings(sheets._replace(picks=corrected_picks))
    missed_holdings = corrected_holdings.join(
        scores.holdings(sheets), ["name", "title"], "left_anti"
    )
    return scores.with_scores(missed_holdings, snapshots, sheets, year).select(
        "name", "title", "revenue", "multiplier", col("score").alias("missed_score")
    )


@job
def title_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles connected by chains of single edits and pick a canonical title per group.

    Case and leading or trailing spaces are ignored. The canonical title has the most chart rows.
    """
    sheets = read_sheets_from_tables(spark, data_dir)
    all_titles = (
        read_table(spark, data_dir, "chart_snapshots")
        .select(col("release_group").alias("title"), lit(True).alias("charted"))
        .union(sheets.picks.select("movie", lit(False)))
        .union(sheets.ratings.select("movie", lit(False)))
    )
    titles = materialize(
        all_titles.filter(col("title") != "")
        .groupBy("title")
        .agg(count_if("charted").alias("chart_rows"))
        .withColumn("vertex", normalize_title(col("title"))),
        "titles",
    )
    components = connected_components(
        one_edit_links(titles.select("vertex").distinct())
    )
    labeled_titles = titles.join(components, "vertex", "left").select(
        "title", "chart_rows", coalesce("component", "vertex").alias("component")
    )
    groups = labeled_titles.groupBy("component").agg(
        F.min(struct(-col("chart_rows"), "title"))
        .getField("title")
        .alias("canonical_title"),
        count("*").alias("group_size"),
    )
    return splittable_join(labeled_titles, groups, ["component"]).select(
        "title", "canonical_title", "group_size", "chart_rows"
    )
