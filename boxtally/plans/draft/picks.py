"""Draft pick performance, by round and relative to the titles that were still available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from boxtally.functions.aggregates import sum_scores
from boxtally.operators.joins import splittable_join
from boxtally.operators.ranking import with_median_flag
from boxtally.operators.slices import SlicedWindow, least, previous
from boxtally.plans.draft import scores
from boxtally.plans.mart.build import DRAFT_YEAR
from boxtally.plans.mart.sheets import read_sheets_from_tables
from boxtally.registry import job
from boxtally.sources.tables import read_table

# Sentinel that sorts after all valid pick numbers, which have at most 18 digits.
UNDRAFTED_PICK_NO = 10**18


def parse_pick_numbers(picks: DataFrame) -> DataFrame:
    """Return the distinct picks with a digits-only `overall_pick`, parsed as `pick_no`."""
    return (
        picks.filter(col("overall_pick").rlike(r"^[0-9]{1,18}\z"))
        .select(
            col("overall_pick").try_cast("bigint").alias("pick_no"),
            "drafter_name",
            "movie",
        )
        .distinct()
    )


@job
def draft_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pick numbers that follow a gap in the draft order or are shared by several picks.

    Both indicate a missing or mistyped pick in the sheet. Exact duplicates are counted once.
    """
    pick_counts = (
        parse_pick_numbers(read_table(spark, data_dir, "draft_picks"))
        .groupBy("pick_no")
        .agg(F.count("*").alias("picks"))
    )
    pick_window = SlicedWindow([], ["pick_no"], sliced=True)
    gap_size = greatest(col("pick_no") - zeroifnull("before") - 1, lit(0))
    return (
        pick_window.with_earlier(
            pick_window.cut(pick_counts), before=previous(col("pick_no"))
        )
        .select("pick_no", "picks", gap_size.alias("missing_before"))
        .filter((col("picks") > 1) | (col("missing_before") > 0))
    )


@job
def draft_round_returns(
    spark: SparkSession, data_dir: str, year: int = DRAFT_YEAR
) -> DataFrame:
    """Aggregate the revenue and score of the picks in each draft round.

    Rounds are compared as strings, as in the rules, so '04' and '4' are different rounds. The
    median is exact.
    """
    sheets = read_sheets_from_tables(spark, data_dir)
    snapshots = read_table(spark, data_dir, "chart_snapshots")
    picks = scores.get_max_multipliers(
        sheets, ["round_drafted", "overall_pick", "name"]
    )
    scored = scores.with_scores(picks, snapshots, sheets, year)
    sort_keys = ["revenue", "overall_pick", "name", "title"]
    return (
        with_median_flag(scored, ["round_drafted"], sort_keys, "is_middle")
        .groupBy("round_drafted")
        .agg(
            F.count("*").alias("picks"),
            F.sum("revenue").alias("total_revenue"),
            avg(when(col("is_middle"), col("revenue"))).alias("median_revenue"),
            sum_scores(col("score")).alias("total_score"),
            count_if(col("multiplier") > 1).alias("boosted_picks"),
        )
    )


@job
def draft_missed_picks(
    spark: SparkSession, data_dir: str, year: int = DRAFT_YEAR
) -> DataFrame:
    """Return, for each pick, the highest-earning title that was still available at that point.

    Picks are processed in reverse, and a title becomes available at the pick that first drafted it.
    The best available title is then a running aggregate, which avoids a cross join with all titles.
    """
    sheets = read_sheets_from_tables(spark, data_dir)
    revenue = scores.get_latest_revenue(
        read_table(spark, data_dir, "chart_snapshots"), sheets, year
    )
    titles = revenue.filter(col("title") != "").select(
        col("title").alias("movie"), "revenue"
    )
    picks = parse_pick_numbers(sheets.picks)
    first_picks = picks.groupBy("movie").agg(F.min("pick_no").alias("pick_no"))
    candidate = struct(
        (-col("revenue").cast("bigint")).alias("rank"), "movie", "revenue"
    )
    candidates = titles.join(first_picks, "movie", "left").select(
        coalesce("pick_no", lit(UNDRAFTED_PICK_NO)).alias("pick_no"),
        candidate.alias("offer"),
    )
    best_candidates = candidates.groupBy("pick_no").agg(F.min("offer").alias("offer"))
    picks_with_revenue = splittable_join(picks, titles, ["movie"], "left")
    events = picks_with_revenue.unionByName(best_candidates, allowMissingColumns=True)

    # Candidate rows have a null drafter, so they sort before picks with the same number.
    reverse_window = SlicedWindow(
        [], [desc("pick_no"), "drafter_name", "movie"], sliced=True
    )
    events_with_best = reverse_window.with_earlier(
        reverse_window.cut(events), best=least(col("offer"))
    )
    return events_with_best.filter(col("offer").isNull()).select(
        *picks.columns,
        col("revenue").alias("picked_revenue"),
        col("best.movie").alias("best_title"),
        col("best.revenue").alias("best_revenue"),
    )


@job
def best_undrafted_titles(
    spark: SparkSession, data_dir: str, year: int = DRAFT_YEAR, count: int = 25
) -> DataFrame:
    """List the highest-earning undrafted titles.

    Titles are ranked by their latest revenue in the mart, so overrides and exclusions apply. Ties
    are broken by title.
    """
    sheets = read_sheets_from_tables(spark, data_dir)
    sort_keys = [desc("revenue"), col("title")]
    return (
        scores.get_latest_revenue(
            read_table(spark, data_dir, "chart_snapshots"), sheets, year
        )
        .filter(col("title") != "")
        .join(
            sheets.picks.select(col("movie").alias("title")).distinct(),
            "title",
            "left_anti",
        )
        .orderBy(*sort_keys)
        .limit(count)
        # The unpartitioned window is safe because it runs after the limit.
        .select(
            row_number().over(Window.orderBy(*sort_keys)).alias("place"),
            "title",
            "revenue",
            col("day").cast("timestamp_ntz").alias("loaded_date"),
        )
    )
