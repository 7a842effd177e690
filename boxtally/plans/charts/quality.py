"""Data quality checks for snapshot errors that the mart would otherwise silently accept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    get,
    inline,
    lead,
    lit,
    nullif,
    sort_array,
    struct,
    transform,
    try_add,
    when,
    zeroifnull,
)

from boxtally.functions.casts import parse_money
from boxtally.functions.rules import true_condition_names
from boxtally.operators.shaping import with_pushdown_barrier
from boxtally.plans.charts.gross import (
    SCRAPE_KEY,
    TITLE_KEY,
    daily_gross,
    read_snapshots,
)
from boxtally.registry import job
from boxtally.sources.parquet import save_table
from boxtally.workspace import resolve_output_folder

MONEY_COLUMNS = ("worldwide", "domestic", "foreign_gross")


def find_invalid_rows(snapshots: DataFrame) -> DataFrame:
    """Return rows with a missing title, unparseable amount or sum mismatch, adding `reasons`."""
    amounts = {
        f"{column}_amount": _parse_amount_dash_as_zero(column)
        for column in MONEY_COLUMNS
    }
    worldwide, domestic, foreign = map(col, amounts)
    missing_title = coalesce("release_group", lit("")) == ""
    sum_matches = coalesce(worldwide == try_add(domestic, foreign), lit(False))
    unparseable = worldwide.isNull() | domestic.isNull() | foreign.isNull()
    reasons = {
        "missing_title": missing_title,
        "unreadable_amount": unparseable,
        "sum_mismatch": ~unparseable & ~sum_matches,
    }
    return (
        with_pushdown_barrier(snapshots, amounts)
        .filter(missing_title | ~sum_matches)
        .select(*snapshots.columns, true_condition_names(reasons).alias("reasons"))
    )


@job
def snapshot_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid snapshot rows and count data quality issues per scrape.

    Rows with a missing title, an unparseable amount or a sum mismatch are quarantined. Duplicate
    titles and late-arriving rows are only counted.
    """
    snapshots = read_snapshots(spark, data_dir)
    quarantine = save_table(
        find_invalid_rows(snapshots),
        resolve_output_folder(spark, out_dir),
        "quarantined_snapshots",
    )
    # Count from the quarantine table to avoid parsing every amount a second time.
    error_counts = quarantine.groupBy(*SCRAPE_KEY).agg(
        count_if(array_contains("reasons", "unreadable_amount")).alias(
            "unreadable_rows"
        ),
        count_if(array_contains("reasons", "sum_mismatch")).alias("sum_mismatches"),
    )
    scrape_counts = (
        snapshots.withColumn("title", nullif("release_group", lit("")))
        .groupBy(*SCRAPE_KEY)
        .agg(
            count("*").alias("row_count"),
            count_if(col("title").isNull()).alias("missing_titles"),
            (count("title") - count_distinct("title")).alias("repeated_titles"),
            count_if(col("landed_at").cast("date") > col("scraped_date")).alias(
                "late_rows"
            ),
        )
    )
    return scrape_counts.join(error_counts, SCRAPE_KEY, "left").select(
        *SCRAPE_KEY,
        "row_count",
        "missing_titles",
        "repeated_titles",
        zeroifnull("unreadable_rows").alias("unreadable_rows"),
        zeroifnull("sum_mismatches").alias("sum_mismatches"),
        "late_rows",
    )


@job
def revenue_overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles with amounts that overflow the mart's 32-bit columns and are stored as zero.

    Returns one row per affected release year, title and money column.
    """
    return (
        read_snapshots(spark, data_dir)
        .withColumnRenamed("release_group", "title")
        .withColumns({column: parse_money(column) for column in MONEY_COLUMNS})
        .unpivot(
            [*TITLE_KEY, "scraped_date"], list(MONEY_COLUMNS), "source_column", "amount"
        )
        .filter(~col("amount").between(-(2**31), 2**31 - 1))
        .groupBy(*TITLE_KEY, "source_column")
        .agg(
            count("*").alias("rows_zeroed"),
            F.min("scraped_date").alias("first_date"),
            F.max("amount").alias("max_amount"),
        )
    )


@job
def snapshot_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a chart was not scraped.

    The row counts before and after each gap help distinguish an outage from a change to the chart.
    """
    date_window = Window.partitionBy("release_year").orderBy("scraped_date")
    next_date = lead("scraped_date").over(date_window)
    return (
        read_snapshots(spark, data_dir)
        .groupBy(*SCRAPE_KEY)
        .count()
        .select(
            "release_year",
            date_add("scraped_date", 1).alias("gap_start"),
            date_sub(next_date, 1).alias("gap_end"),
            (datediff(next_date, "scraped_date") - 1).alias("missing_days"),
            col("count").alias("rows_before"),
            lead("count").over(date_window).alias("rows_after"),
        )
        .filter(col("missing_days") > 0)
    )


@job
def gross_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a cumulative gross decreased, and when it regained its prior value.

    A cumulative total should never decrease, so either that day's value or the previous one was
    corrected or mistyped.
    """
    title_histories = (
        daily_gross(read_snapshots(spark, data_dir))
        .groupBy(*TITLE_KEY)
        .agg(sort_array(collect_list(struct("scraped_date", "gross"))).alias("days"))
    )

    def detect_decrease(current: Column, index: Column) -> Column:
        previous = get("days", index - 1)
        return when(
            current.gross < previous.gross,
            struct(current.alias("day"), previous.alias("before")),
        )

    def is_recovery(candidate: Column) -> Column:
        is_later = candidate.scraped_date > col("day.scraped_date")
        return is_later & (candidate.gross >= col("before.gross"))

    decreases = title_histories.select(
        "*", inline(array_compact(transform("days", detect_decrease)))
    )
    return decreases.select(
        *TITLE_KEY,
        "day.*",
        col("before.scraped_date").alias("previous_date"),
        col("before.gross").alias("previous_gross"),
        get(F.filter("days", is_recovery), 0).scraped_date.alias("recovered_on"),
    )


def _parse_amount_dash_as_zero(column: str) -> Column:
    """Parse an amount, treating the chart's dash placeholder for no revenue as 0."""
    return coalesce(parse_money(column), when(col(column) == "-", 0))
