"""Audits of the mart's row lineage and of the rows that the sheets drop or duplicate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from boxtally.functions.aggregates import last_amount
from boxtally.functions.casts import parse_date, is_finite, parse_float, parse_integer
from boxtally.plans.mart.build import DRAFT_YEAR, parse_scraped_amount
from boxtally.plans.mart.sheets import (
    MANUAL_AMOUNT_COLUMNS,
    read_sheets_from_tables,
    cast_manual_adds,
    get_suppressed_titles,
)
from boxtally.registry import job
from boxtally.sources.tables import read_table

TITLE_SOURCES = ("draft", "ratings", "manual", "exclusion", "movie")


def read_chart_for_year(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Read the snapshots of one release year, renaming `release_group` to `title`."""
    snapshots = read_table(spark, data_dir, "chart_snapshots").filter(
        col("release_year") == year
    )
    return snapshots.withColumnRenamed("release_group", "title")


@job
def mart_row_disposition(
    spark: SparkSession, data_dir: str, year: int = DRAFT_YEAR
) -> DataFrame:
    """Count snapshot rows by disposition: kept for the mart, or the reason they were dropped.

    Returns one row per title and disposition, so the counts reconcile with the source table. Drop
    reasons, in order of precedence: other release year, null title, manual override, exclusion.
    """
    title_stats = (
        read_table(spark, data_dir, "chart_snapshots")
        .groupBy("release_group", (col("release_year") == year).alias("in_year"))
        .agg(
            count("*").alias("row_count"),
            F.min("scraped_date").alias("first_date"),
            F.max("scraped_date").alias("last_date"),
        )
    )
    suppressed = get_suppressed_titles(read_sheets_from_tables(spark, data_dir))
    disposition = (
        when(~col("in_year"), "other_year")
        .when(col("overridden").isNull(), "kept")
        .when(col("release_group").isNull(), "null_title")
        .when(col("overridden"), "overridden")
        .otherwise("excluded")
    )
    return title_stats.join(
        suppressed, col("release_group").eqNullSafe(col("title")), "left"
    ).select(
        col("release_group").alias("title"),
        disposition.alias("disposition"),
        "row_count",
        "first_date",
        "last_date",
    )


@job
def sheet_key_audit(
    spark: SparkSession, data_dir: str, year: int = DRAFT_YEAR
) -> DataFrame:
    """List sheet titles that are orphan join keys, or duplicate keys that fan out mart rows.

    Returns one row per sheet and flagged title. An orphan appears in neither the year's chart nor
    the manual entries, which usually indicates a typo.
    """
    sheets = read_sheets_from_tables(spark, data_dir)
    title_occurrences = (
        read_chart_for_year(spark, data_dir, year)
        .select("title", lit("chart").alias("source"))
        .union(sheets.picks.select("movie", lit("draft")))
        .union(sheets.ratings.select("movie", lit("ratings")))
        .union(sheets.manual_adds.select("title", lit("manual")))
        .union(
            sheets.rules.filter(col("rule_type").isin("exclusion", "movie")).select(
                "rule_value", "rule_type"
            )
        )
    )
    counts = title_occurrences.groupBy("title").agg(
        count_if(col("source") == "chart").alias("chart_rows"),
        *(count_if(col("source") == name).alias(name) for name in TITLE_SOURCES),
    )
    return (
        counts.withColumn("is_orphan", col("chart_rows") + col("manual") == 0)
        .unpivot(
            ["title", "chart_rows", "is_orphan"],
            list(TITLE_SOURCES),
            "sheet",
            "sheet_rows",
        )
        .withColumn("is_repeated", col("sheet_rows") > 1)
        .filter((col("sheet_rows") > 0) & (col("is_orphan") | col("is_repeated")))
        .select(
            "sheet", "title", "sheet_rows", "chart_rows", "is_orphan", "is_repeated"
        )
    )


@job
def manual_override_impact(
    spark: SparkSession, data_dir: str, year: int = DRAFT_YEAR
) -> DataFrame:
    """Report how many scraped rows each manual title overrides, and compare their revenue.

    Returns one row per manual title, with its maximum manual revenue and latest scraped revenue.
    """
    manual_stats = (
        cast_manual_adds(read_table(spark, data_dir, "manual_adds"))
        .groupBy("title")
        .agg(count("*").alias("manual_rows"), F.max("revenue").alias("manual_revenue"))
    )
    last_revenue = last_amount(
        parse_scraped_amount("worldwide"), unix_date("scraped_date"), "int"
    )
    scraped_stats = (
        read_chart_for_year(spark, data_dir, year)
        .groupBy("title")
        .agg(
            count("*").alias("replaced_rows"),
            F.max("scraped_date").alias("last_scraped_date"),
            last_revenue.alias("last_scraped_revenue"),
        )
    )
    exclusion_flags = (
        read_table(spark, data_dir, "draft_rules")
        .groupBy(col("rule_value").alias("title"))
        .agg(F.max(col("rule_type") == "exclusion").alias("excluded"))
    )
    return (
        manual_stats.join(scraped_stats, "title", "left")
        .join(exclusion_flags, "title", "left")
        .select(
            *manual_stats.columns,
            zeroifnull("replaced_rows").alias("replaced_rows"),
            "last_scraped_date",
            "last_scraped_revenue",
            coalesce("excluded", lit(False)).alias("also_excluded"),
        )
    )


@job
def sheet_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid, non-empty sheet cells that the mart would silently ignore.

    An unparseable value becomes null, a malformed rule is ignored, and a pick whose round is
    formatted like '04' does not match the rule for round '4'.
    """
    sheets = read_sheets_from_tables(spark, data_dir)
    manual_checks = {
        column: when(parse_integer(col(column)).isNull(), "unreadable_number").when(
            parse_integer(col(column), "int").isNull(), "too_large"
        )
        for column in MANUAL_AMOUNT_COLUMNS
    }
    is_invalid_date = parse_date(col("release_date")).isNull()
    manual_checks["release_date"] = when(is_invalid_date, "unreadable_date")

    is_multiplier_rule = col("rule_type").isin("movie", "round")
    multiplier = parse_float(col("multiplier"))
    rule_checks = {
        "rule_type": when(
            ~is_multiplier_rule & (col("rule_type") != "exclusion"), "unknown_rule_type"
        ),
        "multiplier": when(~is_multiplier_rule, None)
        .when(multiplier.isNull(), "unreadable_number")
        .when(~is_finite(multiplier), "not_finite"),
    }
    pick_checks = {
        column: when(~col(column).rlike(r"^[1-9][0-9]*\z"), "not_a_plain_number")
        for column in ("round", "overall_pick")
    }
    invalid_cells = (
        _find_invalid_cells("manual", sheets.manual_adds, "title", manual_checks)
        .union(_find_invalid_cells("rules", sheets.rules, "rule_value", rule_checks))
        .union(_find_invalid_cells("draft", sheets.picks, "movie", pick_checks))
    )
    return invalid_cells.groupBy(*invalid_cells.columns).agg(
        count("*").alias("sheet_rows")
    )


def _find_invalid_cells(
    sheet_name: str, sheet: DataFrame, key_column: str, checks: dict[str, Column]
) -> DataFrame:
    cells = [
        struct(
            lit(column).alias("column_name"),
            col(column).alias("cell"),
            check.alias("problem"),
        )
        for column, check in checks.items()
    ]
    return sheet.select(
        lit(sheet_name).alias("sheet"),
        col(key_column).alias("subject"),
        inline(array(*cells)),
    ).filter((col("cell") != "") & col("problem").isNotNull())
