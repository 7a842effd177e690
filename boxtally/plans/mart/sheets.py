"""Read a draft's four manually maintained sheets, cast their columns and split the rules."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from boxtally.functions.casts import parse_date, parse_float, parse_integer
from boxtally.operators.groups import has_hot_group
from boxtally.operators.joins import left_join
from boxtally.registry import job
from boxtally.session import run_concurrently
from boxtally.sources.grids import read_grid, write_grid
from boxtally.sources.parquet import save_table
from boxtally.sources.tables import COLUMN_TYPES, read_table
from boxtally.workspace import resolve_output_folder


@dataclass(frozen=True)
class Worksheet:
    """A worksheet's raw table name and column headers."""

    table: str
    headers: tuple[str, ...]


# Worksheets keyed by tab name.
WORKSHEETS = {
    "Draft": Worksheet("draft_picks", ("round", "overall_pick", "name", "movie")),
    "ratings": Worksheet("movie_ratings", ("movie", "rated", "genres")),
    "Manual Adds": Worksheet(
        "manual_adds",
        ("title", "revenue", "domestic_rev", "foreign_rev", "release_date"),
    ),
    "Multipliers and Exclusions": Worksheet(
        "draft_rules", ("type", "value", "multiplier")
    ),
}

MANUAL_AMOUNT_COLUMNS = ("revenue", "domestic_rev", "foreign_rev")


class Sheets(NamedTuple):
    """The sheets as DataFrames of non-null strings, using the raw tables' column names."""

    picks: DataFrame
    ratings: DataFrame
    manual_adds: DataFrame
    rules: DataFrame


class Rules(NamedTuple):
    exclusions: DataFrame
    movie_multipliers: DataFrame
    round_multipliers: DataFrame


def read_sheets_from_tables(spark: SparkSession, data_dir: str) -> Sheets:
    return Sheets(
        *(read_table(spark, data_dir, sheet.table) for sheet in WORKSHEETS.values())
    )


def read_sheets_from_grids(
    spark: SparkSession, grids: Iterable[tuple[str, str]]
) -> Sheets:
    """Read the sheets from CSV grids, given as (worksheet name, path) pairs.

    If a worksheet is listed more than once, its last path is used.
    """
    paths = dict(grids)
    if paths.keys() != WORKSHEETS.keys():
        raise ValueError(
            f"expected the worksheets {list(WORKSHEETS)}, got {list(paths)}"
        )

    def read_sheet(name: str) -> DataFrame:
        sheet = WORKSHEETS[name]
        return read_grid(spark, paths[name], sheet.headers).toDF(
            *COLUMN_TYPES[sheet.table]
        )

    return Sheets(
        *run_concurrently(spark, (partial(read_sheet, name) for name in WORKSHEETS))
    )


def land_sheets(
    spark: SparkSession, data_dir: str, out_dir: str
) -> list[tuple[str, str]]:
    """Write the raw sheet tables as CSV grids and return (worksheet name, path) pairs."""

    def land_sheet(name: str) -> tuple[str, str]:
        sheet = WORKSHEETS[name]
        df = read_table(spark, data_dir, sheet.table).toDF(*sheet.headers)
        return name, write_grid(df, out_dir, sheet.table)

    return run_concurrently(spark, (partial(land_sheet, name) for name in WORKSHEETS))


def fingerprint(sheets: Sheets) -> str:
    """Return a content hash of the sheets that changes on any edit but ignores row order."""
    hashes = (
        sheet.select(
            xxhash64(lit(name), *sheet.columns).cast("decimal(28,0)").alias("hash")
        )
        for name, sheet in sheets._asdict().items()
    )
    return str(
        reduce(DataFrame.union, hashes).agg(zeroifnull(F.sum("hash"))).first()[0]
    )


def cast_manual_adds(manual_adds: DataFrame, int_type: str = "int") -> DataFrame:
    return manual_adds.select(
        "title",
        *(
            parse_integer(col(column), int_type).alias(column)
            for column in MANUAL_AMOUNT_COLUMNS
        ),
        parse_date(col("release_date")).alias("first_seen_date"),
    )


def split_rules(rules: DataFrame) -> Rules:
    """Split the rules sheet by exact match on `rule_type`, dropping unrecognized types."""

    def select_rules(rule_type: str, key_column: str) -> DataFrame:
        return rules.filter(col("rule_type") == rule_type).select(
            col("rule_value").alias(key_column),
            parse_float(col("multiplier")).alias("multiplier"),
        )

    return Rules(
        exclusions=select_rules("exclusion", "movie").drop("multiplier"),
        movie_multipliers=select_rules("movie", "movie"),
        round_multipliers=select_rules("round", "round"),
    )


def get_suppression_rows(sheets: Sheets) -> DataFrame:
    """Return every sheet entry that suppresses a `title`'s scraped values in the mart.

    `overridden` is true for manual overrides and false for exclusions. Each entry also emits a
    null title to match SQL NOT IN semantics, where a non-empty list filters out null values.
    """
    overrides = sheets.manual_adds.select("title", lit(True).alias("overridden"))
    exclusions = sheets.rules.filter(col("rule_type") == "exclusion")
    suppressions = overrides.union(exclusions.select("rule_value", lit(False)))
    return suppressions.withColumn("title", explode(array("title", lit(None))))


def get_suppressed_titles(sheets: Sheets) -> DataFrame:
    """Deduplicate `get_suppression_rows` by title. Overrides take precedence over exclusions."""
    return (
        get_suppression_rows(sheets)
        .groupBy("title")
        .agg(F.max("overridden").alias("overridden"))
    )


@job
def manual_adds_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the manually entered amounts and dates. Unparseable values become null."""
    return cast_manual_adds(read_table(spark, data_dir, "manual_adds"))


@job
def draft_rules_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the rules sheet as three tables, one per rule type, and return their union.

    Rows with any other rule type are dropped. Unparseable multipliers are kept as null.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    rules = split_rules(read_table(spark, data_dir, "draft_rules"))
    exclusions, movie_rules, round_rules = run_concurrently(
        spark,
        (
            partial(save_table, df, out_dir, name)
            for name, df in rules._asdict().items()
        ),
    )
    return (
        exclusions.withColumn("rule_type", lit("exclusion"))
        .unionByName(
            movie_rules.withColumn("rule_type", lit("movie")), allowMissingColumns=True
        )
        .unionByName(
            round_rules.withColumn("rule_type", lit("round")), allowMissingColumns=True
        )
        .select("rule_type", "movie", "round", "multiplier")
    )


@job
def pick_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each pick's multiplier from its movie rule, then its round rule, defaulting to 1.

    As in the mart, a pick gets one row per combination of matching movie and round rules.
    """
    picks, raw_rules = (
        read_table(spark, data_dir, name) for name in ("draft_picks", "draft_rules")
    )
    rules = split_rules(raw_rules)
    is_skewed = has_hot_group(raw_rules, ["rule_value"])
    joined = left_join(
        picks, rules.movie_multipliers.toDF("movie", "by_movie"), "movie", is_skewed
    )
    joined = left_join(
        joined, rules.round_multipliers.toDF("round", "by_round"), "round", is_skewed
    )
    source = (
        when(col("by_movie").isNotNull(), "movie")
        .when(col("by_round").isNotNull(), "round")
        .otherwise("default")
    )
    return joined.select(
        *picks.columns,
        coalesce("by_movie", "by_round", lit(1).cast("float")).alias("multiplier"),
        source.alias("multiplier_source"),
    )
