"""Backfill the mart for every release year, with 64-bit amounts to fit the top-grossing titles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from boxtally.plans.mart import build
from boxtally.plans.mart.sheets import Sheets, read_sheets_from_tables
from boxtally.registry import job
from boxtally.session import run_concurrently
from boxtally.sources.parquet import (
    count_rows_by_partition,
    read_partitioned,
    write_table,
)
from boxtally.sources.tables import read_table
from boxtally.workspace import resolve_output_folder


def build_marts_for_years(
    snapshots: DataFrame, sheets: Sheets, years: Sequence[int]
) -> DataFrame:
    """Build the marts for `years` with 64-bit amounts, applying the same sheets to each year."""
    years = sorted(set(years))
    scraped = build.parse_scraped_figures(
        snapshots.filter(col("release_year").isin(years)), "bigint"
    )
    manual = build.parse_manual_figures(sheets.manual_adds, "bigint")
    return build.build_mart_rows(
        scraped.select(col("release_year").alias("draft_year"), *manual.columns),
        manual.withColumn("draft_year", explode(lit(years).cast("array<int>"))),
        build.title_terms(sheets),
    )


@job
def mart_all_years(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Backfill one mart partition per release year, or rebuild only `years`.

    Amounts are 64-bit here. Every year uses the same sheets, so each includes all manual rows.
    """
    snapshots = read_table(spark, data_dir, "chart_snapshots")
    if years is None:
        years = [
            year for (year,) in count_rows_by_partition(snapshots, ["release_year"])
        ]
    root = f"{resolve_output_folder(spark, out_dir)}/yearly_marts"
    marts = build_marts_for_years(
        snapshots, read_sheets_from_tables(spark, data_dir), years
    )

    def overwrite_partition(year: int) -> None:
        year_mart = marts.filter(col("draft_year") == year).drop("draft_year")
        write_table(year_mart, root, f"draft_year={year}")

    run_concurrently(spark, (partial(overwrite_partition, year) for year in set(years)))
    return read_partitioned(spark, root, marts.schema)
