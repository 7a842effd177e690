"""Publish the mart and its intermediate datasets as catalog tables for analysts to query."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from boxtally.plans.charts.storage import snapshot_lake_scan
from boxtally.plans.mart import build
from boxtally.plans.mart.daily import check_inputs, cleaned_snapshots
from boxtally.plans.mart.sheets import (
    read_sheets_from_tables,
    split_rules,
    cast_manual_adds,
)
from boxtally.registry import job
from boxtally.session import run_concurrently
from boxtally.sources.parquet import save_named_table
from boxtally.workspace import resolve_output_folder


@job
def replace_named_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    year: int = build.DRAFT_YEAR,
    database: str | None = None,
    earlier_years: Sequence[int] = (),
) -> DataFrame:
    """Overwrite the mart and its eight intermediate catalog tables and return column profiles.

    Tables are registered in `database` (default: the session's current database) and stored under
    `out_dir`. All nine are overwritten for each of `earlier_years` in order, then for `year`.
    Input validation, the lake scan and the sheets' title terms do not depend on the year, so they
    are prepared only once.
    """
    check_inputs(spark, data_dir)
    raw_df = snapshot_lake_scan(spark, data_dir, out_dir)
    sheets = read_sheets_from_tables(spark, data_dir)
    manual_df = build.parse_manual_figures(sheets.manual_adds)
    terms_df = build.title_terms(sheets)
    tables = {
        "raw_snapshots": raw_df,
        "clean_snapshots": cleaned_snapshots(raw_df),
        "drafter": sheets.picks.withColumnRenamed("drafter_name", "name"),
        "ratings": sheets.ratings,
        "manual_adds": cast_manual_adds(sheets.manual_adds),
        **split_rules(sheets.rules)._asdict(),
    }

    def overwrite_and_profile(name: str) -> DataFrame:
        qualified_name = f"{database}.{name}" if database else name
        return _profile_columns(
            name, save_named_table(tables[name], out_dir, name, qualified_name)
        )

    for draft_year in (*earlier_years, year):
        tables["mart"] = build.build_mart_rows(
            build.parse_figures_for_year(raw_df, draft_year), manual_df, terms_df
        )
        profile_dfs = run_concurrently(
            spark, (partial(overwrite_and_profile, name) for name in tables)
        )
    return reduce(DataFrame.union, profile_dfs)


@job
def mart_named_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] = (build.DRAFT_YEAR - 1, build.DRAFT_YEAR),
) -> DataFrame:
    """Overwrite the catalog tables for each draft year in order and return final column profiles."""
    out_dir = resolve_output_folder(spark, out_dir)
    return replace_named_tables(
        spark, data_dir, out_dir, years[-1], earlier_years=years[:-1]
    )


def _profile_columns(table_name: str, table: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(table_name).alias("table_name"),
            lit(column_name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(column_name)).alias("null_count"),
        )
        for column_name, data_type in table.dtypes
    ]
    return table.agg(array(*column_stats).alias("columns")).select(inline("columns"))
