"""Streaming jobs that incrementally update the mart and the scoreboard.

Each snapshot is processed once, so sheet edits cannot be applied retroactively. If the sheets have
changed, a job fails on restart rather than mixing two sheet versions in one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from boxtally.functions.aggregates import sum_scores
from boxtally.functions.casts import start_of_day
from boxtally.operators.merge import merge_into
from boxtally.plans.draft import scores
from boxtally.plans.mart import build
from boxtally.plans.mart.sheets import Sheets, fingerprint, read_sheets_from_tables
from boxtally.registry import job
from boxtally.session import run_concurrently
from boxtally.sources import files
from boxtally.sources.parquet import read_partitioned, save_table, write_table
from boxtally.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    create_empty_batch,
)
from boxtally.workspace import materialize, resolve_output_folder


@job
def stream_mart_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = build.DRAFT_YEAR,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append to the mart as snapshot files arrive, instead of rebuilding it daily.

    Manual rows do not come from the stream, so they are stored in a small separate table.
    """
    root = f"{resolve_output_folder(spark, out_dir)}/mart_feed_{year}"
    sheets = read_sheets_from_tables(spark, data_dir)
    title_terms, _ = run_concurrently(
        spark,
        [
            lambda: build.title_terms(sheets),
            lambda: _require_unchanged_sheets(sheets, root),
        ],
    )
    figures_df = build.parse_figures_for_year(
        pace.follow(spark, data_dir, "chart_snapshots"), year
    )
    manual_df = build.build_mart_rows(
        create_empty_batch(figures_df),
        build.parse_manual_figures(sheets.manual_adds),
        title_terms,
    )
    manual_df = save_table(manual_df, root, "manual")
    return pace.append(
        build.build_mart_rows(figures_df, None, title_terms), f"{root}/scraped"
    ).union(manual_df)


@job
def stream_draft_scoreboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = build.DRAFT_YEAR,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Update each drafter's score as snapshots arrive, including late and restated snapshots.

    Only the latest revenue for each drafted title is stored. A scrape changes nearly every title,
    so scores are fully recomputed from that revenue rather than updated incrementally.
    """
    root = f"{resolve_output_folder(spark, out_dir)}/scoreboard_{year}"
    sheets = read_sheets_from_tables(spark, data_dir)
    _require_unchanged_sheets(sheets, root)
    holdings_df = materialize(scores.holdings(sheets), "holdings")
    manual_df = scores.manual_revenue(sheets)

    def get_latest_revenue(df: DataFrame) -> DataFrame:
        return scores.get_latest_per_title(df).withColumn("draft_year", lit(year))

    def aggregate_scores(df: DataFrame) -> DataFrame:
        return (
            df.join(holdings_df, "title")
            .groupBy("name")
            .agg(
                count("*").alias("titles"),
                sum_scores(scores.score()).alias("total_score"),
                start_of_day(F.max("day")).alias("last_loaded_date"),
            )
        )

    def update_scoreboard(batch: DataFrame, _: int = 0) -> None:
        updates_df = scores.get_latest_scraped_revenue(batch, sheets).join(
            holdings_df, "title", "semi"
        )
        merged_df = merge_into(
            f"{root}/figures",
            manual_df.unionByName(updates_df),
            "draft_year",
            get_latest_revenue,
        )
        latest_df = read_partitioned(spark, f"{root}/figures", merged_df.schema)
        write_table(aggregate_scores(latest_df), root, "scores")

    revenue_df = scores.get_scraped_revenue(
        pace.follow(spark, data_dir, "chart_snapshots"), year
    )
    pace.feed(revenue_df, update_scoreboard, f"{root}/scores")
    if not files.exists(spark, f"{root}/scores/*.parquet"):
        update_scoreboard(create_empty_batch(revenue_df))
    return read_partitioned(spark, f"{root}/scores", aggregate_scores(manual_df).schema)


def _require_unchanged_sheets(sheets: Sheets, root: str) -> None:
    version = fingerprint(sheets)
    if (
        files.read_or_create_text(
            sheets.picks.sparkSession, f"{root}/sheets.txt", version
        )
        != version
    ):
        raise ValueError(
            f"the sheets were edited since {root} was begun; use a new out_dir"
        )
