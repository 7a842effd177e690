"""Streaming jobs for chart snapshots: deduplication, gross milestones and ingestion monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    lit,
    sequence,
    trunc,
    unix_date,
)

from boxtally.functions.aggregates import last_amount
from boxtally.operators.merge import append_new_rows, merge_into
from boxtally.plans.charts.gross import SCRAPE_KEY, TITLE_KEY, valid_chart_lines
from boxtally.registry import job
from boxtally.sources.parquet import read_partitioned, write_table
from boxtally.sources.snapshots import SOURCE_HEADERS
from boxtally.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    create_empty_batch,
)
from boxtally.workspace import resolve_output_folder

MILESTONES = (1_000_000, 10_000_000, 100_000_000, 1_000_000_000)
WINDOW_DAYS = 7


@job
def stream_snapshot_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Deduplicate the snapshot stream so that redelivered chart rows are stored only once.

    Each batch is compared only against the week partitions that it touches.
    """
    root = f"{resolve_output_folder(spark, out_dir)}/distinct_lines"
    snapshots_df = pace.follow(spark, data_dir, "chart_snapshots").select(
        *SCRAPE_KEY, *SOURCE_HEADERS, trunc("scraped_date", "week").alias("week")
    )
    pace.feed(snapshots_df, lambda batch, _: append_new_rows(root, batch, "week"), root)
    return read_partitioned(spark, root, snapshots_df.schema).drop("week")


@job
def stream_gross_milestones(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Track the date on which each title first reached each gross milestone.

    A later drop in gross does not remove a milestone, but late-arriving data can make the date
    earlier.
    """
    root = f"{resolve_output_folder(spark, out_dir)}/milestones"
    milestone_keys = [*TITLE_KEY, "milestone"]

    def get_earliest_per_milestone(df: DataFrame) -> DataFrame:
        return df.groupBy(*milestone_keys).agg(
            F.min("reached_on").alias("reached_on"),
            last_amount(col("gross"), -unix_date("reached_on"), "bigint").alias(
                "gross"
            ),
        )

    milestones_df = (
        valid_chart_lines(pace.follow(spark, data_dir, "chart_snapshots"))
        .withColumnRenamed("scraped_date", "reached_on")
        .withColumn("milestone", explode(lit(list(MILESTONES)).cast("array<bigint>")))
        .filter(col("gross") >= col("milestone"))
    )
    pace.feed(
        milestones_df,
        lambda batch, _: merge_into(
            root, batch, "release_year", get_earliest_per_milestone
        ),
        root,
    )
    return read_partitioned(
        spark,
        root,
        get_earliest_per_milestone(create_empty_batch(milestones_df)).schema,
    )


@job
def stream_landing_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Monitor the volume and lateness of incoming snapshots over seven-day sliding windows.

    The streaming state holds one row per release year and day. Windows are rolled up from those
    daily aggregates, so each snapshot row is aggregated once rather than seven times.
    """
    out_dir, table_name = resolve_output_folder(spark, out_dir), "landing_monitor"
    landed_date = col("landed_at").cast("date")
    delay_days = datediff(landed_date, "scraped_date")
    daily_stats_df = (
        pace.follow(spark, data_dir, "chart_snapshots")
        .groupBy(landed_date.alias("day"), "release_year")
        .agg(
            count("*").alias("row_count"),
            count_if(delay_days > 0).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )

    def aggregate_windows(daily_df: DataFrame) -> DataFrame:
        window_starts = sequence(unix_date("day") - (WINDOW_DAYS - 1), unix_date("day"))
        return (
            daily_df.withColumn("start", explode(window_starts))
            .groupBy(date_from_unix_date("start").alias("window_start"), "release_year")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("late_rows").alias("late_rows"),
                F.max("max_delay_days").alias("max_delay_days"),
            )
        )

    root = f"{out_dir}/{table_name}"
    pace.feed(
        daily_stats_df,
        lambda batch, _: write_table(aggregate_windows(batch), out_dir, table_name),
        root,
        "complete",
    )
    return read_partitioned(
        spark, root, aggregate_windows(create_empty_batch(daily_stats_df)).schema
    )
