"""Consumer-facing views of the snapshots: current values, SCD Type 2 history and a change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    row_number,
    unix_date,
    when,
)

from boxtally.functions.aggregates import last_amount
from boxtally.operators.changes import changes_between_versions
from boxtally.operators.merge import split_into_deliveries, merge_into
from boxtally.operators.shaping import task_count
from boxtally.plans.charts.gross import (
    TITLE_KEY,
    title_run_window,
    parse_chart_lines,
    daily_gross,
    read_snapshots,
    valid_chart_lines,
)
from boxtally.registry import job
from boxtally.sources.parquet import read_partitioned, save_table
from boxtally.workspace import resolve_output_folder

DELIVERY_CUTOFFS = (date(2025, 2, 1), date(2025, 4, 1))


def gross_ranges(snapshots: DataFrame) -> DataFrame:
    """Return one validity range for each period in which a title's gross is unchanged.

    Only the first day of each range is kept. Its length is derived from the row number at which
    the next range starts, so all steps share a single sort.
    """
    full_window = title_run_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily = daily_gross(snapshots).repartition(task_count(snapshots), *TITLE_KEY)
    range_starts = daily.withColumns(
        {
            "changed": ~col("gross").eqNullSafe(lag("gross").over(title_run_window())),
            "place": row_number().over(title_run_window()),
            "end": count("*").over(full_window) + 1,
        }
    ).filter("changed")
    return range_starts.select(
        *TITLE_KEY,
        col("scraped_date").alias("valid_from"),
        lead("scraped_date").over(title_run_window()).alias("valid_to"),
        "gross",
        (coalesce(lead("place").over(title_run_window()), "end") - col("place")).alias(
            "days_seen"
        ),
    ).withColumn("is_current", col("valid_to").isNull())


@job
def title_gross_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save an SCD Type 2 table of each title's gross from the daily snapshots.

    Each range ends on the day the next begins, so days without a scrape leave no gaps.
    """
    ranges = gross_ranges(read_snapshots(spark, data_dir))
    return save_table(ranges, resolve_output_folder(spark, out_dir), "gross_history")


@job
def chart_day_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the titles that entered, left or changed between consecutive scrapes.

    A title without a parseable gross in a scrape is treated as absent from that scrape.
    """
    changes = changes_between_versions(
        parse_chart_lines(read_snapshots(spark, data_dir)),
        group=["release_year"],
        version="scraped_date",
        keys=["title"],
        values=["gross"],
        counts=col("title").isNotNull() & col("gross").isNotNull(),
    )
    change_type = (
        when(~col("was_present"), "entered")
        .when(~col("is_present"), "left")
        .otherwise("changed")
    )
    return changes.select(
        "release_year",
        "scraped_date",
        "title",
        col("previous").alias("previous_date"),
        change_type.alias("change_type"),
        "old_gross",
        "new_gross",
    )


def merge_latest_gross(table_path: str, snapshots: DataFrame) -> DataFrame:
    """Upsert a batch of snapshots into the table of current gross per title and read it back."""

    def aggregate_by_title(df: DataFrame) -> DataFrame:
        return df.groupBy(*TITLE_KEY).agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            last_amount(col("gross"), unix_date("last_date"), "bigint").alias("gross"),
        )

    scraped_date = col("scraped_date")
    updates = valid_chart_lines(snapshots).withColumns(
        {"first_date": scraped_date, "last_date": scraped_date}
    )
    merged = merge_into(table_path, updates, "release_year", aggregate_by_title)
    return read_partitioned(snapshots.sparkSession, table_path, merged.schema)


@job
def title_latest_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[date] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Upsert each title's current gross, in one batch per cutoff plus one for the remaining rows.

    The value from the latest scrape is kept even if it is lower, regardless of arrival order.
    """
    table_path = f"{resolve_output_folder(spark, out_dir)}/latest_gross"
    batches = split_into_deliveries(
        read_snapshots(spark, data_dir), "landed_at", cutoffs
    )
    return [merge_latest_gross(table_path, batch) for batch in batches][-1]
