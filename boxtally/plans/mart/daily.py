"""The daily job: rebuild the mart from the snapshot lake and the sheets, then publish it."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit

from boxtally.operators.groups import repartition_by_group
from boxtally.plans.mart import build
from boxtally.plans.mart.build import DRAFT_YEAR
from boxtally.plans.mart.sheets import WORKSHEETS, land_sheets, read_sheets_from_grids
from boxtally.registry import job
from boxtally.session import run_concurrently
from boxtally.sources import files
from boxtally.sources.parquet import (
    HIGH_COMPRESSION_CODEC,
    save_named_table,
    save_table,
)
from boxtally.sources.publication import (
    publication_path,
    publish,
    read_publication,
    render_text,
)
from boxtally.sources.snapshots import read_snapshot_lake, write_snapshot_lake
from boxtally.sources.tables import check_table, read_table
from boxtally.workspace import materialize, new_temp_table_name, resolve_output_folder

log = logging.getLogger(__name__)

MART_TABLE = "box_office_mart"

# The CSV exports of the sheets, as (worksheet name, path).
GridPaths = Sequence[tuple[str, str]]


class _PublishResult(NamedTuple):
    """The rows read back from the publication path, and the number of rows written."""

    rows: DataFrame
    row_count: int


@job
def refresh_mart(
    spark: SparkSession,
    lake: str,
    grids: GridPaths,
    out_dir: str,
    year: int = DRAFT_YEAR,
    table: str = MART_TABLE,
) -> DataFrame:
    """Rebuild the saved mart from a snapshot lake and the four sheets, and return its rows.

    Every input is checked for required columns before the mart is written. The mart is registered
    in the session catalog as `table` for SQL users.
    """
    get_snapshots = partial(read_snapshot_lake, spark, lake, year)
    return _replace_mart(spark, get_snapshots, lambda: grids, out_dir, year, table)


@job
def refresh_and_publish(
    spark: SparkSession,
    lake: str,
    grids: GridPaths,
    out_dir: str,
    year: int = DRAFT_YEAR,
    table: str = MART_TABLE,
) -> DataFrame:
    """Rebuild the saved mart, republish it, and return the published rows."""
    return _publish(
        refresh_mart(spark, lake, grids, out_dir, year, table), out_dir
    ).rows


def check_inputs(spark: SparkSession, data_dir: str) -> None:
    """Fail if any raw snapshot or sheet file is missing a required column."""
    tables = ["chart_snapshots", *(sheet.table for sheet in WORKSHEETS.values())]
    run_concurrently(
        spark, (partial(check_table, spark, data_dir, table) for table in tables)
    )


def land_snapshots(spark: SparkSession, data_dir: str, out_dir: str, year: int) -> str:
    """Write a year's raw snapshots to the lake under `out_dir`, and return the lake's path."""
    return write_snapshot_lake(
        read_table(spark, data_dir, "chart_snapshots"), out_dir, year
    )


def land_and_refresh(
    snapshots: DataFrame,
    data_dir: str,
    out_dir: str,
    year: int,
    table: str = MART_TABLE,
) -> DataFrame:
    """Land `snapshots` and the raw sheets from `data_dir`, then rebuild the mart from them."""
    spark = snapshots.sparkSession
    check_inputs(spark, data_dir)

    def land_and_read_snapshots() -> DataFrame:
        lake = write_snapshot_lake(snapshots, out_dir, year)
        return read_snapshot_lake(spark, lake, year, check_files=False)

    get_grids = partial(land_sheets, spark, data_dir, f"{out_dir}/sheets")
    return _replace_mart(
        spark, land_and_read_snapshots, get_grids, out_dir, year, table
    )


@job
def box_office_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = DRAFT_YEAR,
) -> DataFrame:
    """Build and save the draft mart from the raw snapshot and sheet tables.

    Like `refresh_mart`, but first lands the inputs as a snapshot lake and CSV grids.
    Nothing is written unless every input file has its required columns.
    """
    # An ad hoc run must not replace the catalog entry of the scheduled run's mart.
    table = MART_TABLE if out_dir else new_temp_table_name(spark, MART_TABLE)
    snapshots = read_table(spark, data_dir, "chart_snapshots")
    return land_and_refresh(
        snapshots, data_dir, resolve_output_folder(spark, out_dir), year, table
    )


@job
def box_office_daily_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = DRAFT_YEAR,
) -> DataFrame:
    """Rebuild the mart from the raw tables, render it as text and replace the published sheet.

    Readers see the old version until the new one is complete. Returns the rows read back from it.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    return _publish(box_office_mart(spark, data_dir, out_dir, year), out_dir).rows


def publish_with_changes(mart: DataFrame, out_dir: str) -> DataFrame:
    """Publish a mart, and count the rows added and removed per `title` since the last publication.

    Compares full rows as read from the publication path, including duplicates. Unchanged titles
    are omitted, and on the first publication every row counts as added.
    """
    spark = mart.sparkSession
    root = f"{out_dir}/publication"
    if not files.exists(spark, f"{publication_path(root)}/*.csv"):
        return _count_initial_changes(_publish(mart, out_dir).rows)
    previous_metrics = Observation()
    observed = read_publication(spark, root).observe(
        previous_metrics, count("*").alias("rows")
    )
    previous = materialize(
        observed, "last-publication", compression=HIGH_COMPRESSION_CODEC
    )
    current, row_count = _publish(mart, out_dir)
    new = current.withColumn("is_new", lit(True))
    old = previous.withColumn("is_new", lit(False))
    titles = render_text(mart.select("title")).union(previous.select("title"))
    old_count, new_count = col("was"), col("now")
    # A title's rows are similar, so colocating them improves compression and lets one task aggregate them.
    return (
        repartition_by_group(
            new.unionByName(old),
            titles,
            current.columns,
            row_count + previous_metrics.get["rows"],
        )
        .groupBy(*current.columns, "share")
        .agg(count_if(~col("is_new")).alias("was"), count_if("is_new").alias("now"))
        .groupBy("title")
        .agg(
            F.sum(old_count).alias("rows_before"),
            F.sum(new_count).alias("rows_after"),
            F.sum(new_count - least(old_count, new_count)).alias("rows_added"),
            F.sum(old_count - least(old_count, new_count)).alias("rows_removed"),
        )
        .filter("rows_added + rows_removed > 0")
    )


@job
def republish_with_changes(
    spark: SparkSession, data_dir: str, out_dir: str, year: int = DRAFT_YEAR
) -> DataFrame:
    """Run the daily job, and report the published rows added and removed per title."""
    return publish_with_changes(
        box_office_mart(spark, data_dir, out_dir, year), out_dir
    )


def cleaned_snapshots(snapshots: DataFrame) -> DataFrame:
    year = col("release_year").cast("string")
    return (
        build.parse_scraped_figures(snapshots)
        .withColumn("year_part", year)
        .drop("release_year")
    )


@job
def snapshot_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the snapshots of all years as a typed revenue table.

    No rows are dropped. As in the mart, amounts that are missing, unparseable or over 32 bits become 0.
    """
    cleaned = cleaned_snapshots(read_table(spark, data_dir, "chart_snapshots"))
    return save_table(
        cleaned, resolve_output_folder(spark, out_dir), "cleaned_snapshots"
    )


def _replace_mart(
    spark: SparkSession,
    get_snapshots: Callable[[], DataFrame],
    get_grids: Callable[[], GridPaths],
    out_dir: str,
    year: int,
    table: str,
) -> DataFrame:
    """Overwrite the mart, preparing the two join inputs concurrently since they are independent."""

    def prepare_snapshots() -> DataFrame:
        return build.parse_figures_for_year(get_snapshots(), year)

    def prepare_sheets() -> tuple[DataFrame, build.TitleTerms]:
        sheets = read_sheets_from_grids(spark, get_grids())
        return build.parse_manual_figures(sheets.manual_adds), build.title_terms(sheets)

    scraped, (manual, terms) = run_concurrently(
        spark, [prepare_snapshots, prepare_sheets]
    )
    return save_named_table(
        build.build_mart_rows(scraped, manual, terms), out_dir, "mart", table
    )


def _publish(mart: DataFrame, out_dir: str) -> _PublishResult:
    root = f"{out_dir}/publication"
    row_count = publish(mart, root)
    log.info("published %d rows to %s", row_count, publication_path(root))
    return _PublishResult(read_publication(mart.sparkSession, root), row_count)


def _count_initial_changes(published: DataFrame) -> DataFrame:
    """Return per-title change counts for a first publication, where every row counts as added."""
    zero = lit(0).cast("bigint")
    row_count = count("*")
    return published.groupBy("title").agg(
        zero.alias("rows_before"),
        row_count.alias("rows_after"),
        row_count.alias("rows_added"),
        zero.alias("rows_removed"),
    )
