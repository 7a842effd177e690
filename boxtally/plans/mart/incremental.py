"""Incrementally refresh the saved mart for new snapshots and sheet edits, without a full rebuild."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from boxtally.operators.joins import splittable_join
from boxtally.operators.merge import arrived_between
from boxtally.plans.mart import build
from boxtally.plans.mart.sheets import Sheets, fingerprint, read_sheets_from_tables
from boxtally.registry import job
from boxtally.session import run_concurrently
from boxtally.sources import files, parquet
from boxtally.sources.literals import create_local_df
from boxtally.sources.tables import read_table
from boxtally.workspace import materialize, resolve_output_folder

DELIVERY_CUTOFFS = (date(2025, 4, 1), date(2025, 4, 16))

# The partition for manual rows. Scraped rows are partitioned by scrape date.
MANUAL_PARTITION = "manual"


class IncrementalMart:
    """A mart under `root`, partitioned by `scrape`, with a checkpoint of its processed inputs.

    The checkpoint stores the sheets' fingerprint and the number of snapshot rows ingested per
    scrape. It is written after the data, and everything can be recomputed from the inputs, so an
    interrupted run only causes reprocessing.
    """

    def __init__(self, root: str, sheets: Sheets, year: int) -> None:
        self._spark = sheets.picks.sparkSession
        self._root = root
        self._year = year
        self._manual = build.parse_manual_figures(sheets.manual_adds).withColumn(
            "scrape", lit(MANUAL_PARTITION)
        )
        self._terms, self._sheets = run_concurrently(
            self._spark,
            [lambda: build.title_terms(sheets), lambda: fingerprint(sheets)],
        )

    def take_in(
        self, snapshots: DataFrame, landed_before: date | None = None
    ) -> DataFrame:
        """Update the mart from the sheets and the `snapshots` received so far, and return its rows.

        Only scrape partitions whose source row count increased are rewritten, regardless of when
        the rows landed, so a replayed or stale batch changes no files.
        """
        snapshots = snapshots.filter(col("release_year") == self._year)
        checkpoint = json.loads(
            files.read_text(self._spark, f"{self._root}/progress.json") or "{}"
        )
        sheets_changed = checkpoint.get("sheets", self._sheets) != self._sheets
        # A patch rebuilds titles from all their snapshots, so skip the cutoff if the sheets changed.
        if not sheets_changed:
            snapshots = snapshots.filter(
                arrived_between("landed_at", None, landed_before)
            )
        partition_counts = parquet.count_rows_by_partition(snapshots, ["scraped_date"])
        source_counts = {
            day.isoformat(): count for (day,), count in partition_counts.items()
        }
        ingested_counts = checkpoint.get("rows_taken", {})
        increased_counts = {
            day: count
            for day, count in source_counts.items()
            if count > ingested_counts.get(day, 0)
        }
        pending_snapshots = snapshots.filter(
            col("scraped_date").isin([*map(date.fromisoformat, increased_counts)])
        )
        rows = self._rows(pending_snapshots, with_manual=not checkpoint)

        if sheets_changed:
            self._note({})
            self._patch(snapshots)
        if not checkpoint:
            parquet.write_table(
                parquet.clustered(rows, ["scrape"]), self._root, "rows", "scrape"
            )
        elif increased_counts:
            parquet.replace_partitions(rows, f"{self._root}/rows", ["scrape"])
        if checkpoint.get("sheets") != self._sheets:
            parquet.write_table(self._terms.rows, self._root, "terms")
        if checkpoint != (
            new_checkpoint := {
                "sheets": self._sheets,
                "rows_taken": ingested_counts | increased_counts,
            }
        ):
            self._note(new_checkpoint)
        return self._stored(rows).drop("scrape")

    def _patch(self, snapshots: DataFrame) -> None:
        """Rebuild the manual rows, and the titles whose terms differ from the saved ones."""
        new_terms = self._terms.rows
        old_terms = self._spark.read.schema(new_terms.schema).parquet(
            f"{self._root}/terms"
        )
        changed_titles = materialize(
            edited_titles(old_terms, new_terms), "edited-titles"
        )
        changed_keys = changed_titles.toDF("release_group")
        affected_snapshots = splittable_join(
            snapshots, changed_keys, changed_keys.columns, "semi"
        )
        rebuilt = self._rows(affected_snapshots, with_manual=True)
        scraped = self._stored(rebuilt).filter(col("scrape") != MANUAL_PARTITION)
        patched = splittable_join(
            scraped, changed_titles, ["title"], "anti"
        ).unionByName(rebuilt)
        self._replace_all(patched)

    def _replace_all(self, rows: DataFrame) -> None:
        """Overwrite the entire mart with `rows`, which may be read from it without a staging copy.

        Dynamic partition overwrite commits only after the last task finishes. It skips partitions
        that receive no rows, so those are emptied afterwards.
        """
        table_path = f"{self._root}/rows"
        write_metrics = Observation()
        # Observe after the shuffle: Spark prunes an empty shuffle along with any upstream metrics.
        (
            parquet.clustered(rows, ["scrape"])
            .observe(write_metrics, collect_set("scrape").alias("scrapes"))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(table_path, "overwrite", "scrape")
        )
        written_partitions = {
            f"scrape={scrape}" for scrape in write_metrics.get["scrapes"]
        }
        empty_df = create_local_df(self._spark, [], rows.drop("scrape").schema)
        for partition_dir in (
            set(files.list_matching_paths(self._spark, table_path, "scrape=*"))
            - written_partitions
        ):
            parquet.write_table(empty_df, table_path, partition_dir)

    def _rows(self, snapshots: DataFrame, with_manual: bool) -> DataFrame:
        scrape_date = col("loaded_date").cast("date").cast("string")
        figures = build.parse_figures_for_year(snapshots, self._year).withColumn(
            "scrape", scrape_date
        )
        return build.build_mart_rows(
            figures, self._manual if with_manual else None, self._terms
        )

    def _stored(self, template_df: DataFrame) -> DataFrame:
        return parquet.read_partitioned(
            self._spark, f"{self._root}/rows", template_df.schema
        )

    def _note(self, checkpoint: dict) -> None:
        files.write_text(
            self._spark, f"{self._root}/progress.json", json.dumps(checkpoint)
        )


def edited_titles(old_terms: DataFrame, new_terms: DataFrame) -> DataFrame:
    """Return each `title` whose rows differ between the old and new terms, counting duplicates."""
    return (
        old_terms.withColumn("gained", lit(-1))
        .unionByName(new_terms.withColumn("gained", lit(1)))
        .groupBy(*new_terms.columns)
        .agg(F.sum("gained").alias("gained"))
        .filter("gained != 0")
        .select("title")
        .distinct()
    )


@job
def mart_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = build.DRAFT_YEAR,
    cutoffs: Sequence[date] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Incrementally refresh the saved mart, in one batch per cutoff and one for the remaining rows.

    Cutoffs replay history by snapshot landing time and are not needed for a scheduled run. If the
    sheets were edited, the affected titles are patched.
    """
    root = f"{resolve_output_folder(spark, out_dir)}/incremental_mart_{year}"
    mart = IncrementalMart(root, read_sheets_from_tables(spark, data_dir), year)
    snapshots = read_table(spark, data_dir, "chart_snapshots")
    for cutoff in cutoffs:
        mart.take_in(snapshots, cutoff)
    return mart.take_in(snapshots)
