"""Publish a table as a CSV sheet at a fixed path."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from boxtally.functions.text import MISSING_MARKERS, format_cell
from boxtally.sources import grids

# Nulls are written as empty fields and empty strings as "". Spark's reader distinguishes them only
# if `nullValue` is non-empty. A missing marker is safe because no published cell ever equals one.
_READ_OPTIONS = {**grids.READ_OPTIONS, "nullValue": MISSING_MARKERS[0]}


def render_text(rows: DataFrame) -> DataFrame:
    """Format every column as a string for the published sheet."""
    return rows.withColumns(
        {
            field.name: format_cell(col(field.name), field.dataType)
            for field in rows.schema
        }
    )


def publication_path(root: str) -> str:
    """Return the directory that holds only the current sheet, readable by any CSV reader."""
    return f"{root}/edition=current"


def publish(rows: DataFrame, root: str) -> int:
    """Overwrite the publication under `root` with `rows` as strings and return the row count.

    The sheet is written with dynamic partition overwrite, which commits only once every task has
    succeeded. A run that fails while writing therefore leaves the previous sheet in place.
    """
    observation = Observation()
    text_df = render_text(rows).observe(observation, count("*").alias("rows"))
    writer = text_df.withColumn("edition", lit("current")).write.partitionBy("edition")
    writer.options(**grids.WRITE_OPTIONS, partitionOverwriteMode="dynamic").csv(
        root, "overwrite"
    )
    if not observation.get["rows"]:
        header_df = render_text(rows.limit(0))
        header_df.write.options(**grids.WRITE_OPTIONS).csv(
            publication_path(root), "overwrite"
        )
    return observation.get["rows"]


def read_publication(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.options(**_READ_OPTIONS).csv(publication_path(root))
