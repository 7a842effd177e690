"""Export datasets as JSON for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxtally.plans.lake.datasets import PLAYER_INDEX, get_dataset
from boxtally.registry import job
from boxtally.sources.json_records import export_json_records
from boxtally.sources.tables import read_table
from boxtally.workspace import resolve_output_folder


@job
def json_records_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = PLAYER_INDEX.name,
) -> DataFrame:
    """Export a dataset as JSON records and read it back losslessly using its schema.

    The explicit schema preserves values that inference would alter, such as jersey number '00'.
    """
    records = read_table(spark, data_dir, get_dataset(name).table)
    return export_json_records(
        records, f"{resolve_output_folder(spark, out_dir)}/json", name
    )
