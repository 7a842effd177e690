"""Map JSON fields to column names, avoiding case-insensitive and reserved-name collisions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from boxtally.sources import files
from boxtally.sources.literals import create_local_df

RESERVED_COLUMN_NAMES = (
    "",
    "endpoint",
    "season",
    "season_year",
    "season_type",
    "request_id",
    "record_no",
)

_COLUMN_MAPPING_SCHEMA = (
    StructType().add("field_name", "string").add("column", "string")
)


def column_names(
    field_names: Iterable[str], existing: Mapping[str, str]
) -> dict[str, str]:
    """Map each new field to a column name, appending underscores until it is unique ignoring case."""
    used_names = {*RESERVED_COLUMN_NAMES, *map(str.lower, existing.values())}
    mapping = dict(existing)
    for field_name in sorted(set(field_names) - existing.keys()):
        column = field_name
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        mapping[field_name] = column
    return mapping


def get_or_create_column_mapping(
    spark: SparkSession, root: str, field_names: Iterable[str] = ()
) -> dict[str, str]:
    """Return the field-to-column mapping for the table at `root`, extended with `field_names`.

    New entries are persisted in the table's hidden `_columns` directory so that column names stay
    stable across loads.
    """
    path, existing = f"{root}/_columns", {}
    if files.exists(spark, f"{path}/*.parquet"):
        existing = dict(
            spark.read.schema(_COLUMN_MAPPING_SCHEMA)
            .parquet(f"{path}/*.parquet")
            .collect()
        )
    mapping = column_names(field_names, existing)
    if new_entries := mapping.items() - existing.items():
        create_local_df(spark, new_entries, _COLUMN_MAPPING_SCHEMA).coalesce(
            1
        ).write.parquet(path, "append")
    return mapping
