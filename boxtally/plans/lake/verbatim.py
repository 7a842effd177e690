"""A season-partitioned lake of raw API responses that preserves every field and value as received.

Each top-level field is stored as a variant column, so it needs no declared schema, may be null in
every record, and can be a number in one record and a string in the next without type coercion.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    lit,
    map_from_entries,
    map_keys,
    replace,
    schema_of_variant,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType, VariantType

from boxtally.functions.json_values import as_bigint, as_number
from boxtally.functions.text import quoted
from boxtally.plans.lake import datasets
from boxtally.plans.lake.columns import get_or_create_column_mapping
from boxtally.plans.lake.datasets import CURRENT_SEASON, DATASETS, FIRST_SEASON, Dataset
from boxtally.plans.lake.responses import (
    read_response_records,
    quarantine,
    report_undeclared_fields,
)
from boxtally.registry import job
from boxtally.sources import parquet
from boxtally.workspace import materialize_with_metric, resolve_output_folder

RECORD_KEYS = ["partition_key", "request_id", "record_no"]


def land_verbatim(
    spark: SparkSession, data_dir: str, dataset: Dataset, lake: str, seasons: range
) -> parquet.PartitionSizes:
    """Overwrite the partitions covered by valid responses, and verify their record counts."""
    records, malformed = read_response_records(
        spark, data_dir, dataset, seasons, [col("record")]
    )
    quarantine(malformed, dataset, lake)
    fields = report_undeclared_fields(records, map_keys("record"), dataset, lake)
    root = f"{lake}/{dataset.name}"
    column_mapping = get_or_create_column_mapping(spark, root, fields)
    value_columns = (
        col("record")[field].alias(column_mapping[field]) for field in fields
    )
    partition_sizes = parquet.collect_partition_sizes(records, dataset.keys)
    rows = records.select(*dataset.keys, "request_id", "record_no", *value_columns)
    parquet.replace_partitions_checked(rows, root, dataset.keys, partition_sizes)
    return partition_sizes


@job
def load_json_lake(
    spark: SparkSession,
    data_dir: str,
    lake: str,
    first_season: int = CURRENT_SEASON,
    last_season: int = CURRENT_SEASON,
) -> DataFrame:
    """Load the raw responses of all endpoints for a range of seasons, preserving every field.

    Returns the verified `rows_loaded` per written partition and the `dataset_rows` of its dataset.
    Malformed responses go to `quarantine`, and undeclared fields are listed in `undeclared`.
    """

    def load_dataset(dataset: Dataset) -> parquet.PartitionSizes:
        return land_verbatim(
            spark, data_dir, dataset, lake, range(first_season, last_season + 1)
        )

    return datasets.write_datasets(spark, list(DATASETS.values()), load_dataset).select(
        datasets.partition_path().alias("partition_key"),
        col("row_count").alias("rows_loaded"),
        F.sum("row_count").over(Window.partitionBy("dataset")).alias("dataset_rows"),
    )


def flatten_stored_values(spark: SparkSession, lake: str) -> DataFrame:
    """Flatten each lake record into one row per string, number or boolean, at any depth.

    `field_path` is a JSON Pointer. Strings, booleans and 64-bit integers are returned losslessly
    in `value_text`. Other numbers are returned in `value_number`.
    """
    records = reduce(
        DataFrame.union,
        (_read_records(spark, lake, dataset) for dataset in DATASETS.values()),
    )
    value = col("value")
    value_type = schema_of_variant("value")
    is_nested = value_type.rlike("^(ARRAY|OBJECT)")
    parents = records.withColumn("field_path", lit(""))
    levels = []
    has_nested = True
    while has_nested:
        members = parents.select(
            *RECORD_KEYS, "field_path", explode("members").alias("name", "value")
        )
        path_segment = replace(
            replace("name", lit("~"), lit("~0")), lit("/"), lit("~1")
        )
        text = when(value_type.isin("STRING", "BOOLEAN"), value.cast("string"))
        typed_members = members.select(
            *RECORD_KEYS,
            concat_ws("/", "field_path", path_segment).alias("field_path"),
            coalesce(text, as_bigint(value).cast("string")).alias("value_text"),
            when(as_bigint(value).isNull(), as_number(value)).alias("value_number"),
            when(is_nested, _variant_to_map(value)).alias("members"),
        )
        level, has_nested = materialize_with_metric(
            typed_members, "values", count("members")
        )
        levels.append(
            level.drop("members").dropna("all", subset=["value_text", "value_number"])
        )
        parents = level
    partition_counts = records.groupBy("partition_key").agg(
        count("*").alias("partition_rows")
    )
    # Broadcast the counts (one row per partition). Spark's size estimates would pick the values instead.
    return reduce(DataFrame.union, levels).join(
        broadcast(partition_counts), "partition_key"
    )


@job
def json_lake_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_season: int = CURRENT_SEASON + 1,
) -> DataFrame:
    """Backfill the raw responses of past seasons, load a new season, and list every stored value."""
    lake = f"{resolve_output_folder(spark, out_dir)}/json_lake"
    load_json_lake(spark, data_dir, lake, FIRST_SEASON, new_season - 1)
    load_json_lake(spark, data_dir, lake, new_season, new_season)
    return flatten_stored_values(spark, lake)


def _read_records(spark: SparkSession, lake: str, dataset: Dataset) -> DataFrame:
    """Read a dataset's records, with their fields in the map column `members`."""
    root = f"{lake}/{dataset.name}"
    column_mapping = get_or_create_column_mapping(spark, root)
    schema = StructType.fromDDL(
        "season int, season_type string, request_id long, record_no int"
    )
    map_args = []
    for field, column in column_mapping.items():
        schema.add(column, VariantType())
        map_args += [lit(field), quoted(column)]
    members = create_map(*map_args).cast("map<string, variant>").alias("members")
    return (
        parquet.read_partitioned(spark, root, schema)
        .select(
            *datasets.partition_columns(dataset), "request_id", "record_no", members
        )
        .withColumn("partition_key", datasets.partition_path())
        .select(*RECORD_KEYS, "members")
    )


def _variant_to_map(value: Column) -> Column:
    """Convert a variant to a map, keyed by field name for objects and by index for arrays."""
    elements = value.try_cast("array<variant>")
    entries = transform(
        elements, lambda element, index: struct(index.cast("string"), element)
    )
    return coalesce(value.try_cast("map<string, variant>"), map_from_entries(entries))
