"""Schema inference and ingestion for JSON records with no declared schema."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode_outer,
    expr,
    from_json,
    posexplode,
    posexplode_outer,
    schema_of_variant_agg,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from boxtally.functions.json_values import as_bigint, infer_json_type
from boxtally.operators.ranking import top_rows
from boxtally.plans.lake.columns import get_or_create_column_mapping
from boxtally.plans.lake.responses import (
    ALLOW_DUPLICATE_KEYS_CONF,
    attempt_order,
    with_parsed_records,
)
from boxtally.registry import job
from boxtally.session import run_concurrently, session_settings
from boxtally.sources.drifting import (
    WIDE_INTEGER_TYPE,
    group_partitions_by_schema,
    union_widened,
)
from boxtally.sources.literals import create_local_df
from boxtally.sources.parquet import replace_partitions
from boxtally.sources.tables import read_table
from boxtally.workspace import materialize, resolve_output_folder

PARTITION_KEYS = ["endpoint", "season_year", "season_type"]
PROVENANCE_SCHEMA = StructType().add("request_id", "long").add("record_no", "integer")

# Storage type for each inferred scalar type.
STORED_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "wide_whole": WIDE_INTEGER_TYPE,
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "string": StringType(),
}


def infer_field_types(responses: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Infer the type of each top-level field in the valid responses, grouped by `group_keys`.

    Also counts how often each field is populated, null or absent. `nested_type` holds the schema
    of arrays and objects. `exact_type` is set for numeric fields containing integers that would
    lose precision as doubles.
    """
    field_values = (
        with_parsed_records(responses, "variant")
        .select(*group_keys, explode_outer("records").alias("record"))
        .filter(col("record").isNotNull())
        .select(
            *group_keys,
            posexplode_outer("record").alias("place", "field_name", "value"),
        )
        .withColumn("kind", infer_json_type(col("value")))
    )
    nested_value = when(col("kind").isin("array", "object"), col("value"))
    integer_value = as_bigint(col("value"))
    field_stats = field_values.groupBy(*group_keys, "field_name").agg(
        bool_or(~integer_value.between(-(2**53), 2**53)).alias("is_wide"),
        count(integer_value).alias("whole_count"),
        array_join(sort_array(collect_set("kind")), "+").alias("kinds"),
        schema_of_variant_agg(nested_value).alias("nested_type"),
        count("kind").alias("value_count"),
        count_if(col("kind").isNull()).alias("null_count"),
        # Each record has exactly one row at position 0 (null if empty), so these sum to the record count.
        count_if(zeroifnull("place") == 0).alias("records_begun"),
    )
    with session_settings(responses.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        field_stats = materialize(field_stats, "fields")

    observed_types = col("kinds")
    inferred_type = (
        when(observed_types == "", "unknown")
        .when(observed_types == "bigint+double", "double")
        .when(observed_types == "date+timestamp", "timestamp")
        .when(observed_types.contains("+"), "string")
        .otherwise(observed_types)
    )
    exact_type = when(
        col("is_wide") & inferred_type.isin("bigint", "double"),
        expr("if(whole_count = value_count, 'wide_whole', 'string')"),
    )
    record_counts = field_stats.groupBy(*group_keys).agg(
        F.sum("records_begun").alias("records")
    )
    return (
        field_stats.filter(col("field_name").isNotNull())
        .join(record_counts, list(group_keys))
        .select(
            *group_keys,
            "field_name",
            inferred_type.alias("inferred_type"),
            "nested_type",
            exact_type.alias("exact_type"),
            "value_count",
            "null_count",
            (col("records") - col("value_count") - col("null_count")).alias(
                "absent_count"
            ),
        )
    )


@job
def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each endpoint's schema and count how often each field is null or absent.

    All valid responses are used, including retries. In mixed-type fields, integers widen to double
    and dates to timestamp; any other combination falls back to string.
    """
    responses = read_table(spark, data_dir, "stats_responses")
    return infer_field_types(responses, ["endpoint"]).drop("nested_type", "exact_type")


def land_inferred(responses: DataFrame, root: str) -> None:
    """Write each request's latest valid response using a schema inferred per partition.

    A write supports only one schema, so each distinct schema is written separately. Responses are
    first staged in one directory per schema so that each write scans only its own input. Fields
    that are always null in a partition have no inferable type and are omitted from it.
    """
    validated_df = with_parsed_records(responses).withColumn(
        "is_good", col("fault").isNull()
    )
    latest_responses = (
        top_rows(
            validated_df, ["request_id"], [desc("is_good"), attempt_order().desc()], 1
        )
        .filter("is_good")
        .select(*responses.columns)
        # Partition paths cannot distinguish an empty string from null.
        .replace("", None, PARTITION_KEYS)
        .withColumn("partition", to_json(struct(*PARTITION_KEYS)))
    )
    latest_responses = materialize(latest_responses, "answers")
    stored_type = coalesce("exact_type", "inferred_type").alias("inferred_type")
    field = when(
        col("value_count") > 0, struct("field_name", stored_type, "nested_type")
    )
    partition_schemas = materialize(
        infer_field_types(latest_responses, ["partition"])
        .groupBy("partition")
        .agg(sort_array(collect_list(field)).alias("fields"))
        .withColumn("layout", xxhash64("fields")),
        "schemas",
    )
    staged_df = latest_responses.join(
        partition_schemas.drop("fields"), "partition", "left"
    ).fillna(0, ["layout"])
    staged_df = materialize(staged_df, "layouts", partition_by="layout")
    # Partitions containing only empty objects have no fields, but their rows are still written.
    fields_by_hash = {
        0: [],
        **dict(partition_schemas.select("layout", "fields").distinct().collect()),
    }
    field_names = (
        field.field_name for fields in fields_by_hash.values() for field in fields
    )
    column_mapping = get_or_create_column_mapping(
        responses.sparkSession, root, field_names
    )

    def write_schema_group(schema_hash: int) -> None:
        records = _parse_records(
            staged_df.filter(col("layout") == schema_hash),
            fields_by_hash[schema_hash],
            column_mapping,
        )
        replace_partitions(records, root, PARTITION_KEYS)

    run_concurrently(
        responses.sparkSession,
        (partial(write_schema_group, schema_hash) for schema_hash in fields_by_hash),
    )


def read_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Read all inferred partitions as one DataFrame, casting each column to its widest stored type."""
    partition_fields = [StructField(name, StringType()) for name in PARTITION_KEYS]
    path_glob = "/".join([root, *(f"{name}=*" for name in PARTITION_KEYS), "*.parquet"])
    dfs = [
        spark.read.schema(StructType([*schema, *partition_fields]))
        .option("basePath", root)
        .parquet(*paths)
        for schema, paths in group_partitions_by_schema(spark, path_glob)
    ]
    empty_df = create_local_df(
        spark, [], StructType([*partition_fields, *PROVENANCE_SCHEMA])
    )
    return union_widened([empty_df, *dfs])


@job
def json_inferred_landing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest records from any endpoint with per-partition schema inference and read them back."""
    root = f"{resolve_output_folder(spark, out_dir)}/inferred_records"
    land_inferred(read_table(spark, data_dir, "stats_responses"), root)
    return read_inferred(spark, root)


def _resolve_storage_type(field: Row) -> DataType:
    if field.inferred_type in STORED_TYPES:
        return STORED_TYPES[field.inferred_type]
    # Variant schemas use OBJECT where DDL expects STRUCT. Leave quoted field names unchanged.
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", field.nested_type
    )
    return _to_parquet_type(DataType.fromDDL(ddl))


def _to_parquet_type(dtype: DataType) -> DataType:
    """Convert a nested type to a Parquet-compatible one, using JSON strings for unsupported types."""
    if isinstance(dtype, ArrayType):
        return ArrayType(_to_parquet_type(dtype.elementType))
    if isinstance(dtype, StructType) and 0 < len(dtype) == len(
        set(map(str.lower, dtype.names))
    ):
        return StructType(
            [
                StructField(field.name, _to_parquet_type(field.dataType))
                for field in dtype
            ]
        )
    if isinstance(dtype, DecimalType):
        return DoubleType() if dtype.scale else WIDE_INTEGER_TYPE
    return dtype if dtype in STORED_TYPES.values() else StringType()


def _parse_records(
    responses: DataFrame, fields: Sequence[Row], column_mapping: dict[str, str]
) -> DataFrame:
    field_types = {field.field_name: _resolve_storage_type(field) for field in fields}
    source_schema = StructType(
        [StructField(name, dtype) for name, dtype in field_types.items()]
    )
    target_schema = StructType(
        [
            StructField(column_mapping[name], dtype)
            for name, dtype in field_types.items()
        ]
    )
    records = from_json("body", ArrayType(source_schema)).cast(ArrayType(target_schema))
    return responses.select("*", posexplode(records).alias("place", "record")).select(
        *PARTITION_KEYS, "request_id", (col("place") + 1).alias("record_no"), "record.*"
    )
