"""Read Parquet partitions with schema drift as a single table.

Spark's `mergeSchema` handles added columns, but fails on type conflicts such as numeric vs. string.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, from_json, lit, regexp_extract, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from boxtally.functions.text import quoted
from boxtally.sources.footers import read_footers

# Integers that would lose precision as doubles. Merging this type with double yields string.
WIDE_INTEGER_TYPE = DecimalType(38, 0)

# (narrow, wide) pairs, where the wide type can represent the values of both.
_TYPE_WIDENINGS = (
    (IntegerType(), LongType()),
    (IntegerType(), DoubleType()),
    (LongType(), DoubleType()),
    (LongType(), WIDE_INTEGER_TYPE),
    (DateType(), TimestampNTZType()),
)


def group_partitions_by_schema(
    spark: SparkSession, pattern: str
) -> list[tuple[StructType, list[str]]]:
    """Return each distinct schema of the files matching `pattern`, with its partition paths.

    A partition path is a file's path through its last `key=value` segment. Each partition must have
    a single schema.
    """
    schema_groups = (
        read_footers(spark, pattern)
        .groupBy("schema_json")
        .agg(collect_set(regexp_extract("path", "^.*=[^/]*", 0)))
        .collect()
    )
    return [
        (StructType.fromJson(json.loads(schema_json)), paths)
        for schema_json, paths in sorted(schema_groups)
    ]


def wider_type(one: DataType, other: DataType) -> DataType:
    """Return the narrowest common type of the two inputs, falling back to string."""
    if one == other:
        return one
    if isinstance(one, ArrayType) and isinstance(other, ArrayType):
        return ArrayType(wider_type(one.elementType, other.elementType))
    if isinstance(one, StructType) and isinstance(other, StructType):
        fields = {field.name: field.dataType for field in one}
        for field in other:
            fields[field.name] = wider_type(
                fields.get(field.name, field.dataType), field.dataType
            )
        if len(set(map(str.lower, fields))) == len(fields):
            return StructType(
                [StructField(name, dtype) for name, dtype in fields.items()]
            )
    for narrow, wide in _TYPE_WIDENINGS:
        if {one, other} == {narrow, wide}:
            return wide
    return StringType()


def union_widened(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union `dfs` by name, widening conflicting types and filling missing columns with null."""
    merged_schema = reduce(wider_type, (df.schema for df in dfs))

    def align_schema(df: DataFrame) -> DataFrame:
        source_types = {field.name: field.dataType for field in df.schema}
        return df.withColumns(
            {
                field.name: _cast_column(
                    field.name, source_types.get(field.name), field.dataType
                )
                for field in merged_schema
                if source_types.get(field.name) != field.dataType
            }
        )

    return reduce(DataFrame.unionByName, map(align_schema, dfs))


def _cast_column(
    name: str, source_type: DataType | None, target_type: DataType
) -> Column:
    if source_type is None:
        return lit(None)
    column = quoted(name)
    if not isinstance(source_type, (ArrayType, StructType)):
        return column.cast(target_type)
    json_column = to_json(column)
    return (
        json_column
        if target_type == StringType()
        else from_json(json_column, target_type)
    )
