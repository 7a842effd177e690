"""Strict casts for JSON values stored as variants. A type mismatch returns null.

Spark's built-in casts are lenient: they coerce the string "7" to a number and truncate 7.5 to 7.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import schema_of_variant, substring, transform, when

_DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def as_text(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_texts(value: Column) -> Column:
    """Cast to an array of strings, replacing non-string elements with null."""
    return transform(value.try_cast("array<variant>"), as_text)


def as_boolean(value: Column) -> Column:
    return when(schema_of_variant(value) == "BOOLEAN", value.cast("boolean"))


def as_number(value: Column) -> Column:
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))


def as_int(value: Column) -> Column:
    return _as_integer(value, "int")


def as_bigint(value: Column) -> Column:
    return _as_integer(value, "bigint")


def as_date(value: Column) -> Column:
    """Parse a date string like '2024-10-22'."""
    return _parse_date_if_matches(value.cast("string"), _DATE_PATTERN)


def as_day(value: Column) -> Column:
    """The day of a string like '2024-10-22T00:00:00'."""
    return _parse_date_if_matches(value.cast("string"), _TIMESTAMP_PATTERN)


def infer_json_type(value: Column) -> Column:
    """Infer boolean, bigint, double, date, timestamp, string, array or object. Null stays null."""
    variant_type = schema_of_variant(value)
    text = value.cast("string")
    inferred_string_type = (
        when(_parse_date_if_matches(text, _DATE_PATTERN).isNotNull(), "date")
        .when(_parse_date_if_matches(text, _TIMESTAMP_PATTERN).isNotNull(), "timestamp")
        .otherwise("string")
    )
    return (
        when(variant_type == "BIGINT", "bigint")
        .when(variant_type == "STRING", inferred_string_type)
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type != "VOID", "double")
    )


def _as_integer(value: Column, int_type: str) -> Column:
    """Cast an integral number in any notation: 101, 101.0 and 1.01e2 all return 101."""
    variant_type = schema_of_variant(value)
    number = value.try_cast("double")
    is_integral = (
        (variant_type == "BIGINT")
        | variant_type.like("DECIMAL(%,0)")
        | ((variant_type == "DOUBLE") & (number % 1 == 0) & (number < 2.0**63))
    )
    return when(is_integral, value.try_cast(int_type))


def _parse_date_if_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), substring(text, 1, 10).try_cast("date"))
