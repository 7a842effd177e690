"""Lenient parsers for scraped and manually entered text. They never raise on invalid input.

Spark's built-in casts behave differently: they reject '12.5' as an integer, but accept '1f' as a
number and '2025' as a date. Input is therefore validated with a regex before it is cast.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    regexp_extract,
    replace,
    split,
    substr,
    substring,
    translate,
    when,
)

_DECIMAL = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_TIME = (
    r"([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?( ?(Z|UTC|AM|PM|[+-]\d\d(:?\d\d)?))?"
)

_NUMBER_PATTERN = rf"^\s*{_DECIMAL}\s*\z"
_FLOAT_PATTERN = rf"^\s*({_DECIMAL}|(?i:[+-]?inf(inity)?|nan))\s*\z"
_DATE_PATTERN = rf"^\s*(\d{{4}}([-/])\d\d?\2\d\d?)([ T]{_TIME})?\s*\z"


def parse_integer(text: Column, int_type: str = "bigint") -> Column:
    """Parse a decimal and round half away from zero. Return null if invalid or out of range."""
    # Fast path: plain digits are by far the most common and need no regex or decimal arithmetic.
    last_byte = substring(text.cast("binary"), -1, 1)
    has_digits_at_both_ends = text.between("0", ":") & last_byte.between(b"0", b"9")
    fast_path = when(has_digits_at_both_ends, text.try_cast("bigint"))

    # Check the magnitude first so exponents such as 1e-999999999 never reach the decimal cast.
    magnitude = F.abs(text.try_cast("double"))
    rounded = (
        when(~text.rlike(_NUMBER_PATTERN), None)
        .when(magnitude < 0.1, 0)
        .when(magnitude < 1e19, text.try_cast("decimal(20,0)").try_cast("bigint"))
    )
    return coalesce(fast_path, rounded).try_cast(int_type)


def parse_money(column: str, int_type: str = "bigint") -> Column:
    """Parse a chart amount like '$1,234', ignoring the first character and any commas."""
    return parse_integer(replace(substr(column, lit(2)), lit(",")), int_type)


def parse_float(text: Column) -> Column:
    """Parse a 32-bit float, including 'inf' and 'nan'. Return null if invalid."""
    return when(text.rlike(_FLOAT_PATTERN), text.try_cast("float"))


def parse_date(text: Column) -> Column:
    """Parse year-month-day or year/month/day, ignoring a trailing time. Return null if invalid."""
    return translate(regexp_extract(text, _DATE_PATTERN, 1), "/", "-").try_cast("date")


def start_of_day(day: Column) -> Column:
    """Return midnight on `day` as a `timestamp_ntz`, independent of the session time zone."""
    return day.cast("timestamp_ntz")


def date_array(days: Iterable[date]) -> Column:
    """Build a sorted date array from a string literal, which fits any year and needs one call."""
    iso_dates = " ".join(sorted(day.isoformat() for day in days))
    return array_remove(split(lit(iso_dates), " "), "").cast("array<date>")


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(number) < float("inf")
