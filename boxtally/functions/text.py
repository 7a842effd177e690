"""String helpers for formatting published cells and normalizing names for comparison."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    isnan,
    lit,
    lower,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    StringType,
    TimestampNTZType,
)

# Cell values that consumers of a published sheet interpret as missing.
MISSING_MARKERS = ("nan", "None")

# Maps the accented letters of Latin-1 and Latin Extended-A to their base letters.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x180))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}


def format_cell(value: Column, data_type: DataType) -> Column:
    """Format a value for a published sheet. Timestamps become dates and NaN becomes null."""
    if isinstance(data_type, StringType):
        return when(~value.isin(*MISSING_MARKERS), value)
    if isinstance(data_type, (FloatType, DoubleType)):
        text = replace(value.cast("string"), lit("Infinity"), lit("inf"))
        return when(~isnan(value), text)
    if isinstance(data_type, TimestampNTZType):
        return value.cast("date").cast("string")
    return value.cast("string")


def normalize_title(title: Column) -> Column:
    """Trim and lowercase a title."""
    return lower(trim(title))


def normalize_title_alphanumeric(title: Column) -> Column:
    """Lowercase a title and strip its accents and non-alphanumeric characters."""
    alphanumeric = regexp_replace(lower(title), r"[^\p{L}\p{N}]", "")
    return translate(
        alphanumeric, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, so that Unicode homoglyphs stay distinct."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def quoted(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots and backticks."""
    return col(f"`{name.replace('`', '``')}`")
