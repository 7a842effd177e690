"""Read and write sheets as CSV grids: a header row followed by rows of strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StringType, StructField, StructType

from boxtally.sources.tables import require_columns

# Use RFC 4180 quoting and preserve cell contents exactly.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    # The default is NUL, which makes the reader drop NUL characters next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
}


def write_grid(rows: DataFrame, out_dir: str, name: str) -> str:
    """Overwrite the CSV grid `name` under `out_dir` and return its path."""
    path = f"{out_dir}/{name}"
    rows.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return path


def read_grid(spark: SparkSession, path: str, required: Sequence[str]) -> DataFrame:
    """Read the `required` columns of a CSV file or directory as strings, with "" for blank cells.

    Columns are matched case-insensitively in any order, and extra columns are ignored. Missing or
    duplicate header names raise immediately; a row of the wrong length fails the job that reads it.
    """
    first_row = (
        spark.read.options(**{**READ_OPTIONS, "header": False}).csv(path).first() or ()
    )
    header = [cell or "" for cell in first_row]
    line_sep = "\r\n" if header and header[-1].endswith("\r") else "\n"
    header = [name.removesuffix("\r") for name in header]

    names = [name.lower() for name in header]
    require_columns(names, required, path)
    if len(set(names)) < len(names):
        raise ValueError(f"{path} repeats a name in its header {header}")

    schema = StructType([StructField(name, StringType()) for name in names])
    df = (
        spark.read.schema(schema)
        .options(**{**READ_OPTIONS, "lineSep": line_sep})
        .csv(path)
    )
    return df.select(*(coalesce(name, lit("")).alias(name) for name in required))
