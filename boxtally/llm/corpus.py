"""Corpus table schemas, and the helpers and column expressions shared by corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from boxtally.sources.tables import table_path
from boxtally.workspace import materialize_with_metric

COLUMN_TYPES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

_MAX_BROADCAST_ROWS = 1_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table, casting the known ones to their declared types."""
    df = spark.read.parquet(table_path(data_dir, name))
    dtypes = {
        column: dtype
        for column, dtype in COLUMN_TYPES[name].items()
        if column in df.columns
    }
    return df.withColumns(
        {column: col(column).cast(dtype) for column, dtype in dtypes.items()}
    )


def sanitize_text(text: Column | str = "text") -> Column:
    """Make text safe to decode: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def document_key() -> Column:
    """Build a compact, non-null join key from `doc_id` and a hash of `text`."""
    return struct("doc_id", xxhash64(sanitize_text()).alias("text_hash"))


def materialize_lookup(df: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow lookup table and, if small, broadcast it to avoid shuffling text."""
    lookup_df, row_count = materialize_with_metric(df, label, count("*"))
    return broadcast(lookup_df) if row_count <= _MAX_BROADCAST_ROWS else lookup_df


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix a temporary column's `name` with underscores until it is unique in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def in_sample(sample_size: int, total: int) -> Column:
    """Select about `sample_size` of `total` documents, consistently across runs and retries."""
    return pmod(xxhash64("doc_id", "text"), lit(max(total, 1))) < sample_size
