"""Read per-file metadata from Parquet footers on the executors."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, conv, lit, substr, substring
from pyspark.sql.pandas.types import from_arrow_schema

from boxtally.sources import files
from boxtally.sources.literals import create_local_df

FOOTER_SCHEMA = (
    "path string, row_count bigint, columns array<string>, schema_json string"
)

# A Parquet file ends with its footer, the 4-byte footer length, and these magic bytes.
_MAGIC = b"PAR1"
_TRAILER_BYTES = 8


def read_footers(spark: SparkSession, pattern: str) -> DataFrame:
    """Return `path`, `row_count`, `columns` and `schema_json` for each file matching `pattern`.

    If Arrow can access the storage, no data pages are read. Storage that needs the cluster's Hadoop
    configuration or credentials is read through Spark, which fetches whole files of up to 2 GB.
    """
    if not files.exists(spark, pattern):
        return create_local_df(spark, [], FOOTER_SCHEMA)
    files_df = spark.read.format("binaryFile").load(pattern)
    uri = col("_metadata.file_path").alias("uri")
    arrow_can_open = all(
        _can_open_with_arrow(spark, row.uri) for row in files_df.select(uri).take(1)
    )
    footer_bytes = (
        lit(None).cast("binary") if arrow_can_open else _extract_footer_bytes("content")
    )
    return files_df.select(uri, footer_bytes.alias("ending")).mapInArrow(
        _describe_files, FOOTER_SCHEMA
    )


def _can_open_with_arrow(spark: SparkSession, uri: str) -> bool:
    """Check if Arrow can open `uri` on an executor, whose access may differ from the driver's."""

    @arrow_udf("boolean")
    def can_open(uris: pa.Array) -> pa.Array:
        try:
            _read_footer(uris[0].as_py(), None)
        except (OSError, pa.ArrowException):
            return pa.array([False])
        return pa.array([True])

    return spark.range(0, 1, 1, 1).select(can_open(lit(uri))).first()[0]


def _extract_footer_bytes(content_col: str) -> Column:
    """Extract a file's footer and trailer bytes, so that no data pages are sent to Python."""
    hex_bytes = (
        F.hex(substring(content_col, offset - _TRAILER_BYTES, 1))
        for offset in (3, 2, 1, 0)
    )
    length = conv(concat(*hex_bytes), 16, 10).cast("int") + _TRAILER_BYTES
    return substr(content_col, -length)


def _describe_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        uris = batch["uri"].to_pylist()
        footers = list(map(_read_footer, uris, batch["ending"].to_pylist()))
        schemas = [
            from_arrow_schema(
                footer.schema.to_arrow_schema(), prefer_timestamp_ntz=True
            )
            for footer in footers
        ]
        yield pa.record_batch(
            {
                "path": pa.array([unquote(uri) for uri in uris], pa.string()),
                "row_count": pa.array(
                    [footer.num_rows for footer in footers], pa.int64()
                ),
                "columns": pa.array(
                    [schema.names for schema in schemas], pa.list_(pa.string())
                ),
                "schema_json": pa.array(
                    [schema.json() for schema in schemas], pa.string()
                ),
            }
        )


def _read_footer(uri: str, ending: bytes | None) -> pq.FileMetaData:
    if ending is not None:
        return pq.read_metadata(pa.BufferReader(_MAGIC + ending))
    return pq.read_metadata(uri.replace("s3a://", "s3://", 1))
