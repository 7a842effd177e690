"""Read and write tables as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boxtally.sources.parquet import RowCountError

# Spark's default formats truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}


def read_json_records(
    spark: SparkSession, path: str, schema: StructType | str, arrays: bool = False
) -> DataFrame:
    """Read JSON records with an explicit schema; a malformed record fails the job.

    With `arrays`, each file is one JSON array of records. Such files are not splittable, so
    prefer JSON Lines for large inputs.
    """
    return spark.read.options(
        mode="FAILFAST", multiLine=arrays, **_TIMESTAMP_OPTIONS
    ).json(path, schema)


def export_json_records(rows: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Overwrite the export `name` under `out_dir`, validate its row count and read it back."""
    path = f"{out_dir}/{name}"
    rows.write.mode("overwrite").options(
        ignoreNullFields=False, **_TIMESTAMP_OPTIONS
    ).json(path)
    exported_df = read_json_records(rows.sparkSession, path, rows.schema)
    expected_count = rows.count()
    actual_count = exported_df.count()
    if expected_count != actual_count:
        raise RowCountError(
            f"{path} holds {actual_count} records for {expected_count} rows"
        )
    return exported_df
