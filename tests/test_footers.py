"""Tests for reading Parquet footers from any filesystem that Spark supports."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from boxtally.sources.footers import read_footers
from tests.comparison import assert_same_rows, collect_rows


def test_footers_from_hadoop_only_filesystem_match_local_read(spark, tmp_path):
    wide_columns = {f"column_{i}": [i] for i in range(900)}
    pq.write_table(pa.table(wide_columns), tmp_path / "wide.parquet")
    pq.write_table(
        pa.table({"Release Group": ["a", "b", None]}), tmp_path / "narrow one.parquet"
    )
    mount_config_key = "fs.viewfs.mounttable.footers.link./lake"
    spark._jsc.hadoopConfiguration().set(mount_config_key, tmp_path.as_uri())

    viewfs_df = read_footers(spark, "viewfs://footers/lake/*.parquet").drop("path")
    assert_same_rows(
        viewfs_df.selectExpr("row_count", "size(columns)"), [(1, 900), (3, 1)]
    )
    local_df = read_footers(spark, f"{tmp_path}/*.parquet")
    assert_same_rows(
        viewfs_df.select("schema_json"), collect_rows(local_df.select("schema_json"))
    )
