"""Tests for shuffle volume and output files when writing snapshots to the lake."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq

from boxtally.plans.charts.gross import read_snapshots
from boxtally.sources.parquet import clustered
from boxtally.sources.snapshots import read_snapshot_lake, write_snapshot_lake
from tests.comparison import assert_same_rows, collect_rows
from tests.rows import append_table_file, snapshot, write_tables


def test_shuffles_only_late_arriving_rows(spark, tmp_path, out_dir, tiny_limits):
    data_dir = write_tables(tmp_path)
    days = range(1, 7)
    shuffled_counts = []
    for load_day in days:
        landed_at = datetime(2025, 2, load_day) if load_day > 1 else None
        late_rows = [snapshot("Late", day=day, landed_at=landed_at) for day in days]
        append_table_file(
            data_dir,
            "chart_snapshots",
            [snapshot("On time", day=load_day)] * 20 + late_rows,
        )

    def clustered_spy(df, *args):
        clustered_df = clustered(df, *args)
        shuffled_counts.append(0 if clustered_df is df else df.count())
        return clustered_df

    snapshots_df = read_snapshots(spark, data_dir)
    with patch("boxtally.sources.snapshots.clustered", clustered_spy):
        lake_dir = write_snapshot_lake(snapshots_df, out_dir)
    assert sum(shuffled_counts) == len(days) ** 2
    assert_same_rows(
        read_snapshot_lake(spark, lake_dir).drop("source_file"),
        collect_rows(snapshots_df),
    )
    file_metadata = [
        pq.read_metadata(path) for path in Path(lake_dir).rglob("*.parquet")
    ]
    assert [
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    ] == ["ZSTD"] * 2 * len(days)
