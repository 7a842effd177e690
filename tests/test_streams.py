"""Test that streams match their reference queries regardless of order, batching or restarts."""

from __future__ import annotations

import os
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from boxtally.registry import all_jobs
from boxtally.streaming.basketball import stream_lake_landing
from boxtally.streaming.charts import stream_gross_milestones
from boxtally.streaming.draft import stream_draft_scoreboard, stream_mart_feed
from boxtally.streaming.runner import TriggerConfig
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_matches_definition, assert_same_rows
from tests.faults import fail_at_write
from tests.rows import (
    FIRST_FETCH,
    SECOND_FETCH,
    THIRD_FETCH,
    append_table_file,
    find_changed_folders,
    read_data_files,
    player_line,
    snapshot,
    write_tables,
)

# Maps each stream to its source table and the last table written in each micro-batch.
STREAMS = {
    "stream_draft_scoreboard": ("chart_snapshots", "scores"),
    "stream_game_pairing": ("team_game_logs", "game_pairs"),
    "stream_gross_milestones": ("chart_snapshots", "milestones"),
    "stream_lake_landing": ("player_game_logs", "playergamelogs"),
    "stream_landing_monitor": ("chart_snapshots", "landing_monitor"),
    "stream_player_totals": ("player_game_logs", "player_totals"),
    "stream_snapshot_dedup": ("chart_snapshots", "distinct_lines"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(spark, tmp_path, out_dir, name):
    source_table, sink_table = STREAMS[name]
    tables = generate_edge_case_tables(seed=2)
    rows = Random(0).sample(tables[source_table], len(tables[source_table]))
    data_dir = write_tables(tmp_path, **{**tables, source_table: rows[0::3]})
    append_table_file(data_dir, source_table, rows[1::3])

    def run_stream():
        return all_jobs()[name](
            spark, data_dir, out_dir, pace=TriggerConfig(files_per_batch=1)
        )

    # The first batch is written but not committed to the checkpoint. The second fails just before
    # its last write, unless the replay of the first batch triggers that failure earlier.
    for injected_failure in (
        fail_at_write(sink_table, after=True),
        fail_at_write(sink_table, 2),
    ):
        with injected_failure, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            run_stream()
    append_table_file(data_dir, source_table, rows[2::3])
    assert_matches_definition(run_stream(), data_dir, name)


def test_file_with_old_modification_time_is_ingested(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, chart_snapshots=[snapshot("On time")])
    stream_mart_feed(spark, data_dir, out_dir)
    append_table_file(data_dir, "chart_snapshots", [snapshot("Restored")])
    os.utime(Path(data_dir, "chart_snapshots.parquet/part-1.parquet"), (1e9, 1e9))
    mart_df = stream_mart_feed(spark, data_dir, out_dir)
    assert_same_rows(mart_df.select("title"), [("On time",), ("Restored",)])


def test_manual_rows_are_stored_once_even_before_any_file_arrives(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(tmp_path, manual_adds=[("Manual", "1", "", "", "")])
    Path(data_dir, "chart_snapshots.parquet/part-0.parquet").unlink()
    assert_same_rows(
        stream_mart_feed(spark, data_dir, out_dir).select("title"), [("Manual",)]
    )
    append_table_file(data_dir, "chart_snapshots", [snapshot("A")])
    mart_df = stream_mart_feed(spark, data_dir, out_dir)
    assert_same_rows(mart_df.select("title"), [("Manual",), ("A",)])


def test_landing_skips_partitions_that_receive_only_stale_rows(
    spark, tmp_path, out_dir
):
    initial_rows = [
        player_line(1, 1, fetched_at=SECOND_FETCH),
        player_line(2, 1, season_year="1999-00"),
    ]
    data_dir = write_tables(tmp_path, player_game_logs=initial_rows)
    stream_lake_landing(spark, data_dir, out_dir)
    files_before = read_data_files(out_dir)

    stale_row = player_line(3, 1, fetched_at=FIRST_FETCH)
    newer_row = player_line(4, 1, season_year="1999-00", pts=7, fetched_at=THIRD_FETCH)
    append_table_file(data_dir, "player_game_logs", [stale_row, newer_row])
    landed_df = stream_lake_landing(spark, data_dir, out_dir)
    assert_same_rows(landed_df.select("season", "total_pts"), [(1999, 7), (2024, 10)])
    updated_partition = (
        "streamed_lake/playergamelogs/season=1999/season_type=regular_season"
    )
    assert find_changed_folders(files_before, out_dir) == {updated_partition}


@pytest.mark.parametrize("stream", [stream_mart_feed, stream_draft_scoreboard])
def test_stream_restart_fails_if_sheets_changed(spark, tmp_path, out_dir, stream):
    data_dir = write_tables(tmp_path, chart_snapshots=[snapshot("A")])
    stream(spark, data_dir, out_dir)
    append_table_file(data_dir, "draft_rules", [("exclusion", "A", "")])
    with pytest.raises(ValueError, match="sheets were edited"):
        stream(spark, data_dir, out_dir)


def test_micro_batches_clean_up_temp_tables(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, chart_snapshots=[snapshot("A", "$1,000,000")])
    append_table_file(data_dir, "chart_snapshots", [snapshot("B", "$2,000,000")])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    assert (
        stream_gross_milestones(
            spark, data_dir, out_dir, TriggerConfig(files_per_batch=1)
        ).count()
        == 2
    )
    assert set(checkpoint_dir.iterdir()) == paths_before
