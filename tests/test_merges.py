"""Tests that merge results are unaffected by out-of-order, replayed or interrupted batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest

from boxtally.operators.merge import split_into_deliveries
from boxtally.plans.basketball.corrections import (
    current_lines,
    merge_player_lines,
    player_logs_upsert,
)
from boxtally.plans.charts.history import merge_latest_gross, title_latest_upsert
from boxtally.sources.tables import read_table
from boxtally.streaming.basketball import stream_game_pairing, stream_player_totals
from tests.comparison import assert_matches_definition, assert_same_rows
from tests.faults import Stopped, fail_at_write
from tests.rows import (
    SECOND_FETCH,
    append_table_file,
    find_changed_folders,
    read_data_files,
    player_line,
    team_line,
    write_tables,
)

APRIL = [date(2025, 4, 1)]


def test_merge_latest_gross_is_order_independent_and_idempotent(
    spark, awkward_dir, out_dir
):
    early_df, late_df = split_into_deliveries(
        read_table(spark, awkward_dir, "chart_snapshots"), "landed_at", APRIL
    )
    for batch_df in (late_df, early_df, late_df):
        merged_df = merge_latest_gross(out_dir, batch_df)
    assert_matches_definition(merged_df, awkward_dir, "title_latest_upsert")


def test_merge_player_lines_is_order_independent_and_idempotent(
    spark, awkward_dir, out_dir
):
    logs_df = read_table(spark, awkward_dir, "player_game_logs")
    early_df, late_df = split_into_deliveries(logs_df, "fetched_at", APRIL)
    for batch_df in (late_df, early_df, late_df):
        merged_df = merge_player_lines(out_dir, batch_df)
    assert_matches_definition(
        current_lines(merged_df), awkward_dir, "player_logs_upsert"
    )


@pytest.mark.parametrize(
    ("upsert", "table"),
    [(title_latest_upsert, "latest_gross"), (player_logs_upsert, "player_lines")],
)
def test_rerun_completes_interrupted_merge(spark, awkward_dir, out_dir, upsert, table):
    with fail_at_write(table, 2), pytest.raises(Stopped):
        upsert(spark, awkward_dir, out_dir)
    assert_matches_definition(
        upsert(spark, awkward_dir, out_dir), awkward_dir, upsert.__name__
    )


def test_partition_lost_in_interrupted_swap_is_restored_without_source_data(
    spark, tmp_path, out_dir
):
    def upsert_game(game_id: int):
        data_dir = write_tables(
            tmp_path / str(game_id), player_game_logs=[player_line(game_id, 1)]
        )
        return player_logs_upsert(spark, data_dir, out_dir, cutoffs=[])

    upsert_game(1)
    with fail_at_write("player_lines"), pytest.raises(Stopped):
        upsert_game(2)
    for path in Path(out_dir).glob("player_lines/game_range=0/*.parquet"):
        path.unlink()
    assert_same_rows(upsert_game(5000).select("game_id"), [(1,), (2,), (5000,)])


@contextmanager
def other_ranges_unreadable(out_dir: str) -> Iterator[None]:
    """Temporarily corrupt files outside the first range partition so that reading them fails."""
    original_files = {
        path: data
        for path, data in read_data_files(out_dir).items()
        if "range=0" not in path
    }
    assert original_files
    for path in original_files:
        Path(out_dir, path).write_bytes(b"not Parquet")
    yield
    for path, data in original_files.items():
        Path(out_dir, path).write_bytes(data)


def test_season_correction_rewrites_one_range_partition_without_duplicates(
    spark, tmp_path, out_dir
):
    rows = [player_line(2, 1, season_year="2023-24")]
    rows += [player_line(5000, 1), player_line(9000, 7000)]
    data_dir = write_tables(tmp_path, player_game_logs=rows)
    player_logs_upsert(spark, data_dir, out_dir, cutoffs=[])
    stream_player_totals(spark, data_dir, out_dir)
    files_before = read_data_files(out_dir)
    correction = [player_line(2, 1, pts=None, fetched_at=SECOND_FETCH)]

    append_table_file(data_dir, "player_game_logs", correction)
    with other_ranges_unreadable(out_dir):
        batch_dir = write_tables(tmp_path / "later", player_game_logs=correction)
        player_logs_upsert(spark, batch_dir, out_dir, cutoffs=[])
        stream_player_totals(spark, data_dir, out_dir)
    assert find_changed_folders(files_before, out_dir) == {
        *("player_lines/game_range=0", "totalled_lines/game_range=0"),
        *("subtotals/player_range=0", "player_totals/player_range=0"),
    }
    merged_df = player_logs_upsert(spark, batch_dir, out_dir, cutoffs=[])
    assert_same_rows(
        merged_df.select("game_id", "season_year", "pts", "fetch_count"),
        [(2, "2024-25", None, 2), (5000, "2024-25", 10, 1), (9000, "2024-25", 10, 1)],
    )
    assert_same_rows(
        stream_player_totals(spark, data_dir, out_dir),
        [(1, "2024-25", 2, 10, None, None), (7000, "2024-25", 1, 10, None, None)],
    )


def test_game_pairing_reads_only_affected_range_partition(spark, tmp_path, out_dir):
    home_rows = [team_line(game_id, 1, matchup="A vs. B") for game_id in (1, 5000)]
    data_dir = write_tables(tmp_path, team_game_logs=home_rows)
    stream_game_pairing(spark, data_dir, out_dir)
    append_table_file(data_dir, "team_game_logs", [team_line(1, 2, matchup="B @ A")])
    with other_ranges_unreadable(out_dir):
        pairs_df = stream_game_pairing(spark, data_dir, out_dir)
    assert_same_rows(
        pairs_df.select("game_id", "home_team_id", "away_team_id"), [(1, 1, 2)]
    )
