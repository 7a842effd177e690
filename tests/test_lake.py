"""Tests for loading, reloading and migrating the basketball data lake."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from boxtally.plans.lake.datasets import ALL_SEASONS, PLAYER_INDEX, TEAM_GAME_LOGS
from boxtally.plans.lake.load import lake_catch_up_load, land, load_lake, read_dataset
from boxtally.plans.lake.migration import migrate_lake
from boxtally.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_rows
from tests.rows import (
    SECOND_FETCH,
    append_table_file,
    read_data_files,
    index_entry,
    write_parquet_file,
    team_line,
    write_tables,
)


def read_team_games(spark, lake_dir: str) -> list[tuple]:
    games_df = read_dataset(spark, lake_dir, TEAM_GAME_LOGS)
    return sorted(collect_rows(games_df.select("season", "season_type", "game_id")))


@pytest.fixture
def data_dir(tmp_path) -> str:
    rows = [
        team_line(1, 1, season_year="1999-00"),
        team_line(2, 1),
        team_line(3, 1, season_type="Playoffs"),
        team_line(4, 1, season_type="Pre Season"),
        team_line(5, 1, season_year="1999-2000"),
    ]
    return write_tables(tmp_path, team_game_logs=rows, player_index=[index_entry(1)])


def test_default_load_includes_only_current_season(spark, data_dir, out_dir):
    assert collect_rows(load_lake(spark, data_dir, out_dir, current_season=1999)) == [
        (
            "teamgamelogs/season=1999/season_type=regular_season",
            *("teamgamelogs", 1999, "regular_season", 1, 1),
        )
    ]


def test_reload_overwrites_only_partitions_with_new_data(spark, data_dir, out_dir):
    load_lake(spark, data_dir, out_dir, full_refresh=True)
    files_before = read_data_files(out_dir)
    since = date(2025, 4, 1)
    assert load_lake(spark, data_dir, out_dir, fetched_from=since).count() == 0
    assert read_data_files(out_dir) == files_before

    new_rows = [
        team_line(6, 1),
        team_line(6, 1),
        team_line(7, 1, season_year="1999-00"),
    ]
    append_table_file(
        data_dir,
        "team_game_logs",
        [row | {"fetched_at": SECOND_FETCH} for row in new_rows],
    )
    for _ in range(2):
        load_lake(spark, data_dir, out_dir, fetched_from=since)
        assert read_team_games(spark, out_dir) == [
            (1999, "regular_season", 1),
            (2024, "playoffs", 3),
            *[(2024, "regular_season", 6)] * 2,
        ]
    changed_partitions = {
        str(Path(path).parent)
        for path, _ in files_before.items() ^ read_data_files(out_dir).items()
    }
    assert changed_partitions == {"teamgamelogs/season=2024/season_type=regular_season"}

    catch_up_df = load_lake(
        spark, data_dir, out_dir, full_refresh=True, only_stale=True
    )
    assert collect_rows(catch_up_df.select("season", "rows_loaded")) == [(1999, 1)]


def test_catch_up_is_noop_when_source_is_not_newer(spark, tmp_path, out_dir):
    refetched_row = team_line(1, 1, fetched_at=SECOND_FETCH)
    newer_dir = write_tables(tmp_path / "new", team_game_logs=[refetched_row])
    older_dir = write_tables(
        tmp_path / "old", team_game_logs=[team_line(1, 1), team_line(2, 1)]
    )
    assert lake_catch_up_load(spark, newer_dir, out_dir).count() == 1
    files_before = read_data_files(out_dir)
    for source_dir in (newer_dir, older_dir):
        assert lake_catch_up_load(spark, source_dir, out_dir).isEmpty()
    assert read_data_files(out_dir) == files_before


def test_failed_load_leaves_lake_unchanged(spark, data_dir, out_dir):
    source_df = read_table(spark, data_dir, "team_game_logs")
    land(source_df, TEAM_GAME_LOGS, out_dir, ALL_SEASONS)
    files_before = read_data_files(out_dir)
    failing_df = source_df.withColumn(
        "pts", assert_true(col("game_id") != 3).cast("int")
    )
    with pytest.raises(Exception, match="is not true"):
        land(failing_df, TEAM_GAME_LOGS, out_dir, ALL_SEASONS)
    assert read_data_files(out_dir) == files_before


def test_unknown_dataset_raises_before_loading(spark, data_dir, out_dir):
    with pytest.raises(ValueError, match="no dataset 'coaches'"):
        load_lake(spark, data_dir, out_dir, names=[PLAYER_INDEX.name, "coaches"])
    assert not Path(out_dir).exists()


def test_migration_parses_partition_keys_from_paths_and_preserves_column_types(
    spark, tmp_path, out_dir
):
    legacy_dir = tmp_path / "old lake"
    logs_dir = legacy_dir / "teamgamelogs/season=1999"
    write_parquet_file(
        logs_dir / "season_type=playoffs.parquet",
        {"PTS": [2**53 + 1] * 2, "SEASON": ["x", "x"]},
    )
    for part in "ab":
        write_parquet_file(
            logs_dir / f"season_type=regular_season.parquet/{part}.parquet",
            {"PTS": [99.5]},
        )
    write_parquet_file(
        legacy_dir / "playerindex/season=2024.parquet", {"SHIRT": ["00"]}
    )
    files_before = read_data_files(legacy_dir)

    assert_same_rows(
        migrate_lake(spark, str(legacy_dir), out_dir).select("new_path", "row_count"),
        [
            ("teamgamelogs/season=1999/season_type=playoffs", 2),
            ("teamgamelogs/season=1999/season_type=regular_season", 2),
            ("playerindex/season=2024", 1),
        ],
    )
    assert read_data_files(legacy_dir) == files_before
    migrated_dir = Path(out_dir, "teamgamelogs/season=1999")
    assert {
        partition.name: pq.read_table(partition).to_pylist()
        for partition in migrated_dir.iterdir()
    } == {
        "season_type=playoffs": [{"PTS": 2**53 + 1, "source_SEASON": "x"}] * 2,
        "season_type=regular_season": [{"PTS": 99.5}] * 2,
    }
