"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr

from boxtally.operators.joins import left_join, splittable_join
from boxtally.operators.ranking import newest
from boxtally.plans.basketball.players import player_rolling_form
from boxtally.plans.charts.history import gross_ranges
from boxtally.plans.charts.quality import find_invalid_rows
from boxtally.plans.charts.trends import daily_takings
from boxtally.plans.lake.datasets import PLAYER_GAME_LOGS, with_partition_keys
from boxtally.plans.mart import build
from boxtally.plans.mart.sheets import read_sheets_from_tables
from boxtally.session import session_settings
from boxtally.sources.tables import read_table
from tests.rows import append_table_file, snapshot, write_tables

# The JVM interprets longer methods instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000

# With these settings, AQE treats a few thousand rows for one key as skew.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def build_test_mart(spark, data_dir: str):
    sheets = read_sheets_from_tables(spark, data_dir)
    return build.build_mart_rows(
        build.parse_figures_for_year(
            read_table(spark, data_dir, "chart_snapshots"), 2025
        ),
        build.parse_manual_figures(sheets.manual_adds),
        build.title_terms(sheets),
    )


def test_mart_with_small_sheets_is_one_filtered_scan_without_a_shuffle(
    spark, sample_dir, plan
):
    plan_text = plan(build_test_mart(spark, sample_dir))
    assert "EqualTo(release_year,2025)" in plan_text
    assert "landed_at" not in plan_text
    assert not re.search(r"\bExchange|Python|Arrow", plan_text)


def test_mart_with_large_sheets_uses_skew_join_for_hot_title(
    spark, tmp_path, tiny_limits, plan
):
    data_dir = write_tables(tmp_path, movie_ratings=[("Untitled", "R", "")])
    for part in range(8):
        titles = (f"{part}-{i}" if i % 3 else "Untitled" for i in range(3000))
        rows = [snapshot(title, f"${i**2}") for i, title in enumerate(titles)]
        append_table_file(data_dir, "chart_snapshots", rows)
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        mart_df = build_test_mart(spark, data_dir)
        assert len(mart_df.collect()) == 24_000
    plan_text = plan(mart_df)
    assert "skew=true" in plan_text
    assert "Broadcast" not in plan_text


def test_skew_join_applies_to_aggregate_input_and_right_side_skew(
    spark, tiny_limits, plan
):
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    counts_df = skewed_df.groupBy("key").count()
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        for joined_df in (
            splittable_join(skewed_df, counts_df, ["key"]),
            left_join(counts_df, skewed_df, "key", True),
        ):
            assert len(joined_df.collect()) == 60_000
            assert "skew=true" in plan(joined_df)


def test_incremental_load_pushes_down_season_filter(spark, sample_dir, plan):
    logs_df = read_table(spark, sample_dir, "player_game_logs")
    plan_text = plan(with_partition_keys(logs_df, PLAYER_GAME_LOGS, range(2024, 2025)))
    assert "GreaterThanOrEqual(season_year,2024-25)" in plan_text


def test_duplicates_are_dropped_before_the_shuffle(spark, sample_dir, plan):
    latest_df = newest(
        read_table(spark, sample_dir, "team_game_logs"), ["game_id", "team_id"]
    )
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan(latest_df, "simple")
    )


def test_rolling_form_uses_a_single_shuffle(spark, sample_dir, plan):
    assert plan(player_rolling_form(spark, sample_dir), "simple").count("Exchange") == 1


def test_currency_parsing_codegen_stays_below_jit_method_limit(spark, sample_dir, plan):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        invalid_df = find_invalid_rows(read_table(spark, sample_dir, "chart_snapshots"))
        for df in (
            build_test_mart(spark, sample_dir),
            invalid_df,
            daily_takings(spark, sample_dir),
        ):
            method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))
            assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_gross_history_sorts_once_with_bounded_partition_size(spark, tmp_path, plan):
    num_partitions = spark.sparkContext.defaultParallelism + 3
    daily_grosses = list(enumerate(["$1", "$1", "$2", "$1", "$1"], 1))
    rows = [
        snapshot(str(title), gross, day)
        for title in range(num_partitions)
        for day, gross in daily_grosses
    ]
    snapshots_df = read_table(
        spark, write_tables(tmp_path, chart_snapshots=rows), "chart_snapshots"
    )
    assert plan(gross_ranges(snapshots_df), "simple").count("Sort [") == 1
    with patch("boxtally.operators.shaping.ROWS_PER_TASK", len(daily_grosses)):
        ranges_df = gross_ranges(snapshots_df)
    assert ranges_df.rdd.getNumPartitions() == num_partitions
    history = ranges_df.filter("title = '0'").orderBy("valid_from").collect()
    assert [(row.gross, row.days_seen) for row in history] == [(1, 2), (2, 1), (1, 2)]
