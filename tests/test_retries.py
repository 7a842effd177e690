"""Test that task retries do not change output rows or row counts."""

from __future__ import annotations

from pyspark.sql.functions import col

from boxtally.operators.ranking import with_rank
from boxtally.plans.charts.history import merge_latest_gross
from boxtally.plans.lake.datasets import ALL_SEASONS, TEAM_GAME_LOGS
from boxtally.plans.lake.load import land, read_dataset
from boxtally.sources.publication import publish, read_publication
from boxtally.sources.tables import read_table
from tests.comparison import assert_matches_definition, assert_same_rows
from tests.faults import fail_first_task_attempt


def test_publish_counts_each_row_once_after_retry(spark, out_dir):
    assert (
        publish(fail_first_task_attempt(spark.range(1000, numPartitions=2)), out_dir)
        == 1000
    )
    assert read_publication(spark, out_dir).count() == 1000


def test_lake_stores_each_row_once_after_retry(
    spark, awkward_dir, out_dir, tiny_limits
):
    logs_df = fail_first_task_attempt(read_table(spark, awkward_dir, "team_game_logs"))
    land(logs_df, TEAM_GAME_LOGS, out_dir, ALL_SEASONS)
    stored_df = read_dataset(spark, out_dir, TEAM_GAME_LOGS)
    assert_matches_definition(stored_df, awkward_dir, "land_team_game_logs")


def test_upsert_matches_reference_after_retry(spark, awkward_dir, out_dir):
    snapshots_df = fail_first_task_attempt(
        read_table(spark, awkward_dir, "chart_snapshots")
    )
    merged_df = merge_latest_gross(out_dir, snapshots_df)
    assert_matches_definition(merged_df, awkward_dir, "title_latest_upsert")


def test_sliced_ranks_are_consistent_after_retry(spark, tiny_limits):
    df = fail_first_task_attempt(
        spark.range(200, numPartitions=2).withColumn("value", col("id") % 4)
    )
    assert_same_rows(
        with_rank(df, [], "id", "value", "rank", sliced=True),
        [(i, i % 4, 151 - 50 * (i % 4)) for i in range(200)],
    )
