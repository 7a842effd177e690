"""Tests for how anomaly scoring joins grosses to their expected daily values."""

from __future__ import annotations

from unittest.mock import patch

from boxtally.operators.joins import splittable_join
from boxtally.plans.models import anomalies
from tests.comparison import assert_same_rows
from tests.rows import snapshot, write_tables


def test_joins_only_days_with_multiple_gross_values(spark, tmp_path, out_dir):
    daily_grosses = [
        (title, 100 + day, day) for title in "ABCDEFGH" for day in range(1, 6)
    ]
    daily_grosses.append(("B", 1030, 3))
    rows = [
        snapshot(title, f"${gross}", day) for title, gross, day in daily_grosses
    ] * 2
    data_dir = write_tables(tmp_path, chart_snapshots=rows)
    with patch.object(anomalies, "splittable_join", wraps=splittable_join) as join_spy:
        scores_df = anomalies.gross_anomaly_scores(spark, data_dir, out_dir)
    assert_same_rows(
        scores_df.selectExpr(
            "title", "gross", "day(scraped_date)", "row_count", "anomaly_score > .5"
        ),
        [(title, gross, day, 2, gross == 1030) for title, gross, day in daily_grosses],
    )
    date_join_args = [
        call.args for call in join_spy.call_args_list if "scraped_date" in call.args[2]
    ]
    assert [days_df.count() for _, days_df, _ in date_join_args] == [1]
