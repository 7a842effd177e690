"""Tests for snapshot lake maintenance and approximate aggregations."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from datetime import date

import pyarrow as pa
import pytest

from boxtally.definitions import expand_includes
from boxtally.plans.charts.quality import snapshot_quality_report
from boxtally.plans.charts.sketches import (
    approx_distinct_titles,
    approx_gross_quantiles,
    approx_heavy_titles,
)
from boxtally.plans.charts.storage import (
    check_snapshot_folders,
    snapshot_lake_compaction,
)
from boxtally.sources.snapshots import SOURCE_HEADERS
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tests.rows import snapshot, write_parquet_file, write_tables


@pytest.fixture(scope="module")
def long_chart_dir(tmp_path_factory) -> str:
    """Write a chart with more distinct titles and amounts than any sketch retains.

    Includes one title above the 1% frequency threshold and one below it.
    """
    titles = [*map(str, range(39_400)), *["Heavy"] * 401, *["Light"] * 199]
    rows = [snapshot(title, f"${2**60 + i**2}") for i, title in enumerate(titles)]
    return write_tables(tmp_path_factory.mktemp("long"), chart_snapshots=rows)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "long_chart_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("data_dir", ["awkward_dir", "empty_dir"], indirect=True)
def test_compaction_is_idempotent(spark, data_dir, out_dir):
    snapshot_lake_compaction(spark, data_dir, out_dir)
    report_df = snapshot_lake_compaction(spark, data_dir, out_dir)
    assert_matches_definition(
        report_df.drop("file_count"), data_dir, "monthly_snapshot_counts"
    )
    assert report_df.filter("file_count <> 1").isEmpty()
    source_table = run_sql(data_dir, "from chart_snapshots")
    if len(source_table):
        compacted_df = spark.read.parquet(f"{out_dir}/snapshots_by_month")
        assert_same_rows(
            compacted_df.select(source_table.column_names), collect_rows(source_table)
        )


def test_folder_check_distinguishes_missing_from_all_null_columns(spark, tmp_path):
    null_columns = {
        header: pa.nulls(2, pa.string()) for header in SOURCE_HEADERS.values()
    }
    year_dir = tmp_path / "release_year=2025"
    write_parquet_file(
        year_dir / "scraped_date=2025-01-01/data.parquet",
        {**null_columns, "Rank": [1, 2], "%": [1, 2]},
    )
    write_parquet_file(year_dir / "scraped_date=2025-01-02/a.parquet", null_columns)
    write_parquet_file(
        year_dir / "scraped_date=2025-01-02/b.parquet",
        {"Release Group": ["A"], "Domestic": ["$1"]},
    )
    assert_same_rows(
        check_snapshot_folders(spark, str(tmp_path)),
        [
            (2025, date(2025, 1, 1), 2, "", "%,Rank", True),
            (2025, date(2025, 1, 2), 3, "Foreign,Worldwide", "", False),
        ],
    )


def test_invalid_rows_are_quarantined_with_all_failure_reasons(
    spark, tmp_path, out_dir
):
    rows = [snapshot("Fine"), snapshot("", None), snapshot("Off", domestic="$1")]
    snapshot_quality_report(
        spark, write_tables(tmp_path, chart_snapshots=rows), out_dir
    )
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/quarantined_snapshots").select(
            "release_group", "reasons"
        ),
        [("", ["missing_title", "unreadable_amount"]), ("Off", ["sum_mismatch"])],
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """
        select release_year, date_trunc('month', scraped_date)::date as scrape_month,
            count(*), count(distinct release_group)
        from chart_snapshots group by rollup (release_year, scrape_month)
    """
    exact_counts = {
        row[:3]: row[3] for row in collect_rows(run_sql(data_dir, exact_sql))
    }
    estimates = collect_rows(approx_distinct_titles(spark, data_dir))
    assert_same_rows([row[:3] for row in estimates], exact_counts)
    for *group_key, estimate in estimates:
        assert estimate == pytest.approx(
            exact_counts[tuple(group_key)], rel=0.05, abs=2
        )


def test_approx_quantiles_are_input_values_within_one_percent_rank_error(
    spark, data_dir
):
    exact_sql = """
        select release_year, scraped_date, count(*), list_sort(list(worldwide_amount))
        from {{snapshot_amounts}} where worldwide_amount is not null group by all
    """
    amounts_by_scrape = {
        row[:3]: row[3]
        for row in collect_rows(run_sql(data_dir, expand_includes(exact_sql)))
    }
    estimates = collect_rows(approx_gross_quantiles(spark, data_dir))
    assert_same_rows([row[:3] for row in estimates], amounts_by_scrape)
    for row in estimates:
        amounts = amounts_by_scrape[row[:3]]
        tolerance = len(amounts) / 100 + 1
        for quantile, amount in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_titles_above_one_percent(spark, data_dir):
    exact_sql = """
        select release_year, release_group,
            (sum(count(*)) over (partition by release_year))::bigint, count(*)
        from chart_snapshots where release_group is not null group by 1, 2
    """
    exact_counts = {
        row[:3]: row[3] for row in collect_rows(run_sql(data_dir, exact_sql))
    }
    estimates = {
        row[:3]: row[3] for row in collect_rows(approx_heavy_titles(spark, data_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count > key[2] / 100
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= key[2] / 200
        assert abs(estimate - exact_counts[key]) <= math.ceil(key[2] / 200)
