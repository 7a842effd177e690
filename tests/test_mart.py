"""Tests for building, publishing and incrementally refreshing the mart."""

from __future__ import annotations

import logging
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from boxtally.plans.mart import build, incremental, named
from boxtally.plans.mart.backfill import mart_all_years
from boxtally.plans.mart.build import title_terms
from boxtally.plans.mart.daily import (
    box_office_daily_publish,
    box_office_mart,
    land_snapshots,
    publish_with_changes,
    refresh_mart,
    republish_with_changes,
)
from boxtally.plans.mart.exports import sheet_grid_load
from boxtally.plans.mart.incremental import edited_titles, mart_incremental_refresh
from boxtally.plans.mart.named import mart_named_tables, replace_named_tables
from boxtally.plans.mart.sheets import (
    draft_rules_split,
    land_sheets,
    pick_multipliers,
    read_sheets_from_tables,
)
from boxtally.sources.literals import create_local_df
from boxtally.sources.publication import read_publication
from boxtally.sources.tables import MissingColumnsError
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_matches_definition, assert_same_rows, collect_rows
from tests.faults import Stopped, fail_at_write
from tests.rows import (
    append_table_file,
    find_changed_folders,
    read_data_files,
    snapshot,
    write_tables,
)

JANUARY_1 = datetime(2025, 1, 1)


def spy_on(module, name: str):
    """Patch a module's function to record calls while delegating to the original."""
    return patch.object(module, name, wraps=getattr(module, name))


def test_mart_applies_overrides_exclusions_and_multipliers(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        chart_snapshots=[
            *(
                snapshot(title)
                for title in ("Twice", "Blank rule", "Excluded", "Manual", None)
            ),
            snapshot("Huge", "$2,500,000,000"),
            snapshot("Last year", release_year=2024),
        ],
        draft_picks=[("1", "1", "Ann", "Twice"), ("2", "2", "Bo", "Twice")]
        + [("1", "3", "Cy", "Blank rule"), ("01", "4", "Di", "Manual")],
        movie_ratings=[("Twice", "R", "Drama")] * 2,
        manual_adds=[("Manual", "12.5", "", "$5", "2019/1/5")],
        draft_rules=[("exclusion", "Excluded", ""), ("exclusion", "Manual", "")]
        + [("movie", "Twice", "0"), ("movie", "Blank rule", ""), ("round", "1", "2")],
    )
    scraped_values = (100, 100, 0, JANUARY_1)
    assert_same_rows(
        box_office_mart(spark, data_dir),
        [
            *[("Twice", *scraped_values, "1", "1", 0.0, "Ann", "R", "Drama")] * 2,
            *[("Twice", *scraped_values, "2", "2", 0.0, "Bo", "R", "Drama")] * 2,
            ("Blank rule", *scraped_values, "1", "3", 2.0, "Cy", None, None),
            (
                "Manual",
                13,
                None,
                None,
                datetime(2019, 1, 5),
                "01",
                "4",
                1.0,
                "Di",
                None,
                None,
            ),
            ("Huge", 0, 0, 0, JANUARY_1, None, None, 1.0, None, None, None),
        ],
    )


def test_null_titles_are_kept_when_no_titles_are_excluded(spark, tmp_path):
    rows = [snapshot(None, release_year=2024), snapshot("This year")]
    mart_df = box_office_mart(
        spark, write_tables(tmp_path, chart_snapshots=rows), year=2024
    )
    assert collect_rows(mart_df.select("title", "revenue")) == [(None, 100)]


@pytest.mark.parametrize("query", [box_office_mart, pick_multipliers])
def test_handles_skewed_title_in_sheets_too_large_to_broadcast(
    spark, tmp_path, tiny_limits, query
):
    tables = generate_edge_case_tables(seed=3)
    tables["draft_rules"] += [("movie", "Film B", str(i)) for i in range(60)]
    data_dir = write_tables(tmp_path, **tables)
    assert title_terms(read_sheets_from_tables(spark, data_dir)).has_hot_title
    assert_matches_definition(query(spark, data_dir), data_dir, query.__name__)


def test_newer_sheet_version_overwrites_catalog_table(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path, chart_snapshots=[snapshot("A")], movie_ratings=[("A", "R", "")]
    )
    lake_dir = land_snapshots(spark, data_dir, out_dir, 2025)
    sheet_files = land_sheets(spark, data_dir, out_dir)
    refresh_mart(spark, lake_dir, sheet_files, out_dir, table="draft_mart")
    assert collect_rows(spark.sql("SELECT rated FROM draft_mart")) == [("R",)]

    (tmp_path / "newer.csv").write_text("movie,rated,genres\nA,PG,\n")
    sheet_files.append(("ratings", str(tmp_path / "newer.csv")))
    refresh_mart(spark, lake_dir, sheet_files, out_dir, table="draft_mart")
    assert collect_rows(spark.sql("SELECT rated, genres FROM draft_mart")) == [
        ("PG", "")
    ]


@pytest.mark.parametrize(
    ("table", "column", "further_files"),
    [("draft_rules", "multiplier", 0), ("chart_snapshots", "domestic", 0)]
    + [("chart_snapshots", "worldwide", 1), ("chart_snapshots", "release_year", 1)],
)
def test_missing_column_in_any_file_raises_before_writing(
    spark, tmp_path, out_dir, table, column, further_files
):
    data_dir = write_tables(tmp_path, chart_snapshots=[snapshot("A", None)])
    for _ in range(further_files):
        append_table_file(data_dir, table, [snapshot("B")])
    path = max(Path(data_dir, f"{table}.parquet").iterdir())
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(MissingColumnsError, match=column):
        box_office_mart(spark, data_dir, out_dir)
    assert not Path(out_dir).exists()


def test_deleted_scrape_is_removed_from_mart_and_publication(spark, tmp_path, out_dir):
    common_rows = [snapshot("Same", day=3)]
    first_dir = write_tables(
        tmp_path / "first", chart_snapshots=[snapshot("Old"), *common_rows * 3]
    )
    second_dir = write_tables(
        tmp_path / "second", chart_snapshots=[snapshot("New", day=2), *common_rows]
    )
    box_office_daily_publish(spark, first_dir, out_dir)
    assert_same_rows(
        republish_with_changes(spark, second_dir, out_dir),
        [("Old", 1, 0, 0, 1), ("New", 0, 1, 1, 0), ("Same", 3, 1, 0, 2)],
    )
    assert_same_rows(
        spark.sql("SELECT title FROM box_office_mart"), [("New",), ("Same",)]
    )


def test_named_tables_contain_only_latest_run(spark, tmp_path, out_dir):
    rows = [snapshot("A"), snapshot(None), snapshot("Last year", release_year=2024)]
    data_dir = write_tables(
        tmp_path, chart_snapshots=rows, draft_rules=[("movie", "A", "2x")]
    )
    report = collect_rows(mart_named_tables(spark, data_dir, out_dir))
    assert len({row[0] for row in report}) == 9
    assert {
        ("raw_snapshots", "release_group", "string", 3, 1),
        ("clean_snapshots", "loaded_date", "timestamp_ntz", 3, 0),
        ("movie_multipliers", "multiplier", "float", 1, 1),
        ("drafter", "name", "string", 0, 0),
        ("mart", "rated", "string", 2, 2),
    } <= set(report)
    assert_matches_definition(
        spark.sql("SELECT * FROM mart"), data_dir, "box_office_mart"
    )


def test_prepares_inputs_once_and_overwrites_all_named_tables_per_year(
    spark, tmp_path, out_dir
):
    rows = [snapshot("A"), *[snapshot(None, None, release_year=2024)] * 2]
    with (
        spy_on(named, "check_inputs") as check_spy,
        spy_on(named, "snapshot_lake_scan") as scan_spy,
        spy_on(build, "title_terms") as terms_spy,
        spy_on(named, "save_named_table") as save_spy,
    ):
        mart_named_tables(spark, write_tables(tmp_path, chart_snapshots=rows), out_dir)
    assert (check_spy.call_count, scan_spy.call_count, terms_spy.call_count) == (
        1,
        1,
        1,
    )
    saved_tables = [(name, df) for (df, _, name, _), _ in save_spy.call_args_list]
    assert list(Counter(name for name, _ in saved_tables).values()) == [2] * 9
    marts = [
        collect_rows(df.select("title", "revenue"))
        for name, df in saved_tables
        if name == "mart"
    ]
    assert marts == [[(None, 0)] * 2, [("A", 100)]]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_earlier_year_does_not_affect_final_named_tables(
    spark, request, out_dir, tables
):
    data_dir = request.getfixturevalue(tables)
    single_year_report = collect_rows(replace_named_tables(spark, data_dir, out_dir))
    assert_same_rows(mart_named_tables(spark, data_dir, out_dir), single_year_report)
    assert_matches_definition(spark.table("mart"), data_dir, "box_office_mart")


def test_failed_publish_keeps_previous_version_until_retry(
    spark, tmp_path, out_dir, caplog
):
    yesterday_dir = write_tables(
        tmp_path / "yesterday", chart_snapshots=[snapshot("Old")]
    )
    today_dir = write_tables(tmp_path / "today", chart_snapshots=[snapshot("New")] * 2)

    def read_published_titles() -> list[tuple]:
        return collect_rows(
            read_publication(spark, f"{out_dir}/publication").select("title")
        )

    box_office_daily_publish(spark, yesterday_dir, out_dir)
    with (
        patch("boxtally.plans.mart.daily.publish", side_effect=Stopped),
        pytest.raises(Stopped),
    ):
        box_office_daily_publish(spark, today_dir, out_dir)
    assert read_published_titles() == [("Old",)]

    with caplog.at_level(logging.INFO, "boxtally"):
        box_office_daily_publish(spark, today_dir, out_dir)
    assert read_published_titles() == [("New",)] * 2
    assert "published 2 rows" in caplog.text


def test_incremental_refresh_resumes_after_failure_and_is_idempotent(
    spark, awkward_dir, out_dir
):
    with fail_at_write("rows", 2, after=True), pytest.raises(Stopped):
        mart_incremental_refresh(spark, awkward_dir, out_dir)
    resumed_df = mart_incremental_refresh(spark, awkward_dir, out_dir)
    assert_matches_definition(resumed_df, awkward_dir, "box_office_mart")

    rerun_df = mart_incremental_refresh(
        spark, awkward_dir, out_dir, cutoffs=[date(2025, 2, 1)]
    )
    assert sorted(rerun_df.inputFiles()) == sorted(resumed_df.inputFiles())


def test_late_file_with_already_processed_landing_time_is_ingested_once(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path, chart_snapshots=[snapshot("A"), snapshot("A", day=2)]
    )
    mart_incremental_refresh(spark, data_dir, out_dir, cutoffs=[])
    files_before = read_data_files(out_dir)
    append_table_file(data_dir, "chart_snapshots", [snapshot("A"), snapshot("B")])
    for _ in range(2):
        mart_df = mart_incremental_refresh(spark, data_dir, out_dir, cutoffs=[])
        assert_same_rows(mart_df.select("title"), [("A",)] * 3 + [("B",)])
    assert find_changed_folders(files_before, out_dir) == {
        "incremental_mart_2025/rows/scrape=2025-01-01"
    }


def test_incremental_refresh_rebuilds_only_titles_affected_by_sheet_edits(
    spark, tmp_path, out_dir
):
    def refresh(name: str, gross: str, **sheets):
        rows = [
            snapshot(title, gross) for title in ("Rated", "Freed", "Untouched", None)
        ]
        data_dir = write_tables(tmp_path / name, chart_snapshots=rows, **sheets)
        return mart_incremental_refresh(spark, data_dir, out_dir, cutoffs=[])

    # The amounts differ only to show which rows are reloaded from the snapshots.
    refresh("before", "$1", draft_rules=[("exclusion", "Freed", "")])
    mart_df = refresh("after", "$2", movie_ratings=[("Rated", "R", "")])
    assert_same_rows(
        mart_df.select("title", "revenue", "rated"),
        [
            ("Rated", 2, "R"),
            ("Freed", 2, None),
            (None, 2, None),
            ("Untouched", 1, None),
        ],
    )


def test_patch_does_not_materialize_mart(spark, tmp_path, out_dir):
    rows = [snapshot("A"), snapshot("B")]
    with spy_on(incremental, "materialize") as materialize_spy:
        for rating in ("R", "PG"):
            tables = {"chart_snapshots": rows, "movie_ratings": [("A", rating, "")]}
            data_dir = write_tables(tmp_path / rating, **tables)
            mart_df = mart_incremental_refresh(spark, data_dir, out_dir, cutoffs=[])
    assert_same_rows(mart_df.select("title", "rated"), [("A", "PG"), ("B", None)])
    assert [call.args[0].columns for call in materialize_spy.call_args_list] == [
        ["title"]
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_patch_clears_and_repopulates_partitions(
    spark, tmp_path, out_dir, request, is_large
):
    if is_large:
        request.getfixturevalue("tiny_limits")
    rows = [
        snapshot("A"),
        snapshot("A"),
        snapshot("B", day=2),
        snapshot(None, None, day=3),
    ]
    sheet_versions = [
        {"manual_adds": [("Manual", "5", "", "", "")]},
        {"draft_rules": [("exclusion", "B", "")]},
        {"draft_rules": [("exclusion", "A", ""), ("exclusion", "B", "")]},
        {},
    ]
    for version, sheets in enumerate(sheet_versions):
        data_dir = write_tables(tmp_path / str(version), chart_snapshots=rows, **sheets)
        mart_df = mart_incremental_refresh(spark, data_dir, out_dir, cutoffs=[])
        assert_matches_definition(mart_df, data_dir, "box_office_mart")


def test_rerun_recovers_patch_that_failed_before_clearing_partition(
    spark, tmp_path, out_dir
):
    rows = [snapshot("A"), snapshot("B", day=2)]
    rules = [("exclusion", "B", "")]
    unedited_dir = write_tables(tmp_path / "unedited", chart_snapshots=rows)
    edited_dir = write_tables(
        tmp_path / "edited", chart_snapshots=rows, draft_rules=rules
    )
    mart_incremental_refresh(spark, unedited_dir, out_dir, cutoffs=[])
    with fail_at_write("rows", after=True), pytest.raises(Stopped):
        mart_incremental_refresh(spark, edited_dir, out_dir, cutoffs=[])
    mart_df = mart_incremental_refresh(spark, edited_dir, out_dir, cutoffs=[])
    assert collect_rows(mart_df.select("title")) == [("A",)]

    recovered_files = read_data_files(out_dir)
    mart_incremental_refresh(spark, edited_dir, out_dir, cutoffs=[])
    assert not find_changed_folders(recovered_files, out_dir)


def test_edited_titles_scans_each_version_once(spark, capsys):
    schema = "title string, multiplier float"
    common_rows = [("Blank", None), ("NaN", float("nan"))] * 2
    old_rows = [
        *common_rows,
        ("Fewer", 1.0),
        ("Fewer", 1.0),
        ("Changed", None),
        (None, 1.0),
        ("Zero", 0.0),
    ]
    new_rows = [
        *common_rows,
        ("Fewer", 1.0),
        ("Changed", 2.0),
        ("", 1.0),
        ("Zero", -0.0),
    ]
    edited_df = edited_titles(
        create_local_df(spark, old_rows, schema),
        create_local_df(spark, new_rows, schema),
    )
    edited_df.explain()
    assert capsys.readouterr().out.count("Scan") == 2
    assert_same_rows(edited_df, [("Fewer",), ("Changed",), (None,), ("",)])


def test_rebuilding_one_year_leaves_other_partitions_unchanged(
    spark, awkward_dir, out_dir
):
    files_before = set(mart_all_years(spark, awkward_dir, out_dir).inputFiles())
    rebuilt_df = mart_all_years(spark, awkward_dir, out_dir, years=[2024])
    assert_matches_definition(rebuilt_df, awkward_dir, "mart_all_years")
    changed_files = files_before ^ set(rebuilt_df.inputFiles())
    assert {Path(path).parent.name for path in changed_files} == {"draft_year=2024"}


def test_rules_are_saved_as_three_tables(spark, tmp_path, out_dir):
    rules = [
        ("exclusion", "A", "3"),
        ("movie", "B", "2x"),
        ("round", "1", "2"),
        ("Round", "2", ""),
    ]
    draft_rules_split(spark, write_tables(tmp_path, draft_rules=rules), out_dir)
    saved_tables = {
        path.name: collect_rows(pq.read_table(path)) for path in Path(out_dir).iterdir()
    }
    assert saved_tables == {
        "exclusions": [("A",)],
        "movie_multipliers": [("B", None)],
        "round_multipliers": [("1", 2.0)],
    }


def test_all_rows_of_invalid_exports_are_quarantined_with_reason(
    spark, tmp_path, out_dir
):
    header = ["genres", "MOVIE", "rated"]
    exports = [
        *[(1, 1, "ratings", header), (1, 2, "ratings", [None, "A", "R"])],
        *[(2, 1, "ratings", header), (2, 2, "ratings", ["short"])],
        (3, 1, "Ratings", header),
        (4, 2, "ratings", header),
        (5, 1, "ratings", header[1:]),
        (6, 1, "ratings", [*header, "movie"]),
    ]
    sheet_grid_load(spark, write_tables(tmp_path, sheet_exports=exports), out_dir)
    assert collect_rows(spark.read.parquet(f"{out_dir}/exports/movie_ratings")) == [
        (1, 2, "A", "R", "")
    ]
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/exports/rejected_grids").select(
            "export_id", "reason"
        ),
        [
            (2, "ragged_rows"),
            (2, "ragged_rows"),
            (3, "unknown_worksheet"),
            (4, "no_header"),
        ]
        + [(5, "missing_column"), (6, "repeated_column")],
    )


@pytest.mark.parametrize("is_hot", [False, True])
def test_publication_diff_uses_one_shuffle_unless_skewed(
    spark, out_dir, request, capsys, is_hot
):
    if is_hot:
        request.getfixturevalue("tiny_limits")
    schema = "title string, revenue int"
    common_rows = [("Same", 1), ("", None)]
    old_rows = (
        [(None, revenue) for revenue in range(20)] + [("Less", 1)] * 3 + common_rows
    )
    new_rows = (
        [("None", revenue) for revenue in range(5, 30)] + [("Less", 1)] + common_rows
    )
    for rows in (old_rows, new_rows):
        changes_df = publish_with_changes(create_local_df(spark, rows, schema), out_dir)
    changes_df.explain()
    # Combining the partial counts of a skewed title requires a second shuffle.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1 + is_hot
    assert_same_rows(changes_df, [(None, 20, 25, 10, 5), ("Less", 3, 1, 0, 2)])


def test_diff_sizes_partitions_from_both_publications_without_calling_count(
    spark, out_dir
):
    schema = "title string, revenue int"
    parallelism = spark.sparkContext.defaultParallelism
    old_df = create_local_df(spark, [(None, 1)] * parallelism, schema)
    new_df = create_local_df(spark, [(None, 1), ("", None), ("", None)], schema)
    with (
        patch("boxtally.operators.shaping.ROWS_PER_TASK", 1),
        patch.object(
            type(old_df), "count", side_effect=AssertionError("a scan only to count")
        ),
    ):
        publish_with_changes(old_df, out_dir)
        changes_df = publish_with_changes(new_df, out_dir)
    assert changes_df.rdd.getNumPartitions() == parallelism + 3
    assert ("", 0, 2, 2, 0) in collect_rows(changes_df)


def test_first_publication_shuffles_only_counts_per_title(spark, out_dir, capsys):
    rows = [(None, 1), ("None", 1), ("", None), ("A", 1), ("A", 1), ("A", 2)]
    changes_df = publish_with_changes(
        create_local_df(spark, rows, "title string, revenue int"), out_dir
    )
    changes_df.explain()
    assert "revenue" not in capsys.readouterr().out
    assert_same_rows(
        changes_df, [(None, 0, 2, 2, 0), ("", 0, 1, 1, 0), ("A", 0, 3, 3, 0)]
    )


def test_diff_handles_empty_publications(spark, out_dir):
    null_rows = [(None, None)] * 2
    reports = []
    schemas = set()
    for rows in ([], [], null_rows, null_rows, []):
        mart_df = create_local_df(spark, rows, "title string, revenue int")
        changes_df = publish_with_changes(mart_df, out_dir)
        reports.append(collect_rows(changes_df))
        schemas.add(tuple(changes_df.dtypes))
    assert reports == [[], [], [(None, 0, 2, 2, 0)], [], [(None, 2, 0, 0, 2)]]
    assert len(schemas) == 1
