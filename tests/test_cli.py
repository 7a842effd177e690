"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from boxtally import cli
from boxtally.plans.mart.daily import land_snapshots
from boxtally.plans.mart.sheets import land_sheets
from boxtally.registry import all_jobs
from boxtally.sources.publication import read_publication
from tests.comparison import assert_matches_definition, collect_rows
from tests.rows import append_table_file, index_entry, snapshot, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["box_office_weekly"])
    assert "invalid choice" in capsys.readouterr().err


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    help_text = parser.format_help()
    for name in all_jobs():
        assert name in help_text
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])


def test_daily_job_builds_and_publishes_from_lake_and_sheets(
    spark, awkward_dir, out_dir
):
    lake_path = land_snapshots(spark, awkward_dir, out_dir, 2025)
    sheet_args = [
        f"{name}={path}" for name, path in land_sheets(spark, awkward_dir, out_dir)
    ]
    cli.main(
        [
            "refresh_and_publish",
            "--lake",
            lake_path,
            "--out-dir",
            out_dir,
            "--grids",
            *sheet_args,
        ]
    )
    published_df = read_publication(spark, f"{out_dir}/publication")
    assert_matches_definition(published_df, awkward_dir, "box_office_daily_publish")


def test_passes_options_to_job_and_saves_result(spark, tmp_path, out_dir):
    entries = [
        index_entry(1, season_year=label) for label in ("1998-99", "1999-00", "2000-01")
    ]
    data_dir = write_tables(tmp_path, player_index=entries)
    cli.main(
        [
            *(
                "load_lake",
                "--data-dir",
                data_dir,
                "--lake",
                f"{out_dir}/lake",
                "--full-refresh",
            ),
            *(
                "--first-season",
                "1999",
                "--names",
                "playerindex",
                "--fetched-from",
                "2025-01-01",
            ),
            *("--save", f"{out_dir}/report"),
        ]
    )
    report_df = spark.read.parquet(f"{out_dir}/report")
    assert sorted(collect_rows(report_df.select("season", "dataset_rows"))) == [
        (1999, 2),
        (2000, 2),
    ]


def test_files_per_batch_option_sets_micro_batch_size(tmp_path, out_dir):
    data_dir = write_tables(tmp_path, chart_snapshots=[snapshot("A")])
    append_table_file(data_dir, "chart_snapshots", [snapshot("B")])
    path_args = ["--data-dir", data_dir, "--out-dir", out_dir]
    cli.main(["stream_snapshot_dedup", *path_args, "--files-per-batch", "1"])
    assert len(list(Path(out_dir).glob("distinct_lines_checkpoint/commits/[0-9]"))) == 2
