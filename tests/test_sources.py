"""I/O tests for CSV grids, the snapshot lake, versioned tables and Parquet schema drift."""

from __future__ import annotations

import csv
from datetime import date, datetime
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import assert_true, col, expr, least, lit

from boxtally import workspace
from boxtally.session import session_settings
from boxtally.sources import parquet
from boxtally.sources.drifting import union_widened
from boxtally.sources.grids import read_grid, write_grid
from boxtally.sources.json_records import export_json_records, read_json_records
from boxtally.sources.literals import create_local_df
from boxtally.sources.publication import publish, read_publication
from boxtally.sources.snapshots import SOURCE_HEADERS, read_snapshot_lake
from boxtally.sources.tables import MissingColumnsError
from tests.comparison import assert_same_rows, collect_rows
from tests.rows import write_parquet_file

# All strings of up to three characters that have special meaning in some CSV dialect.
CELLS = [
    "".join(characters)
    for length in range(4)
    for characters in product(",\"'\\\n\r\t #a\x00\ufeffé😀", repeat=length)
]


def make_chart_columns(title: str | None) -> dict:
    return {
        header: pa.array([title], pa.string()) for header in SOURCE_HEADERS.values()
    }


def read_grid_from_text(spark, tmp_path, text: str):
    (tmp_path / "grid.csv").write_bytes(text.encode())
    return read_grid(spark, str(tmp_path / "grid.csv"), ["movie", "rated"])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("start", ["", "\ufeff"])
def test_grid_is_read_by_header_with_blanks_as_empty_strings(
    spark, tmp_path, line_end, start
):
    lines = ["Rated,notes,movie", ',x,"B, ""C"""', "007,, a ", ",,"]
    grid_df = read_grid_from_text(
        spark, tmp_path, start + line_end.join(lines) + line_end
    )
    assert collect_rows(grid_df) == [('B, "C"', ""), (" a ", "007"), ("", "")]


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("", "lacks the columns"),
        ("movie,genres\na,b\n", "lacks the columns"),
        ("movie,rated,Movie\na,b,c\n", "repeats a name"),
        ("movie,rated\na,b,c\n", "MALFORMED"),
        ("movie,rated\na\n", "MALFORMED"),
    ],
)
def test_malformed_grid_is_rejected(spark, tmp_path, text, message):
    with pytest.raises(Exception, match=message):
        read_grid_from_text(spark, tmp_path, text).select("movie").collect()


def test_grid_round_trip_preserves_special_characters(spark, out_dir):
    rows = list(zip(CELLS, reversed(CELLS)))
    path = write_grid(
        create_local_df(spark, rows, "a string, b string"), out_dir, "sheet"
    )
    assert_same_rows(read_grid(spark, path, ["a", "b"]), rows)


def test_publish_preserves_special_characters_across_csv_readers(spark, out_dir):
    rows = [(None, None), (None, ""), *zip(CELLS, reversed(CELLS))]
    assert publish(create_local_df(spark, rows, "a string, b string"), out_dir) == len(
        rows
    )
    assert_same_rows(read_publication(spark, out_dir), rows)

    csv_reader_rows = []
    for path in Path(out_dir).rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == ["a", "b"]
        csv_reader_rows += map(tuple, data_rows)
    assert_same_rows(csv_reader_rows, [(a or "", b or "") for a, b in rows])


def test_lake_scan_reads_only_files_directly_inside_date_partitions(spark, tmp_path):
    lake_dir = tmp_path / "a lake"
    partition_dir = lake_dir / "release_year=2025/scraped_date=2025-01-02"
    write_parquet_file(
        partition_dir / "data.parquet", {**make_chart_columns(None), "Rank": [1]}
    )
    write_parquet_file(
        lake_dir / "release_year=2024/scraped_date=2025-01-02/data.parquet",
        make_chart_columns("old"),
    )
    for ignored_dir in (
        lake_dir,
        lake_dir / "release_year=2025",
        partition_dir / "backup",
        lake_dir / "other/folder",
    ):
        write_parquet_file(ignored_dir / "stray.parquet", make_chart_columns("stray"))

    snapshots_df = read_snapshot_lake(spark, str(lake_dir))
    assert_same_rows(
        snapshots_df.select("release_group", "release_year"),
        [(None, 2025), ("old", 2024)],
    )
    single_year_df = read_snapshot_lake(spark, str(lake_dir), 2025)
    assert single_year_df.select("source_file").distinct().count() == 1
    assert all(
        "release_year=2025/scraped_date=" in path
        for path in single_year_df.inputFiles()
    )
    assert read_snapshot_lake(spark, str(lake_dir), 1990).count() == 0


@pytest.mark.parametrize(
    "day", ["latest", "2025", "2025-02-30", "__HIVE_DEFAULT_PARTITION__"]
)
def test_lake_scan_fails_on_invalid_partition_date(spark, tmp_path, day):
    write_parquet_file(
        tmp_path / f"release_year=2025/scraped_date={day}/data.parquet",
        make_chart_columns("A"),
    )
    with pytest.raises(ValueError, match="no readable date"):
        read_snapshot_lake(spark, str(tmp_path))


def test_lake_scan_fails_if_any_file_is_missing_a_column(spark, tmp_path):
    incomplete_columns = make_chart_columns("B")
    del incomplete_columns["Foreign"]
    write_parquet_file(
        tmp_path / "release_year=2025/scraped_date=2025-01-01/data.parquet",
        make_chart_columns("A"),
    )
    write_parquet_file(
        tmp_path / "release_year=2025/scraped_date=2025-01-02/data.parquet",
        incomplete_columns,
    )
    with pytest.raises(MissingColumnsError, match=r"2025-01-02.*\['Foreign'\]"):
        read_snapshot_lake(spark, str(tmp_path))


def test_publish_uses_stable_path_and_preserves_output_on_failed_write(spark, out_dir):
    def read_published_lines() -> set[tuple[str, str]]:
        paths = Path(out_dir).rglob("*.csv")
        return {
            (path.parent.name, line)
            for path in paths
            for line in path.read_text().split()
        }

    publish(spark.range(2), out_dir)
    failing_df = spark.range(20, numPartitions=1).filter(
        assert_true(col("id") < 19).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        publish(failing_df, out_dir)
    assert_same_rows(read_publication(spark, out_dir), [("0",), ("1",)])

    publish(spark.range(7, 8), out_dir)
    assert read_published_lines() == {
        ("edition=current", "id"),
        ("edition=current", "7"),
    }
    assert publish(spark.range(0), out_dir) == 0
    assert read_published_lines() == {("edition=current", "id")}


def test_partition_row_count_mismatch_fails_the_load(spark, out_dir):
    df = create_local_df(spark, [(1, "a"), (2, "b")], "key int, value string")
    expected_sizes = {
        (1,): parquet.PartitionSize(1, 1),
        (2,): parquet.PartitionSize(5, 1),
    }
    with pytest.raises(parquet.RowCountError, match=r"\(2,\): \(5, 1\)"):
        parquet.replace_partitions_checked(df, out_dir, ["key"], expected_sizes)


def test_skewed_partition_is_written_by_multiple_tasks(spark, out_dir):
    skewed_df = spark.range(60_000).withColumn("key", least("id", lit(2)))
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        parquet.replace_partitions(skewed_df, out_dir, ["key"])
    file_counts = [
        len(list(Path(out_dir, f"key={key}").glob("*.parquet"))) for key in range(3)
    ]
    assert file_counts[:2] == [1, 1] and file_counts[2] > 1


def test_large_batch_is_shuffled_only_if_not_clustered_by_partition_key(
    spark, tiny_limits
):
    clustered_df, interleaved_df = (
        spark.range(800, numPartitions=8).withColumn("key", expr(key_expr))
        for key_expr in ("id div 200", "id % 4")
    )
    for df in (clustered_df, interleaved_df):
        result_df = parquet.clustered(
            df, ["key"], parquet.collect_partition_sizes(df, ["key"])
        )
        assert (result_df is df) == (df is clustered_df)


def test_json_export_overwrites_previous_export(spark, out_dir):
    schema = "id bigint, at timestamp_ntz"
    export_json_records(
        create_local_df(spark, [(1, None), (2, None)], schema), out_dir, "rows"
    )
    latest_rows = [(2**63 - 1, datetime(2025, 9, 7, 0, 30, 0, 123456))]
    exported_df = export_json_records(
        create_local_df(spark, latest_rows, schema), out_dir, "rows"
    )
    assert collect_rows(exported_df) == latest_rows


def test_json_array_file_is_read_with_the_declared_schema(spark, tmp_path):
    (tmp_path / "rows.json").write_text('[{"id": 1, "shirt": "00"},\n {"id": null}]')
    records_df = read_json_records(
        spark, str(tmp_path), "id int, shirt string", arrays=True
    )
    assert collect_rows(records_df) == [(1, "00"), (None, None)]


def test_union_widens_column_types_on_schema_drift(spark):
    old_df = create_local_df(
        spark,
        [(1, date(2024, 1, 2), 7, {"a": 1}, [1])],
        "n bigint, at date, `mixed.up` bigint, place struct<a: bigint>, list array<bigint>",
    )
    new_df = create_local_df(
        spark,
        [(True, 0.5, datetime(2024, 1, 2, 3), "x", {"b": "y"}, "none")],
        "new boolean, n double, at timestamp_ntz, `mixed.up` string, place struct<b: string>,"
        " list string",
    )
    assert collect_rows(union_widened([old_df, new_df])) == [
        (1.0, datetime(2024, 1, 2), "7", {"a": 1, "b": None}, "[1]", None),
        (0.5, datetime(2024, 1, 2, 3), "x", {"a": None, "b": "y"}, "none", True),
    ]


def test_temp_tables_use_checkpoint_dir_and_cleanup_removes_only_new_ones(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = workspace.materialize(spark.range(2), "older")
    with workspace.working_folders(spark):
        workspace.materialize(spark.range(2), "passing")
        assert list(checkpoint_dir.glob("boxtally-passing-*"))
    assert not list(checkpoint_dir.glob("boxtally-passing-*"))
    assert existing_df.count() == 2
