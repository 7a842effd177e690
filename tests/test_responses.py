"""Tests for raw JSON response ingestion. All bodies, including malformed ones, are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from boxtally.definitions import expand_includes
from boxtally.plans.lake.columns import column_names
from boxtally.plans.lake.inference import json_inferred_landing, json_schema_inference
from boxtally.plans.lake.responses import json_responses_land
from boxtally.plans.lake.verbatim import json_lake_refresh
from boxtally.session import session_settings
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.rows import response, write_tables

INVALID_BODIES = [
    *(
        "<html>",
        "null",
        "{}",
        '[{"PTS": 1}',
        '[{"PTS": 1},]',
        "[{}] []",
        "[{}],[]",
        "[{}]]",
    ),
    *(
        "[1]",
        '[""]',
        "[null]",
        "[[]]",
        "[{}, 2]",
        "[{'PTS': 1}]",
        '[{"PTS": NaN}]',
        " ",
    ),
    *(
        '[{"X": 01}]',
        '[{"X": "raw\nbreak"}]',
        '[{}],"more":[]',
        '[],"items":[{}]',
        "[{}]}",
    ),
]


def test_invalid_responses_are_quarantined_without_failing_the_load(
    spark, tmp_path, out_dir
):
    responses = [
        response(1, '[{"PTS": 1}]'),
        response(2, ' [{"PTS": 2}, {"PTS": 2}]\n', request_id=1, attempt=2),
        response(3, '[{"PTS": 3}]', request_id=1, attempt=3, http_status=500),
        response(4, None, http_status=None),
        response(5, ""),
        *(response(10 + i, body) for i, body in enumerate(INVALID_BODIES)),
    ]
    data_dir = write_tables(tmp_path, stats_responses=responses)
    for _ in range(2):
        landed_df = json_responses_land(spark, data_dir, out_dir)
        assert_same_rows(
            landed_df.select("request_id", "record_no", "pts"), [(1, 1, 2), (1, 2, 2)]
        )
    quarantine_df = spark.read.parquet(f"{out_dir}/responses/quarantine/teamgamelogs")
    assert_same_rows(
        quarantine_df.select("body", "fault"),
        [('[{"PTS": 3}]', "error_status"), (None, "timeout"), ("", "no_body")]
        + [(body, "not_json_records") for body in INVALID_BODIES],
    )
    counts_df = json_schema_inference(spark, data_dir).select(
        "value_count", "absent_count"
    )
    assert collect_rows(counts_df) == [(3, 0)]


def test_incompatible_values_become_null_and_duplicate_keys_use_last_value(
    spark, tmp_path
):
    body = """[
        {"GAME_ID": 9223372036854775807, "PTS": 101.0, "FG_PCT": 1, "WL": "W", "REB": 1e2},
        {"GAME_ID": 9007199254740993.0, "PTS": 7.5, "FG_PCT": "0.5", "WL": 1, "REB": "7"},
        {"GAME_ID": 9223372036854775808, "PTS": 2147483648, "wl": "W", "REB": true},
        {"PTS": 1, "PTS": 2, "WL": "W", "WL": null, "REB": {"a": 1, "a": 2}, "FG_PCT": 2.5e-1},
        {"GAME_ID": 9.223372036854775808e18, "PTS": -0.0, "REB": 100.000}
    ]"""
    landed_df = json_responses_land(
        spark, write_tables(tmp_path, stats_responses=[response(1, body)])
    )
    assert collect_rows(
        landed_df.orderBy("record_no").select("game_id", "pts", "fg_pct", "wl", "reb")
    ) == [
        (2**63 - 1, 101, 1.0, "W", 100),
        (2**53 + 1, None, None, None, None),
        (None, None, None, None, None),
        (None, 2, 0.25, None, None),
        (None, 0, None, None, 100),
    ]


def test_schema_inference_resolves_mixed_value_types(spark, tmp_path):
    body = """[
        {"whole": 1, "real": 1, "day": "2024-02-29", "moment": "2024-01-01", "mixed": 1,
         "never": null, "list": [], "last": "x", "last": true, "huge": 9223372036854775808},
        {"whole": null, "real": 2.0, "moment": "2024-01-01T23:59:59", "mixed": "1",
         "Day": "2023-02-29", "": {}},
        {}
    ]"""
    data_dir = write_tables(tmp_path, stats_responses=[response(1, body)])
    assert_same_rows(
        json_schema_inference(spark, data_dir).drop("endpoint"),
        [
            ("whole", "bigint", 1, 1, 1),
            ("real", "double", 2, 0, 1),
            ("huge", "double", 1, 0, 2),
            ("day", "date", 1, 0, 2),
            ("Day", "string", 1, 0, 2),
            ("moment", "timestamp", 2, 0, 1),
            ("mixed", "string", 2, 0, 1),
            ("never", "unknown", 0, 1, 2),
            ("list", "array", 1, 0, 2),
            ("last", "boolean", 1, 0, 2),
            ("", "object", 1, 0, 2),
        ],
    )


def test_partitions_keep_their_own_schemas_and_merge_on_read(spark, tmp_path, out_dir):
    responses = [
        response(
            1, '[{"PTS": 1, "BORN": {"TOWN": "A"}, "endpoint": "x", "REB": null}]'
        ),
        response(
            2, '[{"PTS": 0.5, "BORN": {"OBJECT<": 1.5}, "REB": 3}]', season_year="a/b c"
        ),
        response(3, '[{"TAGS": [{}], "ODD": {"a": 1, "A": 2}}]', season_type=None),
        response(4, '[{"PTS": 4}]', season_type=""),
        response(5, "[{}]", endpoint="bare"),
    ]
    data_dir = write_tables(tmp_path, stats_responses=responses)
    landed_df = json_inferred_landing(spark, data_dir, out_dir)
    columns = [
        "request_id",
        "season_year",
        "PTS",
        "REB",
        "BORN",
        "endpoint_",
        "TAGS",
        "ODD",
    ]
    assert collect_rows(landed_df.select(columns).orderBy("request_id")) == [
        (1, "2024-25", 1.0, None, {"TOWN": "A", "OBJECT<": None}, "x", None, None),
        (2, "a/b c", 0.5, 3, {"TOWN": None, "OBJECT<": 1.5}, None, None, None),
        (3, "2024-25", None, None, None, None, ["{}"], '{"a":1,"A":2}'),
        (4, "2024-25", 4.0, None, None, None, None, None),
        (5, "2024-25", None, None, None, None, None, None),
    ]
    (partition_file,) = Path(out_dir).glob(
        "*/endpoint=team*/season_year=2024*/season_type=Reg*/*.parquet"
    )
    assert str(pq.read_schema(partition_file).field("PTS").type) == "int64"


def test_incremental_load_handles_field_case_collisions_and_preserves_id_precision(
    spark, tmp_path, out_dir
):
    large_int = 2**53 + 1
    responses = [
        response(
            1, f'[{{"PTS": 1, "ID": {large_int}, "N": {large_int}}}, {{"ID": 101.0}}]'
        ),
        response(2, '[{"pts": 2, "ID": 7, "N": 0.5}]', season_year="2023-24"),
    ]
    for i, response_row in enumerate(responses):
        data_dir = write_tables(tmp_path / str(i), stats_responses=[response_row])
        landed_df = json_inferred_landing(spark, data_dir, out_dir)
    assert collect_rows(
        landed_df.orderBy("request_id", "record_no").select("PTS", "pts_", "ID", "N")
    ) == [
        (1, None, large_int, str(large_int)),
        (None, None, 101, None),
        (None, 2, 7, "0.5"),
    ]


def test_selected_season_is_landed_with_its_undeclared_fields(spark, tmp_path, out_dir):
    responses = [
        response(1, '[{"PTS": 1}]'),
        response(2, '[{"NEW": [1]}]', season_year="2025-26"),
    ]
    data_dir = write_tables(tmp_path, stats_responses=responses)
    json_responses_land(spark, data_dir, out_dir, first_season=2025, last_season=2025)
    stored_df = spark.read.parquet(f"{out_dir}/responses/teamgamelogs")
    assert collect_rows(stored_df.select("season", "undeclared.NEW")) == [(2025, "[1]")]
    report_df = spark.read.parquet(f"{out_dir}/responses/undeclared/teamgamelogs")
    assert collect_rows(report_df) == [("NEW", 1)]


def test_raw_lake_preserves_values_despite_type_conflicts(spark, tmp_path, out_dir):
    body = """[
        {"ID": 9007199254740993, "id": "7", "a/b.`~": [{"x": false}, null, [0.5]], "NEVER": null},
        {"ID": 1, "ID": -101.0, "season": 1e30}, {}
    ]"""
    responses = [
        response(1, '[{"OLD": 1}]'),
        response(2, body, request_id=1, attempt=2),
        response(3, "[{", request_id=1, attempt=3),
        response(4, '[{"ID": "00"}]', endpoint="playerindex", season_year="2025-26"),
        response(5, '[{"ID": 1}]', endpoint="unknown"),
    ]
    values_df = json_lake_refresh(
        spark, write_tables(tmp_path, stats_responses=responses), out_dir
    )
    logs_partition = "teamgamelogs/season=2024/season_type=regular_season"
    assert_same_rows(
        values_df,
        [
            (logs_partition, 1, 1, "/ID", "9007199254740993", None, 3),
            (logs_partition, 1, 1, "/id", "7", None, 3),
            (logs_partition, 1, 1, "/a~1b.`~0/0/x", "false", None, 3),
            (logs_partition, 1, 1, "/a~1b.`~0/2/0", None, 0.5, 3),
            (logs_partition, 1, 2, "/ID", "-101", None, 3),
            (logs_partition, 1, 2, "/season", None, 1e30, 3),
            ("playerindex/season=2025", 4, 1, "/ID", "00", None, 1),
        ],
    )
    assert (
        "NEVER" in spark.read.parquet(f"{out_dir}/json_lake/{logs_partition}").columns
    )


def test_raw_lake_is_empty_without_responses(spark, empty_dir):
    assert json_lake_refresh(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_inferred_landing_preserves_all_values(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    latest_responses_sql = """
        select request_id, arg_max(body, attempt) from {{judged_responses}}
        where records is not null group by all
    """
    source_records = {
        (request_id, record_no): {
            name: record[name] for name in record if record[name] is not None
        }
        for request_id, body in collect_rows(
            run_sql(data_dir, expand_includes(latest_responses_sql))
        )
        for record_no, record in enumerate(json.loads(body), start=1)
    }
    columns = column_names(
        (name for record in source_records.values() for name in record), {}
    )
    landed_rows = json_inferred_landing(spark, data_dir).toArrow().to_pylist()
    assert sorted(
        (row["request_id"], row["record_no"]) for row in landed_rows
    ) == sorted(source_records)
    for row in landed_rows:
        record = source_records[row["request_id"], row["record_no"]]
        for name, column in columns.items():
            assert _is_value_preserved(row[column], record.get(name)), (
                name,
                row,
                record,
            )


def _is_value_preserved(stored: object, source: object) -> bool:
    """Return whether the stored value equals the source value, allowing for type widening."""
    if stored is None or source is None or stored == source:
        return stored == source
    if isinstance(stored, date):
        return stored == type(stored).fromisoformat(source)
    if isinstance(stored, dict):
        return all(
            _is_value_preserved(stored.get(name), source.get(name))
            for name in {*stored, *source}
        )
    if isinstance(source, str):
        return datetime.fromisoformat(stored) == datetime.fromisoformat(source)
    return json.loads(stored) == source


def test_stored_values_are_never_broadcast_or_shuffled(
    spark, tmp_path, out_dir, capsys
):
    data_dir = write_tables(
        tmp_path, stats_responses=[response(1, '[{"PTS": 1, "REB": [2]}]')]
    )
    values_df = json_lake_refresh(spark, data_dir, out_dir)
    for threshold in ("10m", "-1"):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            values_df.select("*").explain()
        join_plan, _, broadcast_plan = capsys.readouterr().out.partition(
            "BroadcastExchange"
        )
        assert "BuildRight" in join_plan
        assert "Exchange" not in join_plan
        assert "value_text" not in broadcast_plan
