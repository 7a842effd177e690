"""Validate raw stats service responses, ingest the valid ones and quarantine the rest."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    forall,
    from_json,
    isnotnull,
    json_array_length,
    left,
    length,
    lit,
    map_filter,
    map_keys,
    max_by,
    min_by,
    posexplode_outer,
    struct,
    to_json,
    transform_values,
    try_variant_get,
    when,
    zeroifnull,
)

from boxtally.functions.json_values import (
    as_bigint,
    as_boolean,
    as_date,
    as_day,
    as_int,
    as_number,
    as_text,
    as_texts,
)
from boxtally.plans.lake.datasets import (
    CURRENT_SEASON,
    FIRST_SEASON,
    PLAYER_GAME_LOGS,
    PLAYER_INDEX,
    TEAM_GAME_LOGS,
    Dataset,
    with_partition_keys,
)
from boxtally.registry import job
from boxtally.session import run_concurrently, session_settings
from boxtally.sources import parquet
from boxtally.sources.literals import create_local_df
from boxtally.sources.tables import read_table
from boxtally.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

HTTP_OK = 200

FieldParsers = Mapping[str, Callable[[Column], Column]]

# Declared fields and their parsers for each dataset. Field names are uppercase in the source
# payload.
RECORD_FIELDS: dict[Dataset, FieldParsers] = {
    TEAM_GAME_LOGS: {
        "game_id": as_bigint,
        "team_id": as_bigint,
        "game_date": as_day,
        "matchup": as_text,
        "wl": as_text,
        "pts": as_int,
        "fg_pct": as_number,
        "reb": as_int,
    },
    PLAYER_GAME_LOGS: {
        "game_id": as_bigint,
        "player_id": as_bigint,
        "player_name": as_text,
        "game_date": as_day,
        "min": as_number,
        "pts": as_int,
        "starter": as_boolean,
    },
    PLAYER_INDEX: {
        "person_id": as_bigint,
        "player_last_name": as_text,
        "jersey_number": as_text,
        "draft_year": as_int,
        "birth_date": as_date,
        "birthplace": lambda birthplace: as_text(
            try_variant_get(birthplace, "$.TOWN", "variant")
        ),
        "nicknames": as_texts,
        "supplemental_status": lambda status: status.cast("string"),
    },
}

# Keep the last value of a duplicate JSON key instead of raising an error.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_parsed_records(
    responses: DataFrame, record_type: str = "struct<>"
) -> DataFrame:
    """Add the parsed `records` for valid responses and a `fault` reason for invalid ones.

    A response is valid if its status is 200 and its entire body is a JSON array of objects. The
    default `record_type` validates and counts records without retaining their fields; 'variant'
    returns each record as a map of variants.
    """
    # Wrap the body, since Spark only flags a partially parsed array when it is inside an object.
    envelope = from_json(
        when(col("http_status") == HTTP_OK, concat(lit('{"items":'), "body", lit("}"))),
        f"items array<{record_type}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    # Spark ignores trailing content after a JSON value. There is none if dropping the last
    # character makes the array unparseable.
    trimmed_body = btrim("body", lit(" \t\r\n"))
    no_trailing_content = json_array_length(
        left(trimmed_body, length(trimmed_body) - 1)
    ).isNull()
    items = when(
        col("envelope.corrupt").isNull() & no_trailing_content, col("envelope.items")
    )
    if record_type == "variant":
        items = items.try_cast("array<map<string, variant>>")
    failure_reason = (
        when(col("http_status").isNull(), "timeout")
        .when(col("http_status") != HTTP_OK, "error_status")
        .when(coalesce("body", lit("")) == "", "no_body")
        .when(col("records").isNull(), "not_json_records")
    )
    return (
        responses.withColumn("envelope", envelope)
        .withColumn("items", items)
        .withColumn("records", when(forall("items", isnotnull), col("items")))
        .withColumn("fault", failure_reason)
        .drop("envelope", "items")
    )


def attempt_order() -> Column:
    """Return the sort key for a request's responses: attempt, with response ID as the tiebreaker."""
    return struct("attempt", "response_id")


def read_response_records(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    seasons: range,
    value_columns: Sequence[Column],
) -> tuple[DataFrame, DataFrame]:
    """Return the records from each request's latest valid response, and the invalid responses.

    `value_columns` are expressions over `record`, a map of variants. Invalid responses include
    their `fault`. Response bodies are validated and exploded in one pass, without being shuffled.
    """
    responses = read_table(spark, data_dir, "stats_responses")
    dataset_responses = with_partition_keys(responses, dataset, seasons)
    dataset_responses = dataset_responses.filter(col("endpoint") == dataset.name)
    exploded_df = (
        with_parsed_records(dataset_responses, "variant")
        .withColumn("body", when(col("fault").isNotNull(), col("body")))
        .select("*", posexplode_outer("records").alias("place", "record"))
        .select(
            *dataset_responses.columns,
            "fault",
            (col("place") + 1).alias("record_no"),
            *value_columns,
        )
    )
    with session_settings(spark, ALLOW_DUPLICATE_KEYS_CONF):
        parsed_df = materialize(exploded_df, "records")
    invalid_responses = parsed_df.filter(col("fault").isNotNull()).select(
        *dataset_responses.columns, "fault"
    )
    latest_valid_ids = (
        parsed_df.filter(col("fault").isNull() & (zeroifnull("record_no") <= 1))
        .groupBy(*dataset.keys, "request_id")
        .agg(F.max(attempt_order()).response_id.alias("response_id"))
    )
    # Materialize first: Spark underestimates the size of data selected from a table with a variant
    # column and would always broadcast it.
    latest_valid_ids = materialize(
        latest_valid_ids.select("response_id"), "last-answers"
    )
    records = (
        parsed_df.filter(col("record_no").isNotNull())
        .join(latest_valid_ids, "response_id", "left_semi")
        .select(
            "request_id",
            "record_no",
            *dataset.keys,
            *parsed_df.columns[-len(value_columns) :],
        )
    )
    return records, invalid_responses


def quarantine(broken: DataFrame, dataset: Dataset, lake: str) -> None:
    """Write invalid responses to `quarantine/<dataset>`, overwriting their season partitions."""
    parquet.replace_partitions(broken, f"{lake}/quarantine/{dataset.name}", ["season"])


def report_undeclared_fields(
    records: DataFrame, names: Column, dataset: Dataset, lake: str
) -> list[str]:
    """Count the fields in `names`, report the undeclared ones and return all field names.

    The report at `undeclared/<dataset>` is only overwritten when a load has undeclared fields.
    """
    field_counts = (
        records.select(explode(names).alias("field_name")).groupBy("field_name").count()
    )
    fields = sorted(field_counts.collect())
    declared_names = {name.upper() for name in RECORD_FIELDS[dataset]}
    undeclared_fields = [
        field for field in fields if field.field_name not in declared_names
    ]
    if undeclared_fields:
        log.warning(
            "%s has undeclared fields: %s", dataset.name, dict(undeclared_fields)
        )
        report = create_local_df(
            records.sparkSession, undeclared_fields, field_counts.schema
        ).coalesce(1)
        parquet.write_table(report, f"{lake}/undeclared", dataset.name)
    return [field.field_name for field in fields]


def land_responses(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    out_dir: str | None,
    seasons: range,
) -> DataFrame:
    """Write typed records for `seasons`, validate row counts and return the stored dataset.

    Undeclared fields are reported and stored as JSON in the `undeclared` column. Invalid
    responses are quarantined and never fail the load.
    """
    lake = f"{resolve_output_folder(spark, out_dir)}/responses"
    parsers = RECORD_FIELDS[dataset]
    typed_columns = [
        parse(col("record")[name.upper()]).alias(name)
        for name, parse in parsers.items()
    ]
    undeclared_fields = map_filter(
        "record", lambda name, _: ~name.isin(*map(str.upper, parsers))
    )
    undeclared_json = transform_values(
        undeclared_fields, lambda _, value: to_json(value)
    ).alias("undeclared")
    records, invalid_responses = read_response_records(
        spark, data_dir, dataset, seasons, [*typed_columns, undeclared_json]
    )
    root = f"{lake}/{dataset.name}"

    def write_records() -> None:
        partition_sizes = parquet.collect_partition_sizes(records, dataset.keys)
        parquet.replace_partitions_checked(records, root, dataset.keys, partition_sizes)

    write_report = partial(
        report_undeclared_fields, records, map_keys("undeclared"), dataset, lake
    )
    run_concurrently(
        spark,
        [
            write_records,
            write_report,
            partial(quarantine, invalid_responses, dataset, lake),
        ],
    )
    return parquet.read_partitioned(spark, root, records.schema).drop("undeclared")


@job
def json_responses_land(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_season: int = FIRST_SEASON,
    last_season: int = CURRENT_SEASON,
) -> DataFrame:
    """Load typed team game logs from raw responses and quarantine invalid responses."""
    seasons = range(first_season, last_season + 1)
    return land_responses(spark, data_dir, TEAM_GAME_LOGS, out_dir, seasons)


@job
def json_player_logs_land(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_season: int = FIRST_SEASON,
    last_season: int = CURRENT_SEASON,
) -> DataFrame:
    """Load typed player game logs from raw responses and quarantine invalid responses."""
    seasons = range(first_season, last_season + 1)
    return land_responses(spark, data_dir, PLAYER_GAME_LOGS, out_dir, seasons)


@job
def json_player_index_land(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_season: int = FIRST_SEASON,
    last_season: int = CURRENT_SEASON,
) -> DataFrame:
    """Load a typed player index from raw responses and quarantine invalid responses."""
    seasons = range(first_season, last_season + 1)
    return land_responses(spark, data_dir, PLAYER_INDEX, out_dir, seasons)


@job
def fetch_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts of invalid responses, requests recovered by a retry and requests still failing.

    Returns one row per endpoint and season. A request is recovered if its first response was
    invalid and a later one was valid. Its record count comes from its latest valid response.
    """
    is_valid = col("record_count").isNotNull()
    request_stats = (
        with_parsed_records(read_table(spark, data_dir, "stats_responses"))
        .withColumn("record_count", array_size("records"))
        .groupBy("endpoint", "season_year", "request_id")
        .agg(
            count("*").alias("responses"),
            count_if(~is_valid).alias("bad_responses"),
            count_if(~is_valid & (col("http_status") == HTTP_OK)).alias(
                "undecodable_responses"
            ),
            min_by(is_valid, attempt_order()).alias("good_at_once"),
            max_by("record_count", when(is_valid, attempt_order())).alias(
                "record_count"
            ),
        )
    )
    return request_stats.groupBy("endpoint", "season_year").agg(
        count("*").alias("requests"),
        F.sum("responses").alias("responses"),
        F.sum("bad_responses").alias("bad_responses"),
        F.sum("undecodable_responses").alias("undecodable_responses"),
        count_if(~is_valid).alias("failed_requests"),
        count_if(is_valid & ~col("good_at_once")).alias("recovered_requests"),
        count_if(col("record_count") == 0).alias("empty_requests"),
        zeroifnull(F.sum("record_count")).alias("records"),
    )


@job
def fetch_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requests that have no valid response yet so that a fetcher can retry them."""
    return (
        with_parsed_records(read_table(spark, data_dir, "stats_responses"))
        .groupBy("request_id", "endpoint", "season_year", "season_type")
        .agg(
            count("*").alias("responses"),
            count("fault").alias("faults"),
            F.max("attempt").alias("last_attempt"),
            max_by("fault", attempt_order()).alias("last_fault"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(col("faults") == col("responses"))
        .drop("faults")
    )
