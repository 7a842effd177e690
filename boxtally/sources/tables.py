"""Schemas, readers and column validation for the raw tables.

A table `name` is the Parquet file or directory `<data_dir>/<name>.parquet`.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, col, count

from boxtally.sources import files

BOX_SCORE_COUNTS = (
    "fgm",
    "fga",
    "fg3m",
    "fg3a",
    "ftm",
    "fta",
    "oreb",
    "dreb",
    "reb",
    "ast",
    "tov",
    "stl",
    "blk",
    "pf",
    "pts",
)

_GAME = {
    "season_year": "string",
    "season_type": "string",
    "game_date": "date",
    "matchup": "string",
    "wl": "string",
}

COLUMN_TYPES: dict[str, dict[str, str]] = {
    "chart_snapshots": {
        "release_group": "string",
        "worldwide": "string",
        "domestic": "string",
        "foreign_gross": "string",
        "release_year": "int",
        "scraped_date": "date",
        "landed_at": "timestamp_ntz",
    },
    "draft_picks": dict.fromkeys(
        ("round", "overall_pick", "drafter_name", "movie"), "string"
    ),
    "movie_ratings": dict.fromkeys(("movie", "rated", "genres"), "string"),
    "manual_adds": dict.fromkeys(
        ("title", "revenue", "domestic_rev", "foreign_rev", "release_date"), "string"
    ),
    "draft_rules": dict.fromkeys(("rule_type", "rule_value", "multiplier"), "string"),
    "sheet_exports": {
        "export_id": "bigint",
        "row_no": "int",
        "worksheet": "string",
        "cells": "array<string>",
    },
    "team_game_logs": {
        "game_id": "bigint",
        "team_id": "bigint",
        "league_id": "bigint",
        "team_name": "string",
        "team_abbreviation": "string",
        **_GAME,
        **dict.fromkeys(BOX_SCORE_COUNTS, "int"),
        "fetched_at": "timestamp_ntz",
    },
    "player_game_logs": {
        "game_id": "bigint",
        "player_id": "bigint",
        "player_name": "string",
        "team_id": "bigint",
        "team_abbreviation": "string",
        "league_id": "bigint",
        **_GAME,
        "mins": "double",
        **dict.fromkeys(BOX_SCORE_COUNTS, "int"),
        "plus_minus": "int",
        "fetched_at": "timestamp_ntz",
    },
    "player_index": {
        "person_id": "bigint",
        "season_year": "string",
        "player_first_name": "string",
        "player_last_name": "string",
        "team_id": "bigint",
        "jersey_number": "string",
        "player_position": "string",
        "height": "string",
        "weight": "string",
        "college": "string",
        "country": "string",
        "draft_year": "int",
        "fetched_at": "timestamp_ntz",
    },
    "stats_responses": {
        "response_id": "bigint",
        "request_id": "bigint",
        "attempt": "int",
        "endpoint": "string",
        "season_year": "string",
        "season_type": "string",
        "received_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def get_table_schema(name: str) -> str:
    return ", ".join(
        f"{column} {dtype}" for column, dtype in COLUMN_TYPES[name].items()
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    missing = sorted(set(required) - set(columns))
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {missing}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(get_table_schema(name)).parquet(table_path(data_dir, name))


def check_table(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if any file of a raw table is missing a column, which would otherwise read as null."""
    path = table_path(data_dir, name)
    require_columns(spark.read.parquet(path).columns, COLUMN_TYPES[name], path)
    if not files.is_file(spark, path):
        validate_file_columns(read_table(spark, data_dir, name), COLUMN_TYPES[name])


def validate_file_columns(df: DataFrame, required: Collection[str]) -> None:
    """Raise if a non-empty Parquet file scanned by `df` is missing a `required` column.

    A missing column reads as all nulls, so only files with an all-null column are reopened.
    """
    min_non_null_count = array_min(array(*map(count, required))).alias("fewest_values")
    file_stats = df.groupBy(col("_metadata.file_path")).agg(min_non_null_count)
    for uri, _ in file_stats.filter("fewest_values = 0").toLocalIterator():
        require_columns(
            df.sparkSession.read.parquet(unquote(uri)).columns, required, uri
        )
