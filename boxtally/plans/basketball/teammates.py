"""Teammate pairs and degrees of separation between players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from boxtally.operators.graphs import nearest_sources
from boxtally.operators.ranking import newest, top_rows
from boxtally.plans.basketball.logs import (
    PLAYER_LINE_KEY,
    TEAM_LINE_KEY,
    player_lines,
    has_minutes_played,
)
from boxtally.registry import job
from boxtally.sources.tables import read_table
from boxtally.workspace import materialize

# Real lineups are far smaller than this. Larger ones are tiled to distribute pairing across tasks.
TILE_PLAYERS = 256


def lineup_tiles(raw_logs: DataFrame, tile_players: int) -> DataFrame:
    """Collect the latest records with minutes played into a `players` array per game and team.

    A lineup larger than `tile_players` is hash-partitioned into tiles of about that size. It gets
    one array per tile pair (`low`, `high`), so no array holds more than two tiles.
    """
    # An approximate count is enough to choose the number of tiles, and shuffles one row per lineup.
    approx_size = approx_count_distinct("player_id", rsd=0.2)
    oversized_lineups = (
        raw_logs.groupBy(*TEAM_LINE_KEY)
        .agg(ceil(approx_size / tile_players).cast("int").alias("tiles"))
        .filter(col("tiles") > 1)
    )
    num_tiles = coalesce("tiles", lit(1))
    player_struct = struct(
        "player_id", "game_date", (col("wl") == "W").alias("won"), "tile"
    )
    return (
        newest(raw_logs, PLAYER_LINE_KEY)
        .filter(has_minutes_played())
        .join(materialize(oversized_lineups, "lineups"), TEAM_LINE_KEY, "left")
        .withColumn("tile", pmod(F.hash("player_id"), num_tiles))
        .withColumn("visited", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns(
            {"low": least("tile", "visited"), "high": greatest("tile", "visited")}
        )
        .groupBy(*TEAM_LINE_KEY, "low", "high")
        .agg(collect_list(player_struct).alias("players"))
    )


@job
def teammate_pairs(
    spark: SparkSession, data_dir: str, tile_players: int = TILE_PLAYERS
) -> DataFrame:
    """Count the games that each pair of teammates played and won together.

    Pairs are generated only within a team and game, and every such pair appears in the result.
    """
    return (
        lineup_tiles(read_table(spark, data_dir, "player_game_logs"), tile_players)
        .withColumn("a", explode("players"))
        .withColumn("b", explode("players"))
        .filter("a.player_id < b.player_id AND a.tile + b.tile = low + high")
        .groupBy(
            col("a.player_id").alias("player_a"), col("b.player_id").alias("player_b")
        )
        .agg(
            count("*").alias("games"),
            count_if(col("a.won") & col("b.won")).alias("wins"),
            count_distinct("team_id").alias("teams"),
            F.min("a.game_date").alias("first_date"),
            F.max("a.game_date").alias("last_date"),
        )
    )


@job
def teammate_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the teammate hops from each player to the nearest league leader in games played.

    Uses a bipartite graph of players and lineups to avoid enumerating teammate pairs, so one hop
    is two edges.
    """
    lines = player_lines(spark, data_dir).select(
        *TEAM_LINE_KEY, "player_id", "league_id", "game_date"
    )
    lines = materialize(lines, "lineups")
    player_vertex = col("player_id").cast("string")
    appearances = lines.groupBy("league_id", "player_id").count()
    leaders = top_rows(appearances, ["league_id"], [desc("count"), "player_id"], 1)
    paths = nearest_sources(
        lines.withColumns({"a": concat_ws("/", *TEAM_LINE_KEY), "b": player_vertex}),
        leaders.select(player_vertex.alias("vertex"), col("player_id").alias("source")),
        locality=["league_id", "game_date"],
    )
    return paths.filter(~col("vertex").contains("/")).select(
        col("vertex").cast("bigint").alias("player_id"),
        (col("distance") / 2).cast("int").alias("hops"),
        col("source").alias("source_player_id"),
    )
