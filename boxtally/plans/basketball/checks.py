"""Box score checks: arithmetic consistency, referential integrity and reconciliation."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    explode,
    expr,
    lit,
    size,
    when,
    zeroifnull,
)

from boxtally.functions.rules import true_condition_names
from boxtally.operators.joins import splittable_join
from boxtally.plans.basketball.logs import (
    MAIN_COUNTS,
    PLAYER_SEASON_KEY,
    TEAM_LINE_KEY,
    player_lines,
    team_lines,
)
from boxtally.registry import job
from boxtally.sources.parquet import save_table
from boxtally.sources.tables import BOX_SCORE_COUNTS, read_table
from boxtally.workspace import resolve_output_folder


def with_rule_violations(lines: DataFrame, player_index: DataFrame) -> DataFrame:
    """Add a `broken_rules` column to player stat lines. Null comparisons are not violations."""
    index_keys = player_index.select(
        col("person_id").alias("player_id"), "season_year"
    ).distinct()
    rules = {
        "negative": f"least(mins, {', '.join(BOX_SCORE_COUNTS)}) < 0",
        "made_over_attempted": "fgm > fga OR fg3m > fg3a OR ftm > fta",
        "points_sum": "pts != 2L * fgm + coalesce(fg3m, 0) + ftm",
        "rebounds_sum": "reb != bigint(oreb) + dreb",
        "not_in_index": "in_index IS NULL",
    }
    violations = true_condition_names(
        {name: expr(condition) for name, condition in rules.items()}
    )
    index_lookup = index_keys.withColumn("in_index", lit(True))
    return splittable_join(lines, index_lookup, PLAYER_SEASON_KEY, "left").select(
        *lines.columns, violations.alias("broken_rules")
    )


@job
def player_log_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each raw player stat line as clean or quarantined, and return the rule violations.

    Both outputs are partitions of a single write, so each row lands in exactly one of them.
    """
    validated = with_rule_violations(
        read_table(spark, data_dir, "player_game_logs").distinct(),
        read_table(spark, data_dir, "player_index"),
    )
    status = when(size("broken_rules") == 0, "clean").otherwise("quarantined")
    saved = save_table(
        validated.withColumn("verdict", status),
        resolve_output_folder(spark, out_dir),
        "checked_player_lines",
        partition_by="verdict",
    )
    return saved.filter(col("verdict") == "quarantined").select(
        "game_id",
        "player_id",
        "fetched_at",
        explode("broken_rules").alias("rule_name"),
        "season_year",
    )


@job
def box_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the team games where the summed player stats do not match the team totals.

    Compares points, rebounds and assists. Games missing from either source are also reported.
    """
    team_totals = team_lines(spark, data_dir).select(
        *TEAM_LINE_KEY,
        lit(True).alias("has_team_row"),
        *(col(name).alias(f"team_{name}") for name in MAIN_COUNTS),
    )
    player_totals = (
        player_lines(spark, data_dir)
        .groupBy(*TEAM_LINE_KEY)
        .agg(
            count("*").alias("player_rows"),
            *(F.sum(name).alias(f"player_{name}") for name in MAIN_COUNTS),
        )
    )
    match_conditions = (
        equal_null(f"team_{name}", f"player_{name}") for name in MAIN_COUNTS
    )
    issue = (
        when(col("has_team_row").isNull(), "no_team_row")
        .when(col("player_rows").isNull(), "no_player_rows")
        .when(~reduce(and_, match_conditions), "mismatch")
    )
    return (
        team_totals.join(player_totals, TEAM_LINE_KEY, "full")
        .select(
            *TEAM_LINE_KEY,
            issue.alias("issue"),
            zeroifnull("player_rows").alias("player_rows"),
            *(f"{side}_{name}" for name in MAIN_COUNTS for side in ("team", "player")),
        )
        .filter(col("issue").isNotNull())
    )
