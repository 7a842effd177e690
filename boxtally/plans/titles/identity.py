"""Entity resolution: identify the chart runs and sheet entries that refer to the same film.

String similarity alone is not enough: sequels differ by one character, and unrelated films can
share a title. Each title's rows are therefore first split into runs by revenue path. A rename is
detectable from revenue, because the new run starts where the old one stopped. Runs that are close
in date and gross and share a title prefix or suffix become candidate links. These are classified by
a likelihood ratio estimated from the chart (Fellegi and Sunter, 1969), which tests whether the
change in gross is more like a step within one run or the gap between two unrelated runs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    left,
    levenshtein,
    lit,
    log,
    max_by,
    md5,
    min_by,
    nullif,
    percentile_approx,
    regexp_replace,
    right,
    sqrt,
    struct,
    unix_date,
    var_pop,
    when,
)

from boxtally.functions.text import normalize_title_alphanumeric
from boxtally.operators.graphs import connected_components
from boxtally.operators.ranking import top_rows
from boxtally.operators.shaping import task_count
from boxtally.operators.spelling import edit_distance_join
from boxtally.plans.charts.gross import TITLE_KEY, read_snapshots
from boxtally.plans.charts.paths import assign_revenue_paths, aggregate_run_days
from boxtally.plans.mart.build import DRAFT_YEAR
from boxtally.plans.mart.sheets import Sheets, read_sheets_from_tables
from boxtally.registry import job
from boxtally.session import run_concurrently, session_settings
from boxtally.workspace import materialize

# Maximum number of days between the end of a run and the start of its continuation.
MAX_GAP_DAYS = 14

# Two runs are a candidate link if their titles share a prefix or suffix of one of these lengths,
# and the change in log gross from the old run's end to the new run's start is within this range.
SHARED_LENGTHS = (1, 6, 16, 1000)
STEP_RANGE = (-0.5, 1.5)

# Fuzzy matching allows one edit per this many characters of a sheet entry.
CHARACTERS_PER_EDIT = 5

# Prior odds, before considering revenue, that a run continues the only similarly titled run ending
# near its start. The odds are divided among competing candidates and decay with each edit after
# the first.
PRIOR_ODDS = 4
ODDS_PER_EDIT = 0.25

# Moving to another release year's chart is rare, and is penalized as this many additional edits.
EDITS_PER_MOVE = 3

# Noise scale in log gross where no change is expected: in a flat run, or for a decrease.
MIN_STEP = 0.01

# Lets a join reuse inputs that are already partitioned by a subset of the join keys.
_CO_PARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class StepModel(NamedTuple):
    """Model of log gross changes: the `daily` step within a run and the `spread` between runs."""

    daily: float
    spread: float

    @classmethod
    def fit(cls, runs: DataFrame) -> StepModel:
        daily, spread = runs.agg(
            percentile_approx("mean_step", 0.5),
            sqrt(var_pop("first_level") + var_pop("last_level")),
        ).first()
        return cls(daily or 0.0, max(spread or 0.0, 1.0))

    @property
    def greatest_ratio(self) -> float:
        return self.spread * math.sqrt(2 / math.pi) / MIN_STEP

    def likelihood_ratio(
        self, step: Column, gap_days: Column, run_mean_step: Column
    ) -> Column:
        """Return the match vs. non-match likelihood ratio for a `step` over `gap_days`.

        Steps within a run follow a Cauchy distribution, whose heavy tails allow for an opening
        weekend. The denominator is the peak normal density of the gaps between unrelated runs.
        """
        expected_growth = coalesce(run_mean_step, lit(self.daily)) * sqrt(gap_days)
        scale = greatest(when(step > 0, expected_growth), lit(MIN_STEP))
        return self.greatest_ratio * MIN_STEP * scale / (scale**2 + step**2)


def summarize_chart_runs(snapshots: DataFrame) -> DataFrame:
    """Return one row per title and revenue path, with the run's endpoints and mean daily step.

    Endpoint levels use a three-day median of log gross, so one bad value cannot hide a rename.
    """
    log_gross = col("level")
    run_window = Window.partitionBy(*TITLE_KEY, "path").orderBy("scraped_date")
    previous_log_gross = lag(log_gross).over(run_window)
    window_values = [previous_log_gross, log_gross, lead(log_gross).over(run_window)]
    median = sum(window_values) - least(*window_values) - greatest(*window_values)
    days = (
        aggregate_run_days(assign_revenue_paths(snapshots).filter(col("title") != ""))
        .withColumn("level", log("gross"))
        .withColumns({"step": F.abs(log_gross - previous_log_gross), "median": median})
    )

    def endpoint_level(agg_func: Callable[[str, Column], Column]) -> Column:
        day = col("scraped_date")
        candidates = (
            agg_func(name, when(isnotnull(name), day)) for name in ("median", "level")
        )
        return coalesce(*candidates)

    def endpoint_date(agg_func: Callable[[Column], Column]) -> Column:
        day = col("scraped_date")
        return coalesce(agg_func(when(isnotnull(log_gross), day)), agg_func(day))

    return (
        days.groupBy(*TITLE_KEY, "path")
        .agg(
            endpoint_date(F.min).alias("first_date"),
            endpoint_date(F.max).alias("last_date"),
            endpoint_level(min_by).alias("first_level"),
            endpoint_level(max_by).alias("last_level"),
            avg("step").alias("mean_step"),
            F.sum("row_count").alias("chart_rows"),
        )
        .withColumns(
            {
                "run": concat_ws("/", *TITLE_KEY, "path"),
                "form": _normalize_title(col("title")),
            }
        )
    )


def continuations(runs: DataFrame, max_pause_days: int) -> DataFrame:
    """Return pairs of runs where `b` continues `a`, with a `confidence` score.

    Run ends and starts are blocked on title prefix or suffix, period and gross band. Only ends in
    the same block compete, so a rename is not missed because its title is common at other times.
    """
    model = StepModel.fit(runs)
    blocking_keys = ["part", "period", "band"]

    def assign_blocks(
        date_column: str, day_offsets: tuple, level_column: str, level_offsets: tuple
    ) -> DataFrame:
        prefixes = [left("form", lit(length)) for length in SHARED_LENGTHS]
        suffixes = [
            concat(right("form", lit(length)), lit(" "))
            for length in SHARED_LENGTHS[:-1]
        ]
        periods = [
            floor((unix_date(date_column) + offset) / max_pause_days)
            for offset in day_offsets
        ]
        bands = [
            floor((col(level_column) + offset) / (STEP_RANGE[1] - STEP_RANGE[0]))
            for offset in level_offsets
        ]
        blocked_runs = runs.filter(isnotnull(level_column))
        for name, values in zip(
            blocking_keys, (prefixes + suffixes, periods, bands), strict=True
        ):
            blocked_runs = blocked_runs.withColumn(
                name, explode(array_distinct(array(*values)))
            )
        return blocked_runs

    ends = assign_blocks("last_date", (1, max_pause_days), "last_level", STEP_RANGE)
    starts = assign_blocks("first_date", (0,), "first_level", (0,))
    # Skip blocks so large that even the maximum likelihood ratio could not produce a link.
    priors = ends.groupBy(*blocking_keys).agg((PRIOR_ODDS / count("*")).alias("prior"))
    oversized_blocks = materialize(
        priors.filter(col("prior") * model.greatest_ratio <= 1), "crowded-cells"
    )
    # A run's rows with the same `part` are shuffled together, costing little more than one row.
    num_partitions = task_count(ends)
    ends, starts = (
        side.join(oversized_blocks, blocking_keys, "anti").repartition(
            num_partitions, "part"
        )
        for side in (ends, starts)
    )
    ends = ends.withColumn(
        "prior", PRIOR_ODDS / count("*").over(Window.partitionBy(*blocking_keys))
    )

    gap_days = datediff("new.first_date", "old.last_date")
    step = col("new.first_level") - col("old.last_level")
    odds = col("prior") * model.likelihood_ratio(step, gap_days, col("old.mean_step"))
    old_title = col("old.form")
    new_title = col("new.form")
    # Adding or dropping a subtitle counts as one edit.
    edits = when(
        old_title.startswith(new_title) | new_title.startswith(old_title), 1
    ).otherwise(levenshtein(old_title, new_title))
    edits += (col("old.release_year") != col("new.release_year")).cast(
        "int"
    ) * EDITS_PER_MOVE
    links = (
        ends.alias("old")
        .join(starts.alias("new").hint("merge"), blocking_keys)
        .filter(gap_days.between(1, max_pause_days) & (odds > 1))
        .select("old.run", "new.run", odds * F.pow(lit(ODDS_PER_EDIT), edits - 1))
        .toDF("a", "b", "odds")
        .filter(col("odds") > 1)
    )
    with session_settings(runs.sparkSession, _CO_PARTITION_CONF):
        links = materialize(links, "handovers")
    for partition_key, tiebreaker in ("ba", "ab"):
        links = top_rows(links, [partition_key], [desc("odds"), tiebreaker], 1)
    return links.select("a", "b", (1 - 1 / (1 + col("odds"))).alias("confidence"))


def get_sheet_entries(sheets: Sheets) -> DataFrame:
    """Return the distinct titles in each sheet, with the sheet as `source`."""
    title_rules = sheets.rules.filter(col("rule_type").isin("exclusion", "movie"))
    return (
        sheets.picks.select(lit("draft").alias("source"), col("movie").alias("title"))
        .union(sheets.ratings.select(lit("ratings"), "movie"))
        .union(sheets.manual_adds.select(lit("manual"), "title"))
        .union(title_rules.select(lit("rules"), "rule_value"))
        .filter(col("title") != "")
        .distinct()
        .withColumn("probe", _normalize_title(col("title")))
    )


def match_entries(entries: DataFrame, runs: DataFrame, year: int) -> DataFrame:
    """Match each entry to the closest `run` by edit distance, if any. Ties prefer `year`."""

    def best_match(distance: Column, evidence: str) -> Column:
        """Select the best candidate, comparing the struct fields in priority order."""
        return F.min(
            struct(
                distance.alias("distance"),
                F.abs(col("release_year").cast("bigint") - year).alias("years_apart"),
                lit(evidence).alias("evidence"),
                (-col("chart_rows")).alias("rarity"),
                "run",
            )
        ).alias(evidence)

    normalized_titles = runs.select("form").distinct()
    exact_matches = runs.groupBy("title").agg(best_match(lit(0), "exact_title"))
    fuzzy_matches = (
        edit_distance_join(
            entries.select("probe").subtract(normalized_titles), normalized_titles, 2
        )
        .filter(col("distance") * CHARACTERS_PER_EDIT <= F.length("probe"))
        .union(normalized_titles.select("form", "form", lit(0)))
        .join(runs, col("candidate") == col("form"))
        .groupBy("probe")
        .agg(best_match(col("distance"), "spelling"))
    )
    match = least("exact_title", "spelling")
    return (
        entries.join(exact_matches, "title", "left")
        .join(fuzzy_matches, "probe", "left")
        .select(
            *entries.columns,
            match.run.alias("run"),
            coalesce(match.evidence, lit("unlisted")).alias("evidence"),
            (1 - match.distance / F.length("probe")).alias("confidence"),
        )
    )


@job
def title_identity_resolution(
    spark: SparkSession,
    data_dir: str,
    year: int = DRAFT_YEAR,
    max_pause_days: int = MAX_GAP_DAYS,
) -> DataFrame:
    """Resolve every chart title and sheet entry to a film, accounting for renames and typos.

    A film takes the year and title of its first run. Entries with no chart match get their own
    film IDs. A title shared by several films has one row per film, and `chart_rows` counts the
    chart rows that belong to that film.
    """
    runs = materialize(summarize_chart_runs(read_snapshots(spark, data_dir)), "runs")
    entries = get_sheet_entries(read_sheets_from_tables(spark, data_dir))
    films, matched = run_concurrently(
        spark,
        [
            lambda: materialize(_link_runs_into_films(runs, max_pause_days), "films"),
            lambda: materialize(match_entries(entries, runs, year), "entries"),
        ],
    )
    film_columns = ["film_id", "film_year", "film_title"]
    unlisted_id = when(col("run").isNull(), md5("probe"))
    sheet_titles = matched.join(
        films.select("run", *film_columns), "run", "left"
    ).withColumn("film_id", coalesce("film_id", unlisted_id))
    first_run = F.min(struct("first_date", "evidence", "confidence"))
    chart_titles = films.groupBy(*TITLE_KEY, *film_columns).agg(
        *(first_run[name].alias(name) for name in ("evidence", "confidence")),
        F.sum("chart_rows").alias("chart_rows"),
    )
    return (
        chart_titles.withColumn("source", lit("chart"))
        .unionByName(sheet_titles, allowMissingColumns=True)
        .select(
            "source", *TITLE_KEY, *film_columns, "evidence", "confidence", "chart_rows"
        )
    )


def _normalize_title(title: Column) -> Column:
    """Reduce a title to letters and digits, stripping a trailing note such as '(Re-release)'."""
    normalized = normalize_title_alphanumeric(
        regexp_replace(title, r"\([^()]*\)\s*\z", "")
    )
    return coalesce(nullif(normalized, lit("")), title)


def _link_runs_into_films(runs: DataFrame, max_pause_days: int) -> DataFrame:
    links = materialize(continuations(runs, max_pause_days), "continuations")
    linked_runs = (
        runs.join(connected_components(links).toDF("run", "chain"), "run", "left")
        .join(links.select(col("b").alias("run"), "confidence"), "run", "left")
        .withColumn("chain", coalesce("chain", "run"))
    )
    first_run = F.min(struct("first_date", "run", *TITLE_KEY))
    films = linked_runs.groupBy("chain").agg(
        md5(first_run["run"]).alias("film_id"),
        first_run["release_year"].alias("film_year"),
        first_run["title"].alias("film_title"),
    )
    evidence = when(col("confidence").isNull(), "first_listing").otherwise(
        "revenue_path"
    )
    return linked_runs.join(films, "chain").withColumn("evidence", evidence)
