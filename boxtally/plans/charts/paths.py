"""Disambiguate films that share a title by tracking each film's cumulative gross.

Gross values in consecutive scrapes of a title are linked if they are mutual nearest neighbours. A
bad value breaks that chain, so unlinked endpoints are bridged across one scrape, and any value that
is still unmatched is linked to its nearest neighbour. Each connected component is a revenue path.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lit,
    log1p,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from boxtally.operators.graphs import connected_components
from boxtally.operators.groups import repartition_by_group, has_hot_group
from boxtally.operators.joins import splittable_join
from boxtally.operators.shaping import task_count
from boxtally.operators.slices import SlicedWindow, least
from boxtally.plans.charts.gross import TITLE_KEY, title_run_window, parse_chart_lines
from boxtally.sources.parquet import HIGH_COMPRESSION_CODEC
from boxtally.workspace import materialize, materialize_with_metric

FIRST_PATH = 0
GROSS_COLUMNS = [*TITLE_KEY, "scraped_date", "gross"]
RUN_KEY = [*TITLE_KEY, "path"]
RUN_DAY_KEYS = [*RUN_KEY, "scraped_date"]


def level(gross_column: str = "gross") -> Column:
    """Return the gross on a log scale, so a misplaced digit is the same distance for any title."""
    return when(isnotnull(gross_column), log1p(greatest(gross_column, lit(0))))


def assign_revenue_paths(
    snapshots: DataFrame, max_change_factor: float = 30
) -> DataFrame:
    """Return each distinct gross per title and day, with its `row_count` and revenue `path`.

    A total that changes permanently by more than `max_change_factor` is attributed to another
    film. The earliest path is `FIRST_PATH`, which also receives rows without a parseable gross.
    Unless `is_tangled` is set, a non-null gross is the only one for its title and day.
    """
    max_distance = math.log(max_change_factor)
    figures = materialize(
        _deduplicate_figures(snapshots, max_distance),
        "figures",
        compression=HIGH_COMPRESSION_CODEC,
    )
    output_columns = [*GROSS_COLUMNS, "row_count", "is_tangled"]
    unambiguous = figures.filter("not is_tangled").select(*output_columns)
    unambiguous = unambiguous.withColumn("path", lit(FIRST_PATH).cast("bigint"))
    ambiguous = _assign_vertex_ids(figures.filter("is_tangled"))
    ambiguous, ambiguous_count = materialize_with_metric(
        ambiguous, "tangled", count("*")
    )
    if not ambiguous_count:
        return unambiguous

    labelled = ambiguous.join(
        connected_components(_links(ambiguous, max_distance)), "vertex", "left"
    )
    labelled = labelled.select(
        *output_columns, coalesce("component", "vertex").alias("component")
    )
    labelled = materialize(labelled, "labelled")
    start = F.min(struct("scraped_date", "gross"))
    starts = labelled.groupBy(*TITLE_KEY, "component").agg(start.alias("start"))
    starts = splittable_join(
        starts, labelled.groupBy(*TITLE_KEY).agg(start.alias("first")), TITLE_KEY
    )
    later_paths = starts.filter("start != first").select(
        "component", xxhash64("start").alias("path")
    )
    paths = splittable_join(labelled, later_paths, ["component"], "left").fillna(
        FIRST_PATH, ["path"]
    )
    return unambiguous.unionByName(materialize(paths.drop("component"), "paths"))


def aggregate_run_days(figures: DataFrame) -> DataFrame:
    """Return the maximum `gross`, the `row_count` and the `figure_count` per run and day.

    The result is partitioned by run for downstream window functions. Only ambiguous (`is_tangled`)
    titles can have many values per day, so they are pre-aggregated before repartitioning.
    """

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        counts = (F.sum(name).alias(name) for name in ("row_count", "figure_count"))
        return df.groupBy(*RUN_DAY_KEYS).agg(F.max("gross").alias("gross"), *counts)

    with_counts = figures.withColumn("figure_count", lit(1))
    unambiguous = with_counts.filter("not is_tangled").drop("is_tangled")
    daily = unambiguous.unionByName(aggregate_by_day(with_counts.filter("is_tangled")))
    return aggregate_by_day(daily.repartition(task_count(figures), *RUN_KEY))


def _deduplicate_figures(snapshots: DataFrame, max_distance: float) -> DataFrame:
    """Return distinct gross values in title order. `scrape` is only valid where `share` is null.

    A title with one value per day and no jump above `max_distance` is a single path and needs no
    graph search. Any other title is flagged `is_tangled`, as is one too large to check in one task.
    """
    lines = parse_chart_lines(snapshots).filter(col("title").isNotNull())
    titles = snapshots.select("release_year", "release_group").toDF(*TITLE_KEY)
    scraped_date = col("scraped_date")
    has_gross = col("is_readable")
    date_window = Window.partitionBy(*TITLE_KEY, "share", has_gross).orderBy(
        scraped_date
    )
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_break = (
        isnotnull("share")
        | (row_number().over(date_window) > dense_rank().over(date_window))
        | (F.abs(level() - lag(level()).over(date_window)) > max_distance)
    )
    return (
        repartition_by_group(lines, titles, GROSS_COLUMNS)
        .groupBy(*GROSS_COLUMNS, "share")
        .agg(count("*").alias("row_count"))
        .withColumn("is_readable", isnotnull("gross"))
        .withColumns({"scrape": dense_rank().over(date_window), "is_break": is_break})
        .withColumn(
            "is_tangled", has_gross & (count_if("is_break").over(full_window) > 0)
        )
        .drop("is_readable", "is_break")
    )


def _assign_vertex_ids(figures: DataFrame) -> DataFrame:
    """Assign each row a `scrape` number and a `vertex` ID, with IDs ordered by title and gross.

    This ordering keeps most edges within a single block of the connected components search.
    """
    day_keys = [*TITLE_KEY, "scraped_date"]
    scrape_dates = figures.filter(isnotnull("share")).select(*day_keys).distinct()
    scrape_dates = scrape_dates.withColumn(
        "place", row_number().over(title_run_window())
    )
    return (
        splittable_join(
            figures, materialize(scrape_dates, "calendars"), day_keys, "left"
        )
        .withColumn("scrape", coalesce("place", "scrape"))
        .drop("share", "place")
        .orderBy(*TITLE_KEY, "gross", "scraped_date")
        .withColumn("vertex", monotonically_increasing_id())
    )


def _links(vertices: DataFrame, max_distance: float) -> DataFrame:
    """Build the edges (`a`, `b`) that connect vertices on the same revenue path."""
    nearest = materialize(_find_nearest_neighbours(vertices, max_distance), "nearest")
    a = col("a")
    b = col("b")
    is_forward = col("offset") > 0
    mutual_edges = nearest.filter("is_mutual").withColumns(
        {"a": when(is_forward, a).otherwise(b), "b": when(is_forward, b).otherwise(a)}
    )
    direct_edges, skip_edges = (
        mutual_edges.filter(F.abs("offset") == gap).select("a", "b") for gap in (1, 2)
    )
    bridge_edges = skip_edges.join(direct_edges.select("a"), "a", "anti").join(
        direct_edges.select("b"), "b", "anti"
    )
    edges = direct_edges.unionByName(materialize(bridge_edges, "ties"))
    matched_vertices = edges.select(explode(array("a", "b")).alias("a"))
    unmatched = nearest.filter("not is_mutual").join(matched_vertices, "a", "anti")
    return edges.union(
        unmatched.groupBy("a").agg(min_by("b", struct("distance", "offset")))
    )


def _find_nearest_neighbours(vertices: DataFrame, max_distance: float) -> DataFrame:
    """For each vertex `a`, find its nearest neighbour `b` in its title's previous and next scrapes.

    A pair `is_mutual` if each is the other's nearest neighbour and they are within `max_distance`.
    Mutual pairs are flagged from one endpoint only, and are also returned if two scrapes apart.

    The values of each pair of scrapes are sorted together, once ascending and once descending.
    The scrapes of a skewed title are sorted in slices.
    """
    offset = col("offset")
    pair_keys = [*TITLE_KEY, "scrape", "gap"]
    is_skewed = has_hot_group(vertices, [*TITLE_KEY, "scrape"])

    def with_other_scrape_min(
        df: DataFrame, window: SlicedWindow, name: str, value: Column
    ) -> DataFrame:
        """Add the minimum `value` over the preceding rows from the other scrape in the pair."""
        early_min = least(when(offset > 0, value))
        late_min = least(when(offset < 0, value))
        df = window.with_earlier(df, early=early_min, late=late_min)
        other_min = when(offset > 0, col("late")).otherwise(col("early"))
        return df.withColumn(name, other_min).drop("early", "late")

    offsets = explode(lit([-2, -1, 1, 2])).alias("offset")
    candidates = vertices.select(
        *TITLE_KEY, "scrape", "vertex", level().alias("level"), offsets
    ).withColumns(
        {"scrape": col("scrape") + F.least(offset, lit(0)), "gap": F.abs(offset)}
    )
    for side, sign, direction in (("below", -1, asc), ("above", 1, desc)):
        window = SlicedWindow(
            pair_keys, [direction("level"), direction("vertex")], is_skewed
        )
        sort_key = struct((sign * col("level")).alias("level"), "vertex")
        candidates = with_other_scrape_min(
            window.cut(candidates.drop("slice")), window, side, sort_key
        )
        distance = (col(f"{side}.level") - sign * col("level")).alias("distance")
        neighbour = struct(distance, col(f"{side}.vertex").alias("b"))
        candidates = candidates.withColumn(side, when(isnotnull(side), neighbour))
    candidates = candidates.withColumn("nearest", F.least("below", "above")).drop(
        "below", "above"
    )

    # Reuse the descending window to give a pair's lower vertex the upper one's nearest neighbour.
    candidates = with_other_scrape_min(
        candidates, window, "upper", struct("level", "vertex", "nearest.b")
    )
    is_mutual = expr("upper.vertex = nearest.b and upper.b = vertex")
    is_mutual = (is_mutual & (col("nearest.distance") <= max_distance)).eqNullSafe(True)
    return (
        candidates.select(
            col("vertex").alias("a"),
            "offset",
            "nearest.*",
            is_mutual.alias("is_mutual"),
        )
        .filter("is_mutual or abs(offset) = 1")
        .dropna()
    )
