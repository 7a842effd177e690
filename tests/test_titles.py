"""Tests for fuzzy title matching and revenue-based entity resolution."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import combinations_with_replacement

import pytest

from boxtally.plans.titles.identity import title_identity_resolution
from boxtally.plans.titles.spellings import (
    draft_typo_losses,
    title_match_suggestions,
    title_variant_groups,
)
from tests import brute_force
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.rows import chart_run, snapshot, write_tables


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def count_titles(data_dir: str, select_body: str) -> Counter:
    return Counter(
        title
        for (title,) in collect_rows(run_sql(data_dir, f"select {select_body}"))
        if title
    )


def distance(left: str, right: str) -> int:
    return brute_force.edit_distance(left.strip(" ").lower(), right.strip(" ").lower())


def expected_suggestions(data_dir: str) -> list[tuple]:
    chart_counts = count_titles(
        data_dir, "release_group from chart_snapshots where release_year = 2025"
    )
    known_titles = chart_counts + count_titles(data_dir, "title from manual_adds")
    expected = []
    for movie in (
        count_titles(data_dir, "movie from draft_picks").keys() - known_titles.keys()
    ):
        min_distance, title = min(
            (distance(movie, title), title) for title in chart_counts
        )
        expected.append(
            (movie, title, min_distance) if min_distance <= 2 else (movie, None, None)
        )
    return expected


def test_suggestions_match_brute_force(spark, data_dir):
    assert_same_rows(
        title_match_suggestions(spark, data_dir), expected_suggestions(data_dir)
    )


def test_suggestions_compare_full_titles_of_any_length(spark, tmp_path):
    long_prefix = "An endless title " * 60
    chart_titles = [
        "Up",
        "UP",
        " ",
        "Émile",
        "😀 Movie",
        f"{long_prefix}I",
        f"{long_prefix}and more",
    ]
    draft_titles = [
        "up ",
        "U",
        "xyz",
        "  ",
        "ÉMILE",
        "Emiel",
        "🙂 Movie",
        f"{long_prefix}III",
        f"{long_prefix}IIII",
    ]
    data_dir = write_tables(
        tmp_path,
        chart_snapshots=[snapshot(title) for title in chart_titles],
        draft_picks=[("1", "1", "Ann", movie) for movie in draft_titles],
    )
    assert_same_rows(
        title_match_suggestions(spark, data_dir), expected_suggestions(data_dir)
    )


def test_misspelled_pick_is_scored_with_the_rules_of_the_intended_title(
    spark, tmp_path
):
    picks = [
        ("Ann", "Ambr"),
        ("Ann", "amber"),
        ("Bo", "Kettle"),
        ("Bo", "Ketle"),
        ("Cy", "Ketle"),
    ]
    data_dir = write_tables(
        tmp_path,
        chart_snapshots=[
            snapshot("Amber", "$5"),
            snapshot("Amber", "$9", 2),
            snapshot("Kettle"),
        ],
        draft_picks=[("1", "1", *pick) for pick in [*picks, ("Di", "Unknown")]],
        draft_rules=[("movie", "Amber", "3"), ("round", "1", "2")],
    )
    assert_same_rows(
        draft_typo_losses(spark, data_dir),
        [("Ann", "Amber", 9, 3.0, 27.0), ("Cy", "Kettle", 100, 2.0, 200.0)],
    )


def test_variant_groups_match_brute_force(spark, data_dir):
    chart_counts = count_titles(data_dir, "release_group from chart_snapshots")
    sheet_counts = count_titles(
        data_dir, "movie from draft_picks union select movie from movie_ratings"
    )
    pairs = combinations_with_replacement(chart_counts + sheet_counts, 2)
    expected = [
        (
            title,
            min(group, key=lambda variant: (-chart_counts[variant], variant)),
            len(group),
            chart_counts[title],
        )
        for group in brute_force.components(
            pair for pair in pairs if distance(*pair) <= 1
        )
        for title in group
    ]
    assert_same_rows(title_variant_groups(spark, data_dir), expected)


def test_resolves_all_chart_and_sheet_titles_and_preserves_row_counts(spark, data_dir):
    expected_counts_sql = """
        from (
            select 'chart', release_year, release_group as title, count(*)
            from chart_snapshots group by all
            union select 'draft', null, movie, null from draft_picks
            union select 'ratings', null, movie, null from movie_ratings
            union select 'manual', null, title, null from manual_adds
            union select 'rules', null, rule_value, null from draft_rules
            where rule_type in ('exclusion', 'movie')
        ) where title <> ''
    """
    resolved_df = title_identity_resolution(spark, data_dir).where(
        "film_id is not null"
    )
    counts_df = resolved_df.groupBy("source", "release_year", "title").sum("chart_rows")
    assert_same_rows(counts_df, collect_rows(run_sql(data_dir, expected_counts_sql)))


def test_merges_renamed_titles_but_not_sequels_or_same_title_films(spark, tmp_path):
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)

    def make_renamed_run(titles: list[str], total_gross: float) -> list[dict]:
        run_rows = chart_run("", january, 15 * len(titles), total_gross, 8)
        return [
            {**row, "release_group": titles[day // 15]}
            for day, row in enumerate(run_rows)
        ]

    rows = [
        *make_renamed_run(["Amber Brige", "Amber Bridge", "Ámber bridge!"], 7e6),
        *make_renamed_run(["Night Kettle", "Night Kettle (Re-release)"], 3e8),
        *chart_run("Quarry 2", january, 30, 5e7, 8),
        *chart_run("Quarry 3", february, 30, 6e7, 8),
        *chart_run("Monsoon", january, 30, 1e5, 8),
        *(
            row | {"release_year": 2024}
            for row in chart_run("Monsoon", january, 30, 9e7, 8)
        ),
        *make_renamed_run(["Iron Orchard", "Iron Orchard: The Return"], 2e4),
        *make_renamed_run(["Paper Lantern", "Papre Lantern"], 9e5),
        *chart_run("Twins", january, 30, 1e3, 8),
        *chart_run("Twins", date(2025, 1, 5), 30, 9e5, 8),
        *(snapshot("Untitled", f"${amount}") for amount in range(1, 6)),
    ]
    draft_titles = ["amber brige ", "Monsoon", "Qarry 3", "Never Listed"]
    data_dir = write_tables(
        tmp_path,
        chart_snapshots=rows,
        draft_picks=[("1", "1", "Ann", movie) for movie in draft_titles],
        movie_ratings=[("never listed", "R", "")],
    )
    films_pdf = title_identity_resolution(spark, data_dir).toPandas()
    assert sorted(films_pdf.groupby("film_id").title.agg(sorted)) == [
        ["Amber Bridge", "Amber Brige", "amber brige ", "Ámber bridge!"],
        ["Iron Orchard", "Iron Orchard: The Return"],
        ["Monsoon"],
        ["Monsoon", "Monsoon"],
        ["Never Listed", "never listed"],
        ["Night Kettle", "Night Kettle (Re-release)"],
        ["Paper Lantern", "Papre Lantern"],
        ["Qarry 3", "Quarry 3"],
        ["Quarry 2"],
        *[["Twins"]] * 2,
        *[["Untitled"]] * 5,
    ]
    assert list(films_pdf.query("title == 'Twins'").chart_rows) == [30, 30]
    assert list(
        films_pdf.query("source == 'draft' and title == 'Monsoon'").film_year
    ) == [2025]
