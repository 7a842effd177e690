"""Test revenue path assignment against a brute-force, all-pairs reference implementation."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from boxtally.plans.charts.gross import read_snapshots
from boxtally.plans.charts.paths import assign_revenue_paths
from tests.rows import snapshot, write_tables

Figure = tuple[int, int]


def paths_by_brute_force(figures: set[Figure]) -> set[frozenset[Figure]]:
    """Group one title's (day, gross) figures into revenue paths. Assumes consecutive days."""

    def distance(a: Figure, b: Figure) -> float:
        return abs(math.log1p(a[1]) - math.log1p(b[1]))

    def find_nearest(a: Figure, *offsets: int) -> Figure | None:
        candidates = (b for b in figures if b[0] - a[0] in offsets)
        return min(candidates, key=lambda b: (distance(a, b), b), default=None)

    def find_mutual_neighbors(gap: int) -> dict[Figure, Figure]:
        pairs = (
            (a, b)
            for a in figures
            if (b := find_nearest(a, gap)) and find_nearest(b, -gap) == a
        )
        return {a: b for a, b in pairs if distance(a, b) <= math.log(30)}

    next_day_links = find_mutual_neighbors(1)
    mutual_links = {
        a: b
        for a, b in find_mutual_neighbors(2).items()
        if b not in next_day_links.values()
    } | next_day_links
    fallback_links = {
        a: find_nearest(a, -1, 1)
        for a in figures - {*mutual_links, *mutual_links.values()}
    }
    paths = {figure: frozenset([figure]) for figure in figures}
    for a, b in (mutual_links | fallback_links).items():
        merged_path = paths[a] | paths[b]
        paths |= dict.fromkeys(merged_path, merged_path)
    return set(paths.values())


@pytest.mark.parametrize("is_hot", [False, True])
def test_paths_match_brute_force_without_a_self_join(
    spark, tmp_path, request, capsys, is_hot
):
    if is_hot:
        request.getfixturevalue("tiny_limits")
    rng, days = random.Random(1), range(1, 6)
    figures_by_title = {
        title: {
            (day, int(10 ** rng.uniform(2, 9)))
            for day in days
            for _ in range(rows_per_day)
        }
        for title, rows_per_day in {"Crowded": 20, "Shared": 2, "Jumpy": 1}.items()
    }
    figures_by_title["Flat"] = {(day, gross) for day in days for gross in (50, 5000)}
    figures_by_title["Plain"] = {(day, 100 * day) for day in days}
    rows = [
        snapshot(title, f"${gross}", day)
        for title in figures_by_title
        for day, gross in figures_by_title[title]
    ]
    paths_df = assign_revenue_paths(
        read_snapshots(spark, write_tables(tmp_path, chart_snapshots=rows))
    )

    actual_paths = defaultdict(lambda: defaultdict(set))
    for row in paths_df.collect():
        actual_paths[row.title][row.path].add((row.scraped_date.day, row.gross))
    for title, figures in figures_by_title.items():
        assert set(
            map(frozenset, actual_paths[title].values())
        ) == paths_by_brute_force(figures)
    paths_df.explain()
    assert "Join" not in capsys.readouterr().out
