"""Test generic operators against brute-force references, using default and large-group plans."""

from __future__ import annotations

import statistics
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, expr

from boxtally import limits
from boxtally import limits
from boxtally.operators.graphs import (
    connected_components,
    assign_edge_blocks,
    nearest_sources,
)
from boxtally.operators.groups import has_hot_group
from boxtally.operators.neighbours import nearest_neighbours
from boxtally.operators.ranking import with_median_flag, with_rank
from boxtally.operators.ridge import solve_ridge
from boxtally.operators.slices import SlicedWindow, least, previous, recent, total
from boxtally.operators.spelling import one_edit_links, edit_distance_join
from boxtally.session import session_settings
from boxtally.session import session_settings
from boxtally.sources.literals import create_local_df
from tests import brute_force
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture(params=["ordinary", "large groups"])
def either_plan(request):
    if request.param == "large groups":
        request.getfixturevalue("tiny_limits")


def generate_skewed_rows(choices: list) -> list[tuple]:
    """Generate `(team, member, value)` rows skewed towards one team."""
    choose = Random(0).choice
    return [
        (choose([0] * 12 + [1, 2, 3]), member, choose(choices)) for member in range(40)
    ]


def create_text_df(spark, texts):
    return create_local_df(spark, ([text] for text in texts), "text string")


def test_has_hot_group_detects_only_dominant_groups(spark):
    df = spark.range(3000).withColumns({"even": expr("id % 30"), "hot": expr("id % 3")})
    assert not has_hot_group(df, ["hot"])
    with session_settings(spark, {limits.HOT_GROUP_ROWS: 50}):
        assert has_hot_group(df, ["hot"])
        assert not has_hot_group(df, ["even"])


@pytest.mark.parametrize("sliced", [False, True])
def test_window_aggregates_cover_exactly_the_preceding_rows(spark, tiny_limits, sliced):
    rows = generate_skewed_rows([None, *range(-3, 9)])
    window = SlicedWindow(["team"], ["member"], sliced)
    value_col = col("value")
    sliced_df = window.cut(
        create_local_df(spark, rows, "team int, member int, value int")
    )
    if sliced:
        assert sliced_df.filter("team = 0").select("slice").distinct().count() > 4
    aggregates = {
        "total": total(value_col),
        "least": least(value_col),
        "previous": previous(col("member")),
        "recent": recent(value_col, 7),
    }
    expected = []
    for team, member, _ in rows:
        preceding_rows = [row for row in rows[:member] if row[0] == team]
        non_null_values = [row[2] for row in preceding_rows if row[2] is not None]
        previous_member = preceding_rows[-1][1] if preceding_rows else None
        recent_values = [row[2] for row in preceding_rows[-7:]]
        expected.append(
            (
                member,
                sum(non_null_values),
                min(non_null_values, default=None),
                previous_member,
                recent_values,
            )
        )
    assert_same_rows(
        window.with_earlier(sliced_df, **aggregates).select("member", *aggregates),
        expected,
    )


@pytest.mark.parametrize("choices", [[5], [1, 5, 5, 5, 9], list(range(100))])
def test_ranks_and_medians_are_correct_when_ties_span_slices(
    spark, tiny_limits, choices
):
    rows = generate_skewed_rows(choices)
    df = create_local_df(spark, rows, "team int, member int, value int")
    values_by_team = {
        team: [row[2] for row in rows if row[0] == team] for team, _, _ in rows
    }
    assert_same_rows(
        with_rank(df, ["team"], "member", "value", "rank", sliced=True),
        [
            (*row, 1 + sum(other > row[2] for other in values_by_team[row[0]]))
            for row in rows
        ],
    )
    median_df = with_median_flag(df, ["team"], ["value", "member"], "middle").filter(
        "middle"
    )
    assert_same_rows(
        median_df.groupBy("team").avg("value"),
        [
            (team, float(statistics.median(values)))
            for team, values in values_by_team.items()
        ],
    )


def make_chain_and_hub_edges() -> list[tuple[str, str]]:
    chain = [f"v{i}" for i in Random(0).sample(range(100), 60)]
    hub_edges = [("hub", f"spoke{i}") for i in range(45)]
    return [
        *zip(chain, chain[1:]),
        *hub_edges,
        ("x", "y"),
        ("y", "x"),
        ("loop", "loop"),
    ]


def test_connected_components_handles_long_chains(spark, either_plan):
    edges = make_chain_and_hub_edges()
    components_df = connected_components(
        create_local_df(spark, edges, "a string, b string")
    )
    components = collect_rows(
        components_df.groupBy("component").agg(collect_list("vertex"))
    )
    assert sorted(
        sorted(vertices) for _, vertices in components
    ) == brute_force.components(edges)


def test_nearest_sources_breaks_ties_by_smallest_source(spark, either_plan):
    edges = make_chain_and_hub_edges()
    sources = {edges[0][0]: 7, edges[30][0]: -3, "spoke1": 9, "spoke2": 8}
    indexed_edges = [(*edge, index) for index, edge in enumerate(edges)]
    result_df = nearest_sources(
        create_local_df(spark, indexed_edges, "a string, b string, place int"),
        create_local_df(spark, sources.items(), "vertex string, source bigint"),
        locality=["place"],
    )
    expected = brute_force.find_nearest_sources(edges, sources)
    assert_same_rows(result_df, [(vertex, *path) for vertex, path in expected.items()])


def test_small_graph_is_partitioned_into_multiple_blocks_by_default(spark):
    edges_df = create_local_df(spark, make_chain_and_hub_edges(), "a string, b string")
    assert assign_edge_blocks(edges_df, []).select("block").distinct().count() == 8


def test_ridge_solutions_match_the_normal_equations(spark, either_plan):
    rng, entries = Random(0), []
    # The first system has two independent blocks with no unknowns in common.
    blocks = [(1, range(25), range(4)), (1, range(25, 30), range(4, 7))]
    for system, equations, unknowns in [
        *blocks,
        (2, range(3), range(5)),
        (3, range(1), range(2)),
    ]:
        for equation in equations:
            target = 0.0 if system == 3 else rng.uniform(-20, 20)
            for unknown in rng.sample(unknowns, 2):
                entries.append((system, equation, unknown, rng.uniform(-1, 1), target))
    schema = "system int, equation bigint, unknown bigint, weight double, target double"
    solution_df = solve_ridge(
        create_local_df(spark, entries, schema), ["system"], 0.5, 1e-7
    )
    expected = [(*key, value) for key, value in brute_force.ridge(entries, 0.5).items()]
    assert_same_rows(
        solution_df.select("system", "unknown", "solution"), expected, tolerance=1e-7
    )


@pytest.mark.parametrize(
    ("cell_points", "task_rows"), [(10_000, 900), (60, 900), (400, 100)]
)
def test_nearest_neighbours_are_exact_with_duplicate_points(
    spark, cell_points, task_rows
):
    points = np.random.default_rng(0).normal(size=(900, 3))
    points[:300], points[-1] = 0.25, 40
    owners = np.arange(len(points)) // 3
    rows = [(int(owners[n]), n, *points[n].tolist()) for n in range(len(points))]
    points_df = create_local_df(
        spark, rows, "owner bigint, n int, x double, y double, z double"
    )
    with session_settings(spark, {limits.TASK_ROWS: task_rows}):
        result_df = nearest_neighbours(
            points_df, ["owner", "n"], ["x", "y", "z"], 5, cell_points
        )

    distances = np.linalg.norm(points[:, None] - points, axis=2)
    distances[owners[:, None] == owners] = np.inf
    sorted_distances = np.sort(distances, axis=1)
    result_rows = collect_rows(result_df.select("n", "other_n", "place", "distance"))
    assert (
        len({(n, neighbour) for n, neighbour, _, _ in result_rows})
        == len(result_rows)
        == 5 * len(points)
    )
    for n, neighbour, rank, distance in result_rows:
        assert distance == pytest.approx(distances[n, neighbour], abs=1e-12)
        assert distance == pytest.approx(sorted_distances[n, rank - 1], abs=1e-7)


def random_texts(seed: int, count: int) -> set[str]:
    """Generate short and long strings from a small alphabet so that many are near-duplicates."""
    rng = Random(seed)
    words = ("".join(rng.choices("ab😀", k=rng.randrange(8))) for _ in range(count))
    return {rng.choice(["{}", "the long saga, part {}"]).format(word) for word in words}


@pytest.mark.parametrize(("edits", "crowded"), list(product([1, 2], [1000, 4])))
def test_edit_distance_join_finds_all_matching_pairs(spark, edits, crowded):
    probes = random_texts(1, 30)
    candidates = random_texts(2, 120)
    result_df = edit_distance_join(
        create_text_df(spark, probes), create_text_df(spark, candidates), edits, crowded
    )
    pairs = (
        (*pair, brute_force.edit_distance(*pair))
        for pair in product(probes, candidates)
    )
    assert_same_rows(result_df, [pair for pair in pairs if pair[2] <= edits])


def test_one_edit_links_yield_same_components_as_all_pairs(spark):
    texts = random_texts(3, 120)
    pairs = [
        pair for pair in product(texts, texts) if brute_force.edit_distance(*pair) == 1
    ]
    links = collect_rows(one_edit_links(create_text_df(spark, texts)))
    assert set(links) <= set(pairs)
    assert brute_force.components(links) == brute_force.components(pairs)
