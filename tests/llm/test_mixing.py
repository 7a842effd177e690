"""Source mixing meets its targets, preserves inclusion probabilities and is deterministic."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest

from boxtally.llm.mixing import mix_documents, pivotal_rounding, plan_mix
from boxtally.llm.queries import source_mix
from boxtally.sources.literals import create_local_df
from tests.comparison import assert_same_rows, collect_rows
from tests.faults import fail_first_task_attempt
from tests.llm.samples import EDGE_CASE_ROWS, documents


def assert_near_targets(plan: list) -> None:
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        sampled_size = sum(row.size * row.copies for row in source_rows)
        max_size = max(row.size for row in source_rows)
        assert abs(sampled_size - source_rows[0].target) <= max_size
        for row in source_rows:
            rate = row.size and row.target / row.source_size
            assert math.floor(rate) <= row.copies <= math.ceil(rate) <= 3


def test_pivotal_rounding_preserves_total_size_and_expected_copies():
    expected_copies = [0.1, 1.5, 0.9, 2.0, 0.3, 2.75]
    sizes = [10, 3, 200, 7, 45, 1]
    mean_copies = Counter()
    for seed in range(4000):
        units = [
            dict(number=n, copies=expected_copies[n], size=sizes[n]) for n in range(6)
        ]
        rounded = list(pivotal_rounding(units, Random(seed), finish=False))
        assert sum(unit["copies"] % 1 > 0 for unit in rounded) <= 1
        assert sum(unit["copies"] * unit["size"] for unit in rounded) == pytest.approx(
            215.75
        )
        for unit in pivotal_rounding(rounded, Random(-seed - 5000), finish=True):
            mean_copies[unit["number"]] += unit["copies"] / 4000
    assert [mean_copies[n] for n in range(6)] == pytest.approx(
        expected_copies, abs=0.03
    )


def test_redistributes_excess_from_capped_sources_with_deep_tree(spark):
    # In order, the source weights are 5, 2, 1 and 5, and B is too small to fill its allocation.
    counts = {"B": 10, "a": 480, "é": 300, None: 210}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = documents(
        spark, [(n, "w " * (5 + n % 2 * 10), "en", s) for n, s in enumerate(sources)]
    )
    plan = plan_mix(docs, (5, 2, 1), node_size=8).collect()
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx({"B": 300, "a": 2425, "é": 1212.5, None: 6062.5})
    assert_near_targets(plan)

    retried_df = fail_first_task_attempt(
        docs.select("doc_id", "text", "source").repartition(3)
    )
    assert_same_rows(plan_mix(retried_df, (5, 2, 1), node_size=8), map(tuple, plan))


def test_caps_sources_iteratively_with_weight_table(spark):
    sizes = {"small": 10, "medium": 50, "large": 240, "unwanted": 100}
    docs = documents(
        spark, [(1, "w " * size, "en", name) for name, size in sizes.items()]
    )
    weights = [("small", 1.0), ("medium", 1.0), ("large", 1.0)]
    plan = plan_mix(
        docs, create_local_df(spark, weights, "source string, weight double")
    )
    assert_same_rows(
        plan.select("source", "target"),
        [("small", 30.0), ("medium", 150.0), ("large", 220.0), ("unwanted", 0.0)],
    )


def test_mix_matches_plan_for_edge_case_rows(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, *[(1, "the same row", "en", "c")] * 50])
    plan = plan_mix(docs, (1,), budget=0.003)
    plan_rows = plan.collect()
    assert len(plan_rows) == len(EDGE_CASE_ROWS) + 50
    assert_near_targets(plan_rows)

    mixed_df = mix_documents(docs, plan)
    assert mixed_df.columns == [*docs.columns, "copy"]
    expected = [(row.doc_id,) for row in plan_rows for _ in range(row.copies)]
    assert_same_rows(mixed_df.select("doc_id"), expected)


def test_copies_of_duplicate_rows_are_spread_across_partitions(spark, tiny_limits):
    docs = documents(spark, [(None, "the same row", "en", None)] * 2000)
    mixed_df = mix_documents(docs, plan_mix(docs, (1,), budget=1.25))
    assert_same_rows(mixed_df.groupBy("copy").count(), [(1, 2000), (2, 500)])
    rows_per_partition = Counter(
        collect_rows(mixed_df.selectExpr("spark_partition_id()"))
    )
    assert max(rows_per_partition.values()) < 1250


def test_sample_mix_targets_sum_to_corpus_size(spark, small_dir):
    rows = collect_rows(source_mix(spark, small_dir))
    targets = {(source_size, target) for _, _, source_size, target, _ in rows}
    assert sum(target for _, target in targets) == pytest.approx(
        sum(row[1] for row in rows)
    )
    assert all(
        sampled_size in (0, size, 2 * size, 3 * size)
        for _, size, _, _, sampled_size in rows
    )


def test_empty_table_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert mix_documents(docs, plan_mix(docs, (1,))).isEmpty()
