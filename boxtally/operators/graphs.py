"""Connected components and shortest paths for graphs of arbitrary diameter.

Edges are always partitioned into many blocks of bounded size. Each task solves its block locally
with array operations, and Spark reconciles the vertices shared between blocks. The number of
iterations therefore depends on how often a path crosses a block boundary, not on its length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from boxtally import limits
from boxtally.workspace import materialize, materialize_with_metric, new_temp_path

# Target number of edges per task after the first iteration, when few edges remain.
_BRIDGES_PER_TASK = 100_000

_UNREACHABLE = np.iinfo(np.int64).max // 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `vertex` in the edges (`a`, `b`) with a representative vertex of its `component`.

    Vertices must be non-null strings or numbers.
    """
    materialized = materialize(edges.select("a", "b"), "edges")
    return merge_stars(
        _contract_edges(materialized, limits.shuffle_partitions(edges.sparkSession), 0)
    )


def merge_stars(stars: DataFrame) -> DataFrame:
    """Merge per-task components, given as (`vertex`, `root`) star graphs, into global components.

    A vertex with multiple roots bridges those roots, and the bridges form a smaller graph for the
    next iteration. Vertex priorities are re-randomized on every iteration, so the graph shrinks
    geometrically regardless of its topology.
    """
    levels = []
    for iteration in count():
        stars = materialize(stars, "stars")
        chosen_root = min_by("root", xxhash64("root", lit(iteration))).alias(
            "component"
        )
        levels.append(
            materialize(stars.groupBy("vertex").agg(chosen_root), "components")
        )
        conflicts = stars.join(levels[-1], "vertex").filter("root != component")
        bridges, num_bridges = materialize_with_metric(
            conflicts.select("component", "root").distinct().toDF("a", "b"),
            "bridges",
            F.count("*"),
        )
        if not num_bridges:
            return reduce(_relabel_components, reversed(levels))
        stars = _contract_edges(
            bridges, math.ceil(num_bridges / _BRIDGES_PER_TASK), iteration + 1
        )


def local_connected_components(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex of an in-memory graph with the smallest vertex in its component."""
    root = np.arange(num_vertices)
    while (root[src] != root[dst]).any():
        endpoint_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    return root


def nearest_sources(
    edges: DataFrame, sources: DataFrame, locality: Sequence[str]
) -> DataFrame:
    """Return the nearest `source` and its `distance` for each `vertex` in the graph.

    `edges` is a materialized table with string columns `a` and `b`. `sources` maps some vertices to
    a bigint `source`; ties go to the smallest. Both results are null if no source is reachable.
    Edges with similar `locality` values share a block, which only affects the iteration count.

    Each iteration processes only the blocks that touch the frontier and writes only the new
    frontier: the boundary vertices whose label just improved. A final pass labels the rest.
    """
    spark = edges.sparkSession
    blocks = assign_edge_blocks(edges, locality)
    endpoints = blocks.select("block", explode(array("a", "b")).alias("vertex"))
    entry_vertices = materialize(
        endpoints.groupBy("vertex")
        .agg(collect_set("block").alias("blocks"))
        .join(
            sources.groupBy("vertex").agg(F.min("source").alias("source")),
            "vertex",
            "left",
        )
        .filter("size(blocks) > 1 or source is not null"),
        "gates",
    )

    def propagate_labels(labels: DataFrame, all_blocks: bool) -> DataFrame:
        seeds = labels.join(
            entry_vertices.select("vertex", explode("blocks").alias("block")), "vertex"
        )
        active = (
            blocks
            if all_blocks
            else blocks.join(seeds.select("block"), "block", "left_semi")
        )
        return _min_label_per_vertex(_propagate_in_blocks(active, seeds))

    frontier_path = new_temp_path(spark, "frontiers")
    frontier = entry_vertices.filter("source is not null").selectExpr(
        "vertex", "0L as distance", "source"
    )
    improved = True
    while improved:
        frontier.write.parquet(frontier_path, mode="append")
        best_labels = _min_label_per_vertex(
            spark.read.schema(frontier.schema).parquet(frontier_path)
        )
        previous_labels = best_labels.select(
            "vertex", struct("distance", "source").alias("before")
        )
        reached = (
            propagate_labels(frontier, all_blocks=False)
            .dropna()
            .join(entry_vertices, "vertex", "semi")
        )
        updates = reached.join(previous_labels, "vertex", "left").filter(
            "before is null or struct(distance, source) < before"
        )
        frontier, improved = materialize_with_metric(
            updates.drop("before"), "frontier", F.count("*")
        )
    return propagate_labels(best_labels, all_blocks=True)


def assign_edge_blocks(edges: DataFrame, locality: Sequence[str]) -> DataFrame:
    """Assign a `block` ID to materialized edges, with at least one block per shuffle partition.

    A block is a range of sorted edges that fits in one task, so the edges of a high-degree vertex
    can span many blocks.
    """
    spark = edges.sparkSession
    sort_cols = [*locality, "a", "b"]
    block_id = expr(
        f"monotonically_increasing_id() div {limits.task_rows(spark)}"
    ).alias("block")
    partitioned = edges.repartitionByRange(limits.shuffle_partitions(spark), *sort_cols)
    return materialize(
        partitioned.sortWithinPartitions(*sort_cols).select("a", "b", block_id),
        "blocks",
    )


def _contract_edges(edges: DataFrame, num_partitions: int, iteration: int) -> DataFrame:
    """Contract each block of materialized edges into star graphs."""
    vertex_type = dict(edges.dtypes)["a"]
    block_size = limits.task_rows(edges.sparkSession)
    return (
        edges.repartitionByRange(num_partitions, "a", "b")
        .sortWithinPartitions("a", "b")
        .withColumns({f"{end}_priority": xxhash64(end, lit(iteration)) for end in "ab"})
        .mapInArrow(
            partial(_iter_stars, block_size),
            f"vertex {vertex_type}, root {vertex_type}",
        )
    )


def _relabel_components(coarse: DataFrame, fine: DataFrame) -> DataFrame:
    joined = fine.join(coarse.toDF("component", "merged"), "component", "left")
    return joined.select("vertex", coalesce("merged", "component").alias("component"))


def _min_label_per_vertex(labels: DataFrame) -> DataFrame:
    label = when(col("distance").isNotNull(), struct("distance", "source"))
    return (
        labels.groupBy("vertex")
        .agg(F.min(label).alias("best"))
        .select("vertex", "best.*")
    )


def _propagate_in_blocks(blocks: DataFrame, seeds: DataFrame) -> DataFrame:
    return (
        blocks.groupBy("block")
        .cogroup(
            seeds.withColumnRenamed("block", "seeded_block").groupBy("seeded_block")
        )
        .applyInArrow(
            _block_shortest_paths, "vertex string, distance bigint, source bigint"
        )
    )


def _to_directed_edges(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a block's vertices and the (src, dst) indices of its edges in both directions."""
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    src = endpoints.indices.to_numpy()
    return endpoints.dictionary, src, np.roll(src, len(edges))


def _iter_stars(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block, num_rows = [], 0
    for chunk in (
        batch[i : i + size] for batch in batches for i in range(0, len(batch), size)
    ):
        if num_rows + len(chunk) > size:
            yield _block_stars(pa.Table.from_batches(block))
            block, num_rows = [], 0
        block.append(chunk)
        num_rows += len(chunk)
    if block:
        yield _block_stars(pa.Table.from_batches(block))


def _block_stars(edges: pa.Table) -> pa.RecordBatch:
    vertices, src, dst = _to_directed_edges(edges)
    priority = np.empty(len(vertices), np.int64)
    priority[src] = np.concatenate([edges["a_priority"], edges["b_priority"]])
    by_priority = np.argsort(priority)
    rank = np.argsort(by_priority)
    root = local_connected_components(
        len(vertices), rank[src[: len(edges)]], rank[dst[: len(edges)]]
    )
    return pa.record_batch(
        {"vertex": vertices.take(by_priority), "root": vertices.take(by_priority[root])}
    )


def _block_shortest_paths(edges: pa.Table, seeds: pa.Table) -> pa.Table:
    vertices, src, dst = _to_directed_edges(edges)
    # Encode each label as distance * stride + source index, so a single minimum orders by both.
    sources = np.union1d(seeds["source"].to_numpy(), [0])
    stride = len(sources)
    label = np.full(len(vertices), _UNREACHABLE)
    seed_idx = pc.index_in(seeds["vertex"], vertices).to_numpy()
    label[seed_idx] = seeds["distance"].to_numpy() * stride + sources.searchsorted(
        seeds["source"]
    )

    # Sort edges by src so that each iteration relaxes only the frontier's outgoing edges.
    dst, degree = dst[src.argsort()], np.bincount(src)
    end_offsets, frontier = degree.cumsum(), seed_idx
    while len(frontier):
        fanout = degree[frontier]
        reached = dst[
            np.repeat(end_offsets[frontier] - fanout.cumsum(), fanout)
            + np.arange(fanout.sum())
        ]
        previous_labels = label[reached]
        np.minimum.at(label, reached, np.repeat(label[frontier], fanout) + stride)
        frontier = np.unique(reached[label[reached] < previous_labels])
    is_unreachable = label == _UNREACHABLE
    return pa.table(
        {
            "vertex": vertices,
            "distance": pa.array(label // stride, mask=is_unreachable),
            "source": pa.array(sources[label % stride], mask=is_unreachable),
        }
    )
