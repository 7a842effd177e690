"""Exact k-nearest-neighbour search for low-dimensional points.

A k-d tree built on a sample partitions the space into cells with similar point counts. Each point
first searches its own cell, which gives an upper bound on the distance to its true neighbours. It
then searches only the other cells within that bound. Cells too large for one task are sharded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from boxtally import limits
from boxtally.operators.ranking import top_rows
from boxtally.workspace import materialize, materialize_with_metric

CELL_POINTS = 20_000
LEAF_POINTS = 128

# Cap the sample size, which also bounds the size of the tree sent to the executors.
SAMPLES_PER_CELL = 16
MAX_CELLS = 2**16

# Maximum offset added to each coordinate, so that even identical points can be split across cells.
JITTER = 1e-9


class Tree(NamedTuple):
    """A complete, array-backed k-d tree: node n splits at `cuts[n]` into nodes 2n and 2n + 1."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: float) -> Tree:
        """Build a tree by median splits on the highest-variance axis, down to `leaf_size`."""
        axes, cuts, level = [0], [0.0], [points]
        while len(points) > leaf_size * len(level):
            children = []
            for node in level:
                axis = node.var(axis=0).argmax()
                middle = len(node) // 2
                node = node[node[:, axis].argpartition(middle)]
                axes.append(axis)
                cuts.append(node[middle, axis])
                children += [node[:middle], node[middle:]]
            level = children
        return cls(np.array(axes), np.array(cuts))

    def leaves_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, leaf) pairs for leaves containing a point or within its radius."""
        point_idx = np.arange(len(points))
        node = np.ones(len(points), np.int64)
        offsets = np.zeros_like(points)
        for _ in range(len(self.cuts).bit_length() - 1):
            axis = self.axes[node]
            split_offset = points[point_idx, axis] - self.cuts[node]
            near_child = 2 * node + (split_offset >= 0)
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(node)), axis] = split_offset
            crosses_split = np.linalg.norm(far_offsets, axis=1) < radii[point_idx]
            point_idx = np.concatenate([point_idx, point_idx[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            offsets = np.concatenate([offsets, far_offsets[crosses_split]])
        return point_idx, node

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        return self.leaves_within(points, np.zeros(len(points)))[1]


def nearest_neighbours(
    points: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    k: int,
    points_per_cell: int = CELL_POINTS,
) -> DataFrame:
    """Return the `k` nearest neighbours of each point.

    Each neighbour has its rank in `place`, its `other_<key>` columns and its Euclidean `distance`.
    `keys` identify a point. The first key must be numeric, and points that share it are never
    neighbours. Distances within a few multiples of `JITTER` are treated as ties.
    """
    keys, features = list(keys), list(features)
    axes = [f"{name}_axis" for name in features]
    jittered = {
        axis: col(name) + xxhash64(*keys, lit(name)) / 2.0**63 * JITTER
        for name, axis in zip(features, axes, strict=True)
    }
    points, num_points = materialize_with_metric(
        points.select(*keys, *features).withColumns(jittered), "points", count("*")
    )
    sample_size = SAMPLES_PER_CELL * min(num_points / points_per_cell, MAX_CELLS)
    sample = (
        points.select(*axes)
        .sample(min(1.0, sample_size / max(num_points, 1)), seed=0)
        .toArrow()
    )
    tree = Tree.grow(_to_matrix(sample, axes), SAMPLES_PER_CELL)

    def assign_cells(rows: DataFrame) -> DataFrame:
        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                point_idx, cell = tree.leaves_within(
                    _to_matrix(batch, axes), batch["radius"].to_numpy()
                )
                yield batch.take(point_idx).append_column("cell", pa.array(cell))

        return rows.mapInArrow(
            route_batches, StructType(list(rows.schema)).add("cell", "long")
        )

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_idx, neighbour_idx = _search_cell(queries, candidates, keys[0], axes, k)
        queries, candidates = queries.take(query_idx), candidates.take(neighbour_idx)
        distance = np.linalg.norm(
            _to_matrix(queries, features) - _to_matrix(candidates, features), axis=1
        )
        other_keys = {f"other_{key}": candidates[key] for key in keys}
        return pa.table(
            {**{key: queries[key] for key in keys}, **other_keys, "distance": distance}
        )

    candidates = assign_cells(points.withColumn("radius", lit(0.0)))
    other_keys = [col(key).alias(f"other_{key}") for key in keys]
    pair_schema = points.select(*keys, *other_keys).schema.add("distance", "double")

    num_shards = (
        math.ceil(num_points / len(tree.cuts) / limits.task_rows(points.sparkSession))
        or 1
    )
    shard_id = pmod(F.hash(*keys), lit(num_shards))
    all_shards = explode(lit(list(range(num_shards))))
    order_by = ["distance", *(f"other_{key}" for key in keys)]

    def search_cells(queries: DataFrame) -> DataFrame:
        """Search each (query shard, candidate shard) pair of a cell in a separate task."""
        tile_keys = ["cell", "query_shard", "resident_shard"]
        query_shards = queries.withColumn("query_shard", shard_id).withColumn(
            "resident_shard", all_shards
        )
        candidate_shards = candidates.withColumn("resident_shard", shard_id).withColumn(
            "query_shard", all_shards
        )
        return (
            query_shards.groupBy(*tile_keys)
            .cogroup(candidate_shards.groupBy(*tile_keys))
            .applyInArrow(search_tile, pair_schema)
        )

    infinite_radius = lit(float("inf"))
    neighbours = search_cells(candidates.withColumn("radius", infinite_radius))
    if len(tree.cuts) > 1:
        neighbours = materialize(
            top_rows(neighbours, keys, order_by, k).drop("place"), "neighbours"
        )
        search_radius = when(count("*") == k, F.max("distance") - 10 * JITTER)
        bounded_queries = (
            candidates.withColumnRenamed("cell", "home")
            .join(
                neighbours.groupBy(*keys).agg(search_radius.alias("reach")),
                keys,
                "left",
            )
            .withColumn("radius", coalesce("reach", infinite_radius))
        )
        neighbours = neighbours.union(
            search_cells(
                assign_cells(bounded_queries).filter(col("cell") != col("home"))
            )
        )
    return top_rows(neighbours, keys, order_by, k).select(
        *keys, "place", *order_by[1:], "distance"
    )


def _to_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in columns])


def _group_by_leaf(indices: np.ndarray, leaves: np.ndarray) -> dict[int, np.ndarray]:
    order = leaves.argsort()
    leaf_ids, starts = np.unique(leaves[order], return_index=True)
    return dict(zip(leaf_ids, np.split(indices[order], starts[1:]), strict=False))


def _search_cell(
    queries: pa.Table, candidates: pa.Table, group_col: str, axes: Sequence[str], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, neighbour) indices by running the same two-phase search within one cell."""
    query_points = _to_matrix(queries, axes)
    candidate_points = _to_matrix(candidates, axes)
    query_groups = queries[group_col].to_numpy()
    candidate_groups = candidates[group_col].to_numpy()
    tree = Tree.grow(candidate_points, LEAF_POINTS)
    candidates_by_leaf = _group_by_leaf(
        np.arange(len(candidate_points)), tree.leaf_of(candidate_points)
    )
    best_sq_dists = np.full((len(query_points), k), np.inf)
    nearest = np.zeros((len(query_points), k), np.int64)

    def search_leaves(query_idx: np.ndarray, leaves: np.ndarray) -> None:
        for leaf, leaf_queries in _group_by_leaf(query_idx, leaves).items():
            leaf_candidates = candidates_by_leaf.get(leaf, query_idx[:0])
            offsets = (
                query_points[leaf_queries, None] - candidate_points[leaf_candidates]
            )
            sq_dists = np.einsum("ijk,ijk->ij", offsets, offsets)
            sq_dists[
                query_groups[leaf_queries, None] == candidate_groups[leaf_candidates]
            ] = np.inf
            merged_sq_dists = np.hstack([best_sq_dists[leaf_queries], sq_dists])
            merged_idx = np.hstack(
                [
                    nearest[leaf_queries],
                    np.broadcast_to(leaf_candidates, sq_dists.shape),
                ]
            )
            top_k = merged_sq_dists.argpartition(k - 1, axis=1)[:, :k]
            best_sq_dists[leaf_queries] = np.take_along_axis(merged_sq_dists, top_k, 1)
            nearest[leaf_queries] = np.take_along_axis(merged_idx, top_k, 1)

    own_leaf = tree.leaf_of(query_points)
    search_leaves(np.arange(len(query_points)), own_leaf)
    radii = np.minimum(
        queries["radius"].to_numpy(), np.sqrt(best_sq_dists.max(axis=1)) - 10 * JITTER
    )
    query_idx, leaves = tree.leaves_within(query_points, radii)
    is_other_leaf = leaves != own_leaf[query_idx]
    search_leaves(query_idx[is_other_leaf], leaves[is_other_leaf])
    matched_queries, slots = np.isfinite(best_sq_dists).nonzero()
    return matched_queries, nearest[matched_queries, slots]
