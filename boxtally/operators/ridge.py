"""Batched sparse ridge regression for systems of any size.

Systems that fit in one task are solved locally, in parallel. Larger systems are first decomposed
into components that share no unknowns, and components that are still too large are solved together
using joins. Both solvers run Jacobi-preconditioned conjugate gradient on the normal equations.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from boxtally.operators.graphs import connected_components
from boxtally.operators.groups import split_oversized
from boxtally.operators.joins import splittable_join
from boxtally.sources.literals import create_local_df
from boxtally.sources.parquet import save_table
from boxtally.workspace import materialize, new_temp_path

log = logging.getLogger(__name__)

MAX_STEPS = 10_000
_LIST_ENTRIES = 4096

# Local iterations are very cheap, so the local solver tightens the residual limit by this factor.
_TASK_PRECISION = 1e-4


def solve_ridge(
    entries: DataFrame, system_keys: Sequence[str], penalty: float, tolerance: float
) -> DataFrame:
    """Minimise squared error plus `penalty` * squared L2 norm for each `system_keys` group.

    `entries` has one row per (`equation`, `unknown`) pair, both bigint, with the unknown's `weight`
    and the equation's `target`. For each unknown, the result has its `solution`, the number of
    `equations` it appears in, and its `moment` (the sum of weight * target).

    The penalty is a lower bound on the eigenvalues, so stopping at a residual of `penalty` *
    `tolerance` guarantees that every solution is within `tolerance` of the exact one.
    """
    system_keys = list(system_keys)
    max_residual = penalty * tolerance
    within_limit, oversized = split_oversized(
        entries.select(*system_keys, "equation", "unknown", "weight", "target"),
        system_keys,
    )
    solved = _solve_in_tasks(within_limit, system_keys, penalty, max_residual)
    if oversized is None:
        return solved

    component_keys = [*system_keys, "component"]
    within_limit, oversized = split_oversized(
        _with_components(oversized, system_keys), component_keys
    )
    solved = solved.unionByName(
        _solve_in_tasks(within_limit, component_keys, penalty, max_residual).drop(
            "component"
        )
    )
    if oversized is None:
        return solved
    oversized = materialize(oversized.drop("component"), "entries")
    return solved.unionByName(
        _solve_by_joins(oversized, system_keys, penalty, max_residual)
    )


def _with_components(entries: DataFrame, system_keys: list[str]) -> DataFrame:
    """Label each entry with its connected component in the bipartite equation-unknown graph."""
    edges = entries.withColumns(
        {
            "a": concat_ws("/", lit("e"), *system_keys, "equation"),
            "b": concat_ws("/", lit("u"), *system_keys, "unknown"),
        }
    )
    return edges.join(connected_components(edges).toDF("a", "component"), "a").drop(
        "a", "b"
    )


def _solve_in_tasks(
    entries: DataFrame, system_keys: list[str], penalty: float, max_residual: float
) -> DataFrame:
    def solve_system(table: pa.Table) -> pa.Table:
        unknowns, col_idx = np.unique(table["unknown"].to_numpy(), return_inverse=True)
        _, row_idx = np.unique(table["equation"].to_numpy(), return_inverse=True)
        weight = table["weight"].to_numpy()
        moment = np.bincount(col_idx, weight * table["target"].to_numpy())
        diagonal = np.bincount(col_idx, weight**2) + penalty

        x = np.zeros(len(unknowns))
        r = moment
        p = moment / diagonal
        for _ in range(MAX_STEPS):
            if np.linalg.norm(r) <= max_residual * _TASK_PRECISION:
                keys = {
                    name: pa.repeat(table[name][0], len(unknowns))
                    for name in system_keys
                }
                stats = {"equations": np.bincount(col_idx), "moment": moment}
                return pa.table({**keys, "unknown": unknowns, **stats, "solution": x})
            fitted = np.bincount(row_idx, weight * p[col_idx])
            q = np.bincount(col_idx, weight * fitted[row_idx]) + penalty * p
            rho = r @ (r / diagonal)
            alpha = rho / (p @ q)
            x, r = x + alpha * p, r - alpha * q
            p = r / diagonal + (r @ (r / diagonal)) / rho * p
        raise ArithmeticError(f"no convergence within {MAX_STEPS} steps")

    schema = (
        entries.select(*system_keys, "unknown")
        .schema.add("equations", "long")
        .add("moment", "double")
        .add("solution", "double")
    )
    return entries.groupBy(*system_keys).applyInArrow(solve_system, schema)


def _solve_by_joins(
    entries: DataFrame, system_keys: list[str], penalty: float, max_residual: float
) -> DataFrame:
    """Solve oversized systems with distributed conjugate gradient.

    The state has one row per unknown: estimate x, residual r and search direction p. Entries are
    packed into bounded-length arrays, once by unknown and once by equation, so each iteration joins
    one row per array instead of one per entry. Iterations alternate between two temporary tables.
    """
    unknown_keys = [*system_keys, "unknown"]
    equation_keys = [*system_keys, "equation"]
    weight, diagonal, x, r, p, q = map(col, ("weight", "diagonal", "x", "r", "p", "q"))
    state = materialize(
        entries.groupBy(*unknown_keys).agg(
            count("*").alias("equations"),
            F.sum(weight * col("target")).alias("moment"),
            (F.sum(weight * weight) + penalty).alias("diagonal"),
        ),
        "ridge",
    ).withColumns({"x": lit(0.0), "r": col("moment"), "p": col("moment") / diagonal})

    # Successive residuals are orthogonal, so one aggregation yields both alpha and beta.
    rho = F.sum(r * r / diagonal)
    alpha = zeroifnull(try_divide(rho, F.sum(p * q)))
    next_rho = alpha * alpha * F.sum(q * q / diagonal) - alpha * F.sum(r * q / diagonal)
    beta = zeroifnull(try_divide(next_rho, rho))
    aggregates = (
        alpha.alias("alpha"),
        beta.alias("beta"),
        sqrt(F.sum(r * r)).alias("remaining"),
    )

    by_unknown = _pack_entries(entries, unknown_keys, "equation")
    by_equation = _pack_entries(entries, equation_keys, "unknown")

    def matvec(
        matrix: DataFrame,
        vector: DataFrame,
        join_keys: list[str],
        output_keys: list[str],
    ) -> DataFrame:
        joined = splittable_join(matrix, vector.toDF(*join_keys, "factor"), join_keys)
        terms = joined.select(*system_keys, "factor", inline("entries"))
        return terms.groupBy(*output_keys).agg(F.sum(weight * col("factor")).alias("q"))

    temp_path = new_temp_path(entries.sparkSession, "ridge")
    for iteration in range(MAX_STEPS):
        fitted = matvec(
            by_unknown, state.select(*unknown_keys, "p"), unknown_keys, equation_keys
        )
        with_product = state.join(
            matvec(by_equation, fitted, equation_keys, unknown_keys), unknown_keys
        )
        checkpoint = save_table(
            with_product.withColumn("q", q + penalty * p),
            temp_path,
            f"step{iteration % 2}",
        )

        # Safe to collect: one row per system, and each system has more entries than fit in a task.
        metrics = checkpoint.groupBy(*system_keys).agg(*aggregates)
        metric_rows = metrics.collect()
        if all(row.remaining <= max_residual for row in metric_rows):
            log.info(
                "%d large regressions converged in %d steps",
                len(metric_rows),
                iteration,
            )
            return checkpoint.select(
                *unknown_keys, "equations", "moment", x.alias("solution")
            )
        state = (
            checkpoint.join(
                create_local_df(entries.sparkSession, metric_rows, metrics.schema),
                system_keys,
            )
            .withColumns({"x": x + col("alpha") * p, "r": r - col("alpha") * q})
            .withColumn("p", r / diagonal + col("beta") * p)
            .select(*state.columns)
        )
    raise ArithmeticError(f"no convergence within {MAX_STEPS} steps")


def _pack_entries(
    entries: DataFrame, group_cols: list[str], index_col: str
) -> DataFrame:
    """Collect each group's `entries` into an array, splitting large groups into several arrays."""
    bucket_counts = entries.groupBy(*group_cols).agg(
        ceil(count("*") / _LIST_ENTRIES).alias("lists")
    )
    packed = (
        splittable_join(entries, bucket_counts, group_cols)
        .groupBy(*group_cols, pmod(F.hash(index_col), "lists").alias("list"))
        .agg(collect_list(struct(index_col, "weight")).alias("entries"))
    )
    return materialize(packed.drop("list"), "lists")
