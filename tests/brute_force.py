"""In-memory reference implementations for verifying the distributed algorithms."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def components(edges: Iterable[tuple]) -> list[list]:
    groups: list[set] = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(map(sorted, groups))


def find_nearest_sources(edges: Iterable[tuple], sources: dict) -> dict:
    """Map each vertex to (distance, nearest source) by BFS, or (None, None) if unreachable."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    nearest = {vertex: (0, source) for vertex, source in sources.items()}
    queue = sorted(sources, key=sources.get)
    for vertex in queue:
        for neighbour in neighbours[vertex] - nearest.keys():
            nearest[neighbour] = (nearest[vertex][0] + 1, nearest[vertex][1])
            queue.append(neighbour)
    return {vertex: nearest.get(vertex, (None, None)) for vertex in neighbours}


def ridge(entries: Iterable[tuple], penalty: float) -> dict[tuple, float]:
    """Solve a ridge regression per system and return coefficients keyed by (system, variable).

    Each entry is a (system, equation, variable, weight, target) tuple.
    """
    systems = defaultdict(list)
    for system, *entry in entries:
        systems[system].append(entry)
    solutions = {}
    for system, rows in systems.items():
        equations, variables, weights, targets = zip(*rows, strict=True)
        _, first_idx, row_idx = np.unique(
            equations, return_index=True, return_inverse=True
        )
        variable_ids, col_idx = np.unique(variables, return_inverse=True)
        matrix = np.zeros((len(first_idx), len(variable_ids)))
        matrix[row_idx, col_idx] = weights
        normal_matrix = matrix.T @ matrix + penalty * np.eye(len(variable_ids))
        coefs = np.linalg.solve(normal_matrix, matrix.T @ np.array(targets)[first_idx])
        solutions |= {
            (system, int(variable_id)): float(coef)
            for variable_id, coef in zip(variable_ids, coefs)
        }
    return solutions
