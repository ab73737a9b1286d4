"""Brute-force reference implementations of the graph algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable
from itertools import permutations

import numpy as np


def connected_components(
    nodes: Iterable[int], groups: Iterable[Collection[int]]
) -> dict[int, set[int]]:
    """Map each node to its connected component, treating all members of a group as connected."""
    components = {node: {node} for node in nodes}
    for group in groups:
        merged = set().union(*(components[node] for node in group))
        components.update(dict.fromkeys(merged, merged))
    return components


def count_shared_groups(groups: Iterable[Collection[int]]) -> dict[int, Counter]:
    """Count the groups each node shares with each of its neighbors. Isolated nodes are omitted."""
    weights: dict[int, Counter] = defaultdict(Counter)
    for group in groups:
        for node, neighbor in permutations(group, 2):
            weights[node][neighbor] += 1
    return weights


def weighted_pagerank(weights: dict[int, Counter]) -> dict[int, float]:
    """Compute weighted PageRank, scaled to a mean of 1, by solving the linear system directly."""
    transition_matrix = np.array(
        [
            [weights[src][dst] / weights[src].total() for src in weights]
            for dst in weights
        ]
    )
    return dict(
        zip(
            weights,
            np.linalg.solve(
                np.eye(len(weights)) - 0.85 * transition_matrix,
                np.full(len(weights), 0.15),
            ),
        )
    )
