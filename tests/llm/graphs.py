"""Brute-force reference implementation of node degrees and connected components."""

from collections.abc import Callable
from itertools import combinations


def summarize_components(
    ids: list, has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each node's ID, its degree and the minimum non-null ID in its connected component."""
    components = [{node} for node in range(len(ids))]
    degrees = [0] * len(ids)
    for a, b in combinations(range(len(ids)), 2):
        if has_edge(a, b):
            degrees[a] += 1
            degrees[b] += 1
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for node in merged:
                    components[node] = merged
    min_ids = [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
    return list(zip(ids, degrees, min_ids))
