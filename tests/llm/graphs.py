"""Brute-force reference implementation of connected components."""

import numpy as np


def min_reachable_ids(ids: list, adjacency: np.ndarray) -> list:
    """Return the smallest non-null ID in each node's connected component, or None if it has none."""
    min_id_by_node = {}
    for start in range(len(ids)):
        if start in min_id_by_node:
            continue
        visited, frontier = {start}, [start]
        while frontier:
            frontier = list(
                set(np.flatnonzero(adjacency[frontier].any(axis=0))) - visited
            )
            visited.update(frontier)
        min_id = min(
            (ids[node] for node in visited if ids[node] is not None), default=None
        )
        min_id_by_node.update(dict.fromkeys(visited, min_id))
    return [min_id_by_node[node] for node in range(len(ids))]
