"""Brute-force reference implementation for testing operators that link rows."""

import numpy as np


def reference_connected_components(
    ids: list[int | None], adjacency: np.ndarray
) -> list[int | None]:
    """Return the smallest ID in each row's connected component, given an adjacency matrix."""
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    while not np.array_equal(
        reachable, expanded := reachable.astype(float) @ reachable.astype(float) > 0
    ):
        reachable = expanded
    return [
        min({ids[n] for n in np.flatnonzero(row)} - {None}, default=None)
        for row in reachable
    ]
