"""Locality-sensitive hashing of unit vectors on the E8 lattice (after Jegou et al., 2008).

Each hash table randomly projects a vector onto a few eight-dimensional blocks and decodes each
block to its nearest E8 point. E8 cells are much closer to spherical than those of a grid. Together,
those points identify the vector's *home* cell. Its *probes* are the neighbouring cells with the
nearest boundaries.
"""

from dataclasses import dataclass
from functools import cache
from itertools import combinations, product

import numpy as np

from shelfmargin.llm.base.texts import mix64

# Vectors and projections are quantized to these step sizes so that their dot products are exact.
# A vector's cells therefore don't depend on the batch or the machine that computes them.
_VECTOR_GRAIN = 2.0**-20
_PROJECTION_GRAIN = 2.0**-12


@dataclass(frozen=True)
class LatticeTables:
    """Parameters of the LSH index.

    The defaults give 99% recall at a cosine similarity of 0.95 and nearly 100% above it, while
    unrelated vectors collide with a probability of about one in a million per table. More
    ``blocks`` or a smaller ``cell_width`` reduce false positives; more ``tables`` or ``probes``
    recover the lost recall.
    """

    tables: int = 16
    blocks: int = 3
    probes: int = 3
    cell_width: float = 2.2
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return one row per unit vector: the hash of its home cell, then the hash of each probe."""
        projection, shift, weights = _generate_table_params(
            self, table, unit_vectors.shape[1]
        )
        points = (_quantize(unit_vectors, _VECTOR_GRAIN) @ projection + shift).reshape(
            -1, 8
        )
        lattice_points = nearest_e8(points)
        # The larger the residual's projection onto a root, the nearer that neighbour's boundary.
        probe_scores = ((points - lattice_points) @ roots().T).reshape(
            len(unit_vectors), -1
        )
        root_hash_deltas = (
            _to_integer_coordinates(roots()) @ weights[1:].reshape(-1, 8).T
        ).T.ravel()
        cell_hashes = np.empty((len(unit_vectors), 1 + self.probes), np.uint64)
        cell_hashes[:, 0] = (
            _to_integer_coordinates(lattice_points).reshape(len(unit_vectors), -1)
            @ weights[1:]
            + weights[0]
        )
        for probe in range(1, 1 + self.probes):
            nearest = probe_scores.argmax(axis=1)
            cell_hashes[:, probe] = cell_hashes[:, 0] + root_hash_deltas[nearest]
            probe_scores[np.arange(len(unit_vectors)), nearest] = -np.inf
        return mix64(cell_hashes).view(np.int64)


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row, using the Conway and Sloane (1982) decoder."""
    integer_points = _nearest_d8(points)
    half_integer_points = _nearest_d8(points - 0.5) + 0.5
    integer_is_nearer = ((points - integer_points) ** 2).sum(axis=1) <= (
        (points - half_integer_points) ** 2
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integer_points, half_integer_points)


@cache
def roots() -> np.ndarray:
    """Return the 240 shortest vectors of E8, which are the offsets from a cell to its neighbours."""
    axes = np.eye(8)
    signs = list(product((1, -1), repeat=2))
    integer_roots = [
        sign_i * axis_i + sign_j * axis_j
        for axis_i, axis_j in combinations(axes, 2)
        for sign_i, sign_j in signs
    ]
    half_integer_roots = [
        point for point in product((0.5, -0.5), repeat=8) if sum(point) % 2 == 0
    ]
    return np.array([*integer_roots, *half_integer_roots])


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Return the nearest integer point with an even coordinate sum.

    If rounding gives an odd sum, the coordinate with the largest error is rounded the other way.
    """
    rounded = np.rint(points)
    errors = points - rounded
    rows = np.arange(len(points))
    max_error_dims = np.abs(errors).argmax(axis=1)
    rounded[rows, max_error_dims] += (
        rounded.sum(axis=1) % 2 * np.where(errors[rows, max_error_dims] < 0, -1, 1)
    )
    return rounded


@cache
def _generate_table_params(
    index: LatticeTables, table: int, dimensions: int
) -> tuple[np.ndarray, ...]:
    """Generate a table's projection (built from orthogonal directions), shift and hash weights."""
    rng = np.random.default_rng([index.seed, table, dimensions])
    projected_dims = 8 * index.blocks
    bases = [
        np.linalg.qr(rng.normal(size=(dimensions, min(dimensions, projected_dims))))[0]
        for _ in range(0, projected_dims, dimensions)
    ]
    projection = (
        np.hstack(bases)[:, :projected_dims] * np.sqrt(dimensions) / index.cell_width
    )
    shift = _quantize(rng.uniform(0, 2, projected_dims), _VECTOR_GRAIN)
    weights = rng.integers(0, 2**64, 1 + projected_dims, np.uint64)
    return _quantize(projection, _PROJECTION_GRAIN), shift, weights


def _quantize(values: np.ndarray, step: float) -> np.ndarray:
    return np.rint(values / step) * step


def _to_integer_coordinates(points: np.ndarray) -> np.ndarray:
    return (2 * points).astype(np.int64).view(np.uint64)
