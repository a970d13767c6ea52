"""Exact nearest-neighbor search using LAESA to reduce the number of distance evaluations.

Based on Micó, Oncina and Vidal (1994). By the triangle inequality, the distance between a subvector
and a codebook entry is at least the difference of their distances to any pivot. Entries are visited
in order of that lower bound, and the search stops once the next bound exceeds the best distance.

Point arrays have shape (row, subspace, component). Lower bounds are conservative floating-point
values, while the final comparisons use exact integer distances.
"""

from typing import NamedTuple

import numpy as np

# Well above the relative error of float32 pivot distances and their differences.
_TOLERANCE = np.float32(1e-6)


class NearestResult(NamedTuple):
    """Nearest entry and squared distance per subvector, plus the number of distance evaluations."""

    entries: np.ndarray
    distances: np.ndarray
    evaluations: int


def choose_pivots(points: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots for each subspace by farthest-first traversal."""
    subspaces = np.arange(points.shape[1])
    min_distances = compute_pivot_distances(points, points[:1])[..., 0]
    pivots = []
    for _ in range(n_pivots):
        pivots.append(points[min_distances.argmax(axis=0), subspaces])
        min_distances = compute_pivot_distances(points, np.stack(pivots)).min(axis=2)
    return np.stack(pivots)


def compute_pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distances to the pivots, with shape (row, subspace, pivot)."""
    points, pivots = upcast_to_avoid_overflow(points, pivots)
    squared = np.stack([_squared_distances(points, pivot) for pivot in pivots], axis=2)
    return np.sqrt(squared.astype(np.float64)).astype(np.float32)


def find_nearest_entries(
    subvectors: np.ndarray,
    pivot_dists: np.ndarray,
    entries: np.ndarray,
    entry_pivot_dists: np.ndarray,
) -> NearestResult:
    """Find each subvector's nearest entry in its subspace, breaking ties by lowest index."""
    n_rows, n_subspaces, dim = subvectors.shape
    bounds = _compute_lower_bounds(pivot_dists, entry_pivot_dists).reshape(
        -1, len(entries)
    )
    subvectors, entries = upcast_to_avoid_overflow(subvectors.reshape(-1, dim), entries)
    nearest = np.zeros(len(subvectors), np.int64)
    distances = np.zeros(len(subvectors), subvectors.dtype)
    radii = np.full(len(subvectors), np.finfo(np.float64).max)
    active = np.arange(len(subvectors))
    evaluations = 0
    while len(active):
        candidates = bounds[active].argmin(axis=1)
        within_radius = bounds[active, candidates] <= radii[active]
        active = active[within_radius]
        candidates = candidates[within_radius]
        bounds[active, candidates] = np.inf
        new_dists = _squared_distances(
            subvectors[active], entries[candidates, active % n_subspaces]
        )
        best_dists = distances[active]
        is_first = evaluations == 0
        is_better = (
            is_first
            | (new_dists < best_dists)
            | ((new_dists == best_dists) & (candidates < nearest[active]))
        )
        improved = active[is_better]
        nearest[improved], distances[improved] = (
            candidates[is_better],
            new_dists[is_better],
        )
        radii[improved] = np.sqrt(new_dists[is_better].astype(np.float64))
        evaluations += len(active)
    return NearestResult(
        nearest.reshape(n_rows, n_subspaces),
        distances.reshape(n_rows, n_subspaces),
        evaluations,
    )


def upcast_to_avoid_overflow(*arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cast to Python integers if the squared distance between two vectors could overflow int64."""
    max_abs = max(
        max(int(arr.max(initial=0)), -int(arr.min(initial=0))) for arr in arrays
    )
    n_components = max(int(np.prod(arr.shape[1:])) for arr in arrays)
    if n_components * (2 * max_abs) ** 2 < 2**63:
        return arrays
    return tuple(arr.astype(object) for arr in arrays)


def _compute_lower_bounds(
    pivot_dists: np.ndarray, entry_pivot_dists: np.ndarray
) -> np.ndarray:
    """Return lower bounds on the distances, with shape (row, subspace, entry)."""
    bounds = np.zeros((*pivot_dists.shape[:2], len(entry_pivot_dists)), np.float32)
    for pivot, entry_dists in enumerate(np.ascontiguousarray(entry_pivot_dists.T)):
        np.maximum(
            bounds, np.abs(pivot_dists[..., pivot, None] - entry_dists), out=bounds
        )
    bounds -= _TOLERANCE * (
        pivot_dists.max(axis=2)[..., None] + entry_pivot_dists.max(axis=2).T
    )
    return bounds


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    diff = left - right
    return np.einsum("...i,...i->...", diff, diff)
