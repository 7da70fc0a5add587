"""Exact nearest-centroid search on integer points using Ball k-means (Xia et al., TPAMI 2020).

The points assigned to a centroid (a codebook entry) lie in a ball around it. A point at distance d
from its centroid can only be reassigned to a centroid within 2d of the current one, so a ball's
radius bounds its *neighbours*. Points in the *stable area* have no neighbour within their own 2d
bound and need no comparisons. The rest lie in *rings* (annuli): a point in the n-th ring has the
n nearest neighbours as candidates.

All comparisons use integer squared distances, so ties are exact and are broken by lowest index.
"""

from dataclasses import dataclass

import numpy as np

from rangebook.llm.arrays import is_run_start


@dataclass(frozen=True)
class Balls:
    """A codebook with each centroid's ``neighbours`` sorted by squared distance (``gaps``)."""

    entries: np.ndarray
    neighbours: list[np.ndarray]
    gaps: list[np.ndarray]

    @classmethod
    def around(
        cls, centroids: np.ndarray, radii: np.ndarray | float = np.inf
    ) -> "Balls":
        """Build neighbour lists. ``radii`` bound the distance from each centroid to its points."""
        neighbours, neighbour_sq_dists = [], []
        for cluster, radius in enumerate(np.broadcast_to(radii, len(centroids))):
            sq_dists = squared_norms(centroids - centroids[cluster])
            nearby = np.flatnonzero(
                (np.sqrt(sq_dists) <= 2 * radius)
                & (np.arange(len(sq_dists)) != cluster)
            )
            neighbours.append(
                nearby[np.argsort(sq_dists[nearby])].astype(
                    np.min_scalar_type(len(sq_dists))
                )
            )
            neighbour_sq_dists.append(sq_dists[neighbours[-1]])
        return cls(centroids, neighbours, neighbour_sq_dists)

    def moved_to(self, centroids: np.ndarray, max_sq_errors: np.ndarray) -> "Balls":
        """Rebuild the balls for new centroids. A radius grows by at most its centroid's drift."""
        drift = np.sqrt(squared_norms(centroids - self.entries))
        # Add 1 to allow for rounding error in the square roots.
        return Balls.around(centroids, np.sqrt(max_sq_errors) + drift + 1)

    def rings(self, sq_errors: np.ndarray, assignments: np.ndarray) -> np.ndarray:
        """Return the number of neighbours to compare each point with (0 in the stable area)."""
        rings = np.zeros(len(assignments), np.int64)
        for members in _group_indices(assignments):
            neighbour_sq_dists = self.gaps[assignments[members[0]]]
            rings[members] = np.searchsorted(
                neighbour_sq_dists, 4 * sq_errors[members], side="right"
            )
        return rings

    def reassign(
        self, points: np.ndarray, assignments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid and squared distance, given current assignments."""
        exact_dtype = _choose_exact_dtype(points, self.entries)
        rings = self.rings(
            squared_norms(points - self.entries[assignments]), assignments
        )
        nearest = assignments.astype(np.int64)
        active = np.flatnonzero(rings)
        centroids = self.entries.astype(exact_dtype)
        sq_norms = squared_norms(centroids)
        # Bucket each ball's rings by power of two, so that a bucket needs only one matrix product.
        for group in _group_indices(nearest[active] * 64 + np.frexp(rings[active])[1]):
            members = active[group]
            cluster = nearest[members[0]]
            candidates = np.sort(
                np.append(self.neighbours[cluster][: rings[members].max()], cluster)
            )
            dot_products = points[members].astype(exact_dtype) @ centroids[candidates].T
            nearest[members] = candidates[
                np.argmin(sq_norms[candidates] - 2 * dot_products, axis=1)
            ]
        return nearest, squared_norms(points - self.entries[nearest])


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _group_indices(keys: np.ndarray) -> list[np.ndarray]:
    """Return an array of indices for each distinct key."""
    order = np.argsort(keys, kind="stable")
    return np.split(order, np.flatnonzero(is_run_start(keys[order])))[1:]


def _choose_exact_dtype(points: np.ndarray, centroids: np.ndarray) -> type:
    """Return float64 (much faster to multiply) if sums stay exact, below 2^53; otherwise int64."""
    max_abs = max(
        int(np.abs(vectors).max(initial=0)) for vectors in (points, centroids)
    )
    return np.float64 if 3 * points.shape[1] * max_abs**2 < 2**53 else np.int64
