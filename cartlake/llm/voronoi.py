"""Geometry for exact vector search: pivots, Voronoi cells and per-cell search radii.

Data vectors are mapped onto the unit sphere by adding one coordinate, and queries are normalized.
Maximizing the inner product then equals minimizing distance, so the triangle inequality applies.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.arrays import expand_groups

# Well above the rounding error of a distance on the unit sphere, so bounds stay conservative.
_DISTANCE_TOLERANCE = 1e-5
_KMEANS_ITERATIONS = 5


def to_dense_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer vectors to a matrix with one zero-padded row per vector."""
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[expand_groups(pc.list_value_length(vectors).to_numpy())] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


@dataclass(frozen=True)
class SphereProjection:
    """Maps `width`-dimensional vectors onto the unit sphere, for data norms up to `max_norm`."""

    width: int
    max_norm: float

    def data_points(self, vectors: pa.Array) -> np.ndarray:
        """Scale data vectors uniformly and add a coordinate that gives them unit length."""
        points = to_dense_matrix(vectors, self.width + 1) / max(self.max_norm, 1)
        points[:, -1] = np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))
        return points

    def query_points(self, vectors: pa.Array) -> np.ndarray:
        """L2-normalize query vectors, which preserves their rankings. Zero vectors stay zero."""
        points = to_dense_matrix(vectors, self.width + 1).astype(float)
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class CellSummary:
    """The point count and radius (maximum distance to the pivot) of each Voronoi cell."""

    counts: np.ndarray
    radii: np.ndarray


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distances between points and pivots."""
    squared_norms = np.square(points).sum(axis=1)[:, None] + np.square(pivots).sum(
        axis=1
    )
    return np.sqrt(np.maximum(squared_norms - 2 * points @ pivots.T, 0))


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Pick pivots with a few k-means iterations, seeded by a shuffled sample's first points."""
    pivots = sample[:n_pivots].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = distances(sample, pivots).argmin(axis=1)
        for cell_id in np.unique(assignments):
            pivots[cell_id] = sample[assignments == cell_id].mean(axis=0)
    return pivots


def compute_search_radii(
    pivots: np.ndarray,
    queries: CellSummary,
    cell_ids: np.ndarray,
    point_dists: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a radius around each pivot that covers the `k` nearest neighbours of its queries.

    Some data points are known to lie at `point_dists` from the pivots of `cell_ids`. That bounds
    the distance r from a pivot to its k-th nearest point. A query within u of the pivot then has k
    points within u + r, so its nearest neighbours are within 2 u + r of the pivot.
    """
    if len(cell_ids) < k:
        return np.full(len(pivots), np.inf)
    pivot_dists = distances(pivots, pivots)
    kth_nearest = np.array(
        [np.partition(row[cell_ids] + point_dists, k - 1)[k - 1] for row in pivot_dists]
    )
    return 2 * queries.radii + kth_nearest + _DISTANCE_TOLERANCE


def order_cells_by_proximity(pivots: np.ndarray, cell_ids: np.ndarray) -> np.ndarray:
    """Order cells by greedy nearest-neighbour traversal, since nearby cells need similar data."""
    pivot_dists = distances(pivots[cell_ids], pivots[cell_ids])
    order = [0]
    for _ in cell_ids[1:]:
        pivot_dists[:, order[-1]] = np.inf
        order.append(pivot_dists[order[-1]].argmin())
    return cell_ids[order]
