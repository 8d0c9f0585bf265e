"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over integer vectors.

The inner product is not a metric, so each vector is augmented with one coordinate that lifts it onto a sphere centered
at the origin (Bachrach et al., 2014). The closer a lifted vector is to a query, the higher their inner product.
"""

import heapq
import math
from dataclasses import dataclass
from itertools import count

import numpy as np

# Pruning margin for floating-point rounding error, as a fraction of the maximum possible distance.
_DISTANCE_TOLERANCE = 1e-6


@dataclass(slots=True)
class Page:
    """A tree node. Each entry stores a row index, its distance to the page's routing object, and a covering radius.

    Leaves have radii of 0 and no ``children``.
    """

    rows: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: list["Page"]


class MetricTree:
    """A bulk-loaded M-tree with at most ``page_size`` entries per page. ``computed`` counts inner products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_size: int):
        self._ids = ids
        self._vectors = vectors
        self._page_size = page_size
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        self._sphere = float(squared_norms.max())
        lifted = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        self._root = self._load(lifted, np.arange(len(ids)), lifted[0])
        self.computed = 0

    def search(
        self, query: np.ndarray, k: int, skip_id: int | None = None
    ) -> list[tuple[int, int]]:
        """Return the top ``k`` (score, id) pairs by descending score, then ascending ID, excluding ``skip_id``.

        Pages are visited best-first by their distance lower bound. An entry's inner product is computed only if the
        triangle inequality on its stored parent distance cannot prune it.
        """
        squared_norm_sum = float(query @ query) + self._sphere
        tolerance, search_radius, top_k, tiebreaker = (
            _DISTANCE_TOLERANCE * math.sqrt(2 * squared_norm_sum),
            math.inf,
            [],
            count(),
        )
        root_distance = math.sqrt(
            max(squared_norm_sum - 2.0 * float(self._vectors[0] @ query), 0)
        )
        heap = [(0.0, next(tiebreaker), self._root, root_distance)]
        while heap and heap[0][0] <= search_radius:
            _, _, page, parent_distance = heapq.heappop(heap)
            (entries,) = np.nonzero(
                np.abs(page.parent_distances - parent_distance) - page.radii
                <= search_radius
            )
            rows = page.rows[entries]
            scores = self._vectors[rows] @ query
            self.computed += len(rows)
            if page.children:
                distances = np.sqrt(np.maximum(squared_norm_sum - 2.0 * scores, 0))
                lower_bounds = distances - page.radii[entries]
                for entry, lower_bound, distance in zip(
                    entries.tolist(), lower_bounds.tolist(), distances.tolist()
                ):
                    if lower_bound <= search_radius:
                        heapq.heappush(
                            heap,
                            (
                                lower_bound,
                                next(tiebreaker),
                                page.children[entry],
                                distance,
                            ),
                        )
                continue
            if len(top_k) == k:
                (candidate_indices,) = np.nonzero(scores >= -top_k[-1][0])
                rows = rows[candidate_indices]
                scores = scores[candidate_indices]
            if len(rows):
                candidates = zip((-scores).tolist(), self._ids[rows].tolist())
                top_k = sorted(
                    [*top_k, *(pair for pair in candidates if pair[1] != skip_id)]
                )[:k]
                if len(top_k) == k:
                    search_radius = (
                        math.sqrt(max(squared_norm_sum + 2.0 * top_k[-1][0], 0))
                        + tolerance
                    )
        return [(-neg_score, vec_id) for neg_score, vec_id in top_k]

    def _load(self, lifted: np.ndarray, rows: np.ndarray, parent: np.ndarray) -> Page:
        if len(rows) <= self._page_size:
            return Page(
                rows,
                _euclidean_distances(lifted[rows], parent),
                np.zeros(len(rows)),
                [],
            )
        clusters = [rows]
        while (
            2 * len(clusters) <= self._page_size and len(clusters[0]) > self._page_size
        ):
            clusters = [
                cluster[half]
                for cluster in clusters
                for half in _split_balanced(lifted[cluster])
            ]
        routing_rows, radii, children = [], [], []
        for cluster in clusters:
            points = lifted[cluster]
            routing_rows.append(
                cluster[_euclidean_distances(points, points.mean(axis=0)).argmin()]
            )
            radii.append(_euclidean_distances(points, lifted[routing_rows[-1]]).max())
            children.append(self._load(lifted, cluster, lifted[routing_rows[-1]]))
        return Page(
            np.array(routing_rows),
            _euclidean_distances(lifted[routing_rows], parent),
            np.array(radii),
            children,
        )


def _split_balanced(points: np.ndarray) -> list[np.ndarray]:
    """Split points into two equal-sized clusters, keeping the tree balanced even if all points are identical."""
    left_center = points[_euclidean_distances(points, points[0]).argmax()]
    right_center = points[_euclidean_distances(points, left_center).argmax()]
    for _ in range(3):
        halves = np.array_split(
            np.argsort(points @ (right_center - left_center), kind="stable"), 2
        )
        left_center, right_center = (points[half].mean(axis=0) for half in halves)
    return halves


def _euclidean_distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    differences = points - point
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))
