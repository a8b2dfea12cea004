"""In-memory components of a vector index: balanced centroids and a nearest-neighbour graph over them.

All vectors are L2-normalized and distances are squared Euclidean, so distance = 2 - 2 * cosine similarity.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_SPLIT_STEPS = 4
_REFINEMENT_STEPS = 2
_GRAPH_DEGREE = 24
_CELLS_PER_BATCH = 1 << 21


class ProbeConfig(NamedTuple):
    """Limits a search to the ``max_lists`` nearest posting lists within ``max_ratio`` times the nearest distance."""

    max_lists: int
    max_ratio: float


class CentroidGraph(NamedTuple):
    """A k-nearest-neighbour graph of centroids. Each also links to the next by index to guarantee connectivity."""

    list_ids: np.ndarray
    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, list_ids: np.ndarray, centroids: np.ndarray) -> "CentroidGraph":
        ring_links = np.roll(np.arange(len(centroids)), -1)
        return cls(
            list_ids,
            centroids,
            np.column_stack(
                [
                    find_nearest_centroids(centroids, centroids, _GRAPH_DEGREE)[0],
                    ring_links,
                ]
            ),
        )

    def walk(self, vector: np.ndarray, n_lists: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``n_lists`` nearest list ids found by beam search, and their distance ratios to the nearest."""
        visited = np.zeros(len(self.centroids), bool)
        beam = np.empty(0, np.int64)
        similarities = np.empty(0, np.float32)
        frontier = np.arange(0, len(visited), max(len(visited) // _GRAPH_DEGREE, 1))
        while len(frontier):
            visited[frontier] = True
            candidates = np.append(frontier, beam)
            similarities = np.append(self.centroids[frontier] @ vector, similarities)
            top_idx = np.lexsort((candidates, -similarities))[
                : max(n_lists, _GRAPH_DEGREE)
            ]
            beam = candidates[top_idx]
            similarities = similarities[top_idx]
            is_neighbour = np.zeros(len(visited), bool)
            is_neighbour[self.links[beam[top_idx < len(frontier)]]] = True
            frontier = np.flatnonzero(is_neighbour & ~visited)
        distances = np.maximum(2 - 2 * similarities[:n_lists], 1e-6)
        return self.list_ids[beam[:n_lists]], distances / distances[0]

    def select(
        self, vector: np.ndarray, probe_config: ProbeConfig, min_lists: int
    ) -> np.ndarray:
        """Return the ids of the posting lists to probe for a query vector."""
        list_ids, ratios = self.walk(vector, max(probe_config.max_lists, min_lists))
        return list_ids[
            : max(np.count_nonzero(ratios <= probe_config.max_ratio), min_lists)
        ]


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each vector's ``k`` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    indices = []
    distances = []
    for batch in np.array_split(
        vectors, len(vectors) * len(centroids) // _CELLS_PER_BATCH + 1
    ):
        distance_matrix = 2 - 2 * batch @ centroids.T
        top_idx = (
            np.argpartition(distance_matrix, k - 1, axis=1)[:, :k]
            if k > 1
            else distance_matrix.argmin(axis=1)[:, None]
        )
        top_idx = np.take_along_axis(
            top_idx,
            np.take_along_axis(distance_matrix, top_idx, 1).argsort(
                axis=1, kind="stable"
            ),
            1,
        )
        indices.append(top_idx)
        distances.append(np.take_along_axis(distance_matrix, top_idx, 1))
    return np.concatenate(indices), np.concatenate(distances)


def fit_balanced_centroids(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit centroids with balanced bisecting k-means, followed by a few refinement iterations."""
    centroids = np.array(list(_split(sample, n_centroids, np.random.default_rng(0))))
    for _ in range(_REFINEMENT_STEPS):
        np.add.at(
            centroids, find_nearest_centroids(sample, centroids, 1)[0][:, 0], sample
        )
        centroids = _l2_normalize(centroids)
    return centroids


def assign_to_lists(
    vectors: np.ndarray, centroids: np.ndarray, max_replicas: int, max_ratio: float
) -> tuple[np.ndarray, ...]:
    """Return each vector's candidate posting lists, nearest first, and a mask of those it is assigned to.

    A vector near a cluster boundary is replicated to up to ``max_replicas`` lists within ``max_ratio`` times its
    nearest distance. A list is pruned if its centroid is much closer to an already assigned centroid than to
    the vector, since a search that probes one also probes the other.
    """
    candidates, distances = find_nearest_centroids(vectors, centroids, 2 * max_replicas)
    is_assigned = distances <= max_ratio * distances[:, :1]
    is_assigned[:, 0] = True
    for rank in range(1, candidates.shape[1]):
        centroid_distances = 2 - 2 * np.einsum(
            "nkd,nd->nk",
            centroids[candidates[:, :rank]],
            centroids[candidates[:, rank]],
        )
        is_redundant = (
            is_assigned[:, :rank] & (2 * centroid_distances < distances[:, rank, None])
        ).any(axis=1)
        is_assigned[:, rank] &= ~is_redundant & (
            is_assigned[:, :rank].sum(axis=1) < max_replicas
        )
    return candidates, is_assigned


def _split(
    vectors: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    if n_centroids == 1:
        yield _l2_normalize(vectors.mean(axis=0))
        return
    split_idx = len(vectors) * (n_centroids // 2) // n_centroids
    axis = np.subtract(*rng.choice(vectors, 2, replace=False))
    for _ in range(_SPLIT_STEPS):
        order = np.argsort(vectors @ axis)
        lower = vectors[order[:split_idx]]
        upper = vectors[order[split_idx:]]
        axis = upper.mean(axis=0) - lower.mean(axis=0)
    yield from _split(lower, n_centroids // 2, rng)
    yield from _split(upper, n_centroids - n_centroids // 2, rng)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)
