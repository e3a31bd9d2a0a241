"""Top-k inner product search over annuli (rings of vectors around pivots), pruned by the triangle inequality."""

from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min + 1
"""Sentinel for an empty top-k slot, lower than any real score."""

# Bounds are padded by this fraction of the squared norms involved to allow for floating-point error.
_BOUND_TOLERANCE = 1e-6
_FLOAT64_EXACT_INT_LIMIT = 2**52


class Annuli(NamedTuple):
    """Per-ring metadata: ``pivot`` index, ``inner`` and ``outer`` radii, and maximum vector ``norm``."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    norm: np.ndarray


def norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each row."""
    return np.linalg.norm(vectors.astype(float), axis=1)


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances between vectors and pivots."""
    squared_distances = (
        norms(vectors)[:, None] ** 2
        - 2 * vectors.astype(float) @ pivots.T
        + norms(pivots) ** 2
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def score_bounds(queries: np.ndarray, pivots: np.ndarray, rings: Annuli) -> np.ndarray:
    """Compute an upper bound on the inner product for each query and ring.

    By the triangle inequality, ``|q - x|`` is at least the difference between their distances to the pivot,
    and ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``. Two other bounds are tighter when norms vary widely: the query's
    inner product with the pivot plus ``|q|`` times the outer radius, and ``|q| |x|`` (Cauchy-Schwarz).
    """
    centres = pivots[rings.pivot]
    query_norms = norms(queries)[:, None]
    pivot_distances = distances(queries, centres)
    min_distances = np.maximum(
        0, np.maximum(rings.inner - pivot_distances, pivot_distances - rings.outer)
    )
    distance_bound = (query_norms**2 + rings.norm**2 - min_distances**2) / 2
    norm_bound = np.minimum(
        queries.astype(float) @ centres.T + query_norms * rings.outer,
        query_norms * rings.norm,
    )
    return (
        np.minimum(distance_bound, norm_bound)
        + _BOUND_TOLERANCE * (query_norms + rings.norm + norms(centres)) ** 2
    )


class Shard:
    """Integer vectors sorted by pivot and distance, and split into rings of at most ``ring_rows`` vectors."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        pivot: np.ndarray,
        distance: np.ndarray,
        ring_rows: int,
    ):
        order = np.lexsort((ids, distance, pivot))
        self._ids = ids[order]
        self._vectors = vectors[order]
        pivot = pivot[order]
        distance = distance[order]
        self._starts = np.flatnonzero(
            (np.arange(len(ids)) - np.searchsorted(pivot, pivot)) % ring_rows == 0
        )
        self._ends = np.append(self._starts[1:], len(ids))
        max_norms = np.maximum.reduceat(norms(self._vectors), self._starts)
        self.rings = Annuli(
            pivot[self._starts],
            distance[self._starts],
            distance[self._ends - 1],
            max_norms,
        )
        self.compared = 0
        """Number of inner products computed across all searches."""

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        pivots: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` ids and scores at or above its threshold, padded with :data:`NO_SCORE`.

        Each query scans rings in descending order of upper bound, stopping once the bound is below its ``k``-th score.
        Each round covers twice as many rings as the last, and its queries share one matrix product per ring.
        """
        bounds = score_bounds(queries, pivots, self.rings)
        scan_rounds = np.log2(
            np.argsort(np.argsort(-bounds, axis=1), axis=1) + 1
        ).astype(int)
        dtype = (
            float
            if norms(queries).max() * self.rings.norm.max() < _FLOAT64_EXACT_INT_LIMIT
            else np.int64
        )
        queries = queries.astype(dtype)
        thresholds = thresholds.copy()
        best_ids = np.zeros((len(queries), k), np.int64)
        best_scores = np.full((len(queries), k), NO_SCORE)

        for scan_round in range(scan_rounds.max() + 1):
            should_scan = (scan_rounds == scan_round) & (bounds >= thresholds[:, None])
            for ring in np.flatnonzero(should_scan.any(axis=0)):
                query_idx = np.flatnonzero(should_scan[:, ring])
                span = slice(self._starts[ring], self._ends[ring])
                scores = (
                    queries[query_idx] @ self._vectors[span].astype(dtype).T
                ).astype(np.int64)
                self.compared += scores.size
                scores[
                    (scores < thresholds[query_idx, None])
                    | (query_ids[query_idx, None] == self._ids[span])
                ] = NO_SCORE
                has_candidates = (scores > NO_SCORE).any(axis=1)
                query_idx, scores = query_idx[has_candidates], scores[has_candidates]

                ids = np.hstack(
                    [
                        best_ids[query_idx],
                        np.broadcast_to(self._ids[span], scores.shape),
                    ]
                )
                scores = np.hstack([best_scores[query_idx], scores])
                top_k = np.lexsort((ids, -scores))[:, :k]
                best_ids[query_idx], best_scores[query_idx] = (
                    np.take_along_axis(arr, top_k, 1) for arr in (ids, scores)
                )
                thresholds[query_idx] = np.maximum(
                    thresholds[query_idx], best_scores[query_idx, -1]
                )
        return best_ids, best_scores
