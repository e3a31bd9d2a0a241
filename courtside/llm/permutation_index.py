"""Approximate maximum inner product search using a pivot permutation index."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.tables import iter_slices
from courtside.llm.vectors import (
    as_matrix,
    top_k_per_query,
    sample_matrix,
    search_shards,
)
from courtside.session import materialize_with_metrics, store

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Candidates reranked per requested neighbour in the first round.
_INITIAL_RERANK_DEPTH = 8
# Base priority, so a vector far from the centre can rank early even if it shares no pivot with the query.
_MIN_PRIORITY = 0.2


@dataclass(frozen=True)
class PermutationIndex:
    """``entries`` holds each vector's ``shard``, ``id``, ``vector`` and ``permutation`` (its nearest pivots in order).

    ``pivots`` are unit directions from ``centre``. Translating all vectors by the same offset preserves every
    query's ranking, and directions from the centre are more discriminative than directions from the origin.
    """

    entries: DataFrame
    shards: int
    centre: np.ndarray
    pivots: np.ndarray


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each vector's ``count`` nearest pivots by angle, nearest first."""
    neg_scores = -(vectors @ pivots.T)
    nearest = np.argpartition(neg_scores, min(count, len(pivots)) - 1, axis=1)[
        :, :count
    ]
    return np.take_along_axis(
        nearest, np.take_along_axis(neg_scores, nearest, 1).argsort(1, kind="stable"), 1
    )


class InvertedFiles:
    """Posting lists for one shard, mapping each pivot to the vectors that list it and its rank in each permutation."""

    def __init__(self, permutations: np.ndarray, num_pivots: int):
        self._members, self._length = permutations.shape
        self._sizes = np.bincount(permutations.ravel(), minlength=num_pivots)
        row_indices, positions = np.divmod(
            np.argsort(permutations.ravel(), kind="stable"), self._length
        )
        offsets = np.cumsum(self._sizes)[:-1]
        self._posted = np.split(row_indices, offsets)
        self._positions = np.split(positions.astype(np.int32), offsets)

    def footrule(self, permutation: np.ndarray) -> tuple[np.ndarray, int]:
        """Return each vector's Spearman footrule distance to a query ``permutation``, and the maximum possible.

        A pivot missing from either permutation is ranked just past the end of the query's, which must be at least
        as long as the indexed ones. Only the posting lists of the query's pivots are read.
        """
        missing_rank = len(permutation)
        pivots = permutation.tolist()
        row_indices = np.concatenate([self._posted[pivot] for pivot in pivots])
        entry_ranks = np.concatenate([self._positions[pivot] for pivot in pivots])
        query_ranks = np.repeat(
            np.arange(missing_rank, dtype=np.int32), self._sizes[permutation]
        )
        max_distance = sum(range(missing_rank + 1)) + sum(
            range(missing_rank, missing_rank - self._length, -1)
        )
        return (
            max_distance
            - 2
            * np.bincount(
                row_indices,
                missing_rank - np.maximum(query_ranks, entry_ranks),
                self._members,
            ),
            max_distance,
        )


def _rank_candidates(
    distances: np.ndarray, max_distance: int, radii: np.ndarray
) -> np.ndarray:
    """Rank vectors by footrule distance, boosting those far from the centre since their inner products are larger."""
    similarity = max_distance - distances
    priority = radii * (
        _MIN_PRIORITY + np.sqrt(similarity / max(1, similarity.max())) / 2
    )
    # Use 16-bit keys so the sort runs in linear time.
    return np.argsort(
        ((1 - priority) * np.iinfo(np.uint16).max).astype(np.uint16), kind="stable"
    )


def _max_neighbours_per_shard(k: int, num_shards: int) -> int:
    """Estimate an upper bound on top-``k`` neighbours per random shard: the mean plus three standard deviations."""
    return min(k, math.ceil(k / num_shards + 3 * math.sqrt(k / num_shards)))


def _rerank(
    query: np.ndarray, vectors: np.ndarray, candidates: np.ndarray, k: int, shard_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` candidates and scores, doubling the rerank depth until the top ``shard_k`` are stable."""
    top_indices = candidates[:0]
    scores = np.zeros(0)
    num_scored = 0
    while num_scored < len(candidates):
        batch = candidates[num_scored : max(2 * num_scored, _INITIAL_RERANK_DEPTH * k)]
        # Unlike matmul, einsum gives identical vectors exactly equal scores.
        batch_scores = np.einsum("ij,j->i", vectors[batch], query)
        eligible = batch_scores >= scores[-1] if len(scores) == k else slice(None)
        pool = np.append(top_indices, batch[eligible])
        pool_scores = np.append(scores, batch_scores[eligible])
        selected = np.lexsort((pool, -pool_scores))[:k]
        has_converged = selected[:shard_k].max() < len(top_indices)
        top_indices = pool[selected]
        scores = pool_scores[selected]
        num_scored = num_scored + len(batch)
        if has_converged:
            break
    return top_indices, scores


def _drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.exists("vector", lambda x: x != 0))


def build_index(
    vectors: DataFrame,
    *,
    max_pivots: int = 2048,
    pivots_per_vector: int = 32,
    shard_rows: int = 8192,
) -> PermutationIndex:
    """Index the non-zero rows of ``vectors``, the output of :func:`filter_valid_vectors`.

    At most ``max_pivots`` vectors are sampled as pivots, and each vector is indexed under its nearest
    ``pivots_per_vector``. Vectors are hash-partitioned by id into shards of about ``shard_rows`` rows, each with
    its own posting lists, so neither a hot pivot nor heavily duplicated vectors can overload a task.
    """
    vectors, metrics = materialize_with_metrics(
        _drop_zero_vectors(vectors), rows=F.count("*"), width=F.max(F.size("vector"))
    )
    dimensions = metrics["width"] or 1
    num_shards = max(1, math.ceil(metrics["rows"] / shard_rows))
    sample = sample_matrix(vectors, metrics["rows"], max_pivots, dimensions)
    sample = np.unique(sample, axis=0) if len(sample) else np.zeros((1, dimensions))
    centre = sample.mean(axis=0)
    radii = np.linalg.norm(sample - centre, axis=1, keepdims=True)
    pivots = (sample - centre) / np.where(radii > 0, radii, 1)

    def add_permutations(batches):
        for batch in iter_slices(batches):
            nearest = nearest_pivots(
                as_matrix(batch["vector"], dimensions) - centre,
                pivots,
                pivots_per_vector,
            )
            yield batch.append_column(
                "permutation",
                pa.array(list(nearest.astype(np.int32)), pa.list_(pa.int32())),
            )

    entries = vectors.mapInArrow(
        add_permutations,
        f"id long, vector {dict(vectors.dtypes)['vector']}, permutation array<int>",
    )
    entries = entries.withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.lit(num_shards)).cast("int")
    )
    return PermutationIndex(
        store(entries, "permutation-index"), num_shards, centre, pivots
    )


def search(
    index: PermutationIndex, queries: DataFrame, k: int, *, probed_pivots: int = 128
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product: ``query_id``, ``rank``, ``vec_id``, exact ``score``.

    In each shard, a query reads the posting lists of its ``probed_pivots`` nearest pivots and ranks candidates by
    footrule distance. They are reranked in that order until the shard's likely share of the top ``k`` stops
    improving. With more shards that share is smaller, so fewer candidates are scored per shard.

    ``queries`` must come from :func:`filter_valid_vectors`. Zero vectors produce no rows, and a query never matches
    its own id. If there are fewer than ``k`` candidates, all are returned (no rows if there are none). Ties are
    broken by ascending id, and shorter vectors are zero-padded.
    """
    centre = index.centre
    pivots = index.pivots
    shard_k = _max_neighbours_per_shard(k, index.shards)

    def search_shard(entries: pa.Table, query_block: pa.Table) -> pa.Table:
        entries = entries.sort_by("id")
        ids = entries["id"].to_numpy()
        vectors = as_matrix(entries["vector"], len(centre))
        pivots_per_vector = len(entries["permutation"][0])
        postings = InvertedFiles(
            as_matrix(entries["permutation"], pivots_per_vector), len(pivots)
        )
        radii = np.linalg.norm(vectors - centre, axis=1)
        radii /= radii.max() or 1

        results = []
        for batch in iter_slices(query_block.to_batches()):
            query_vectors = as_matrix(batch["vector"], len(centre))
            permutations = nearest_pivots(
                query_vectors, pivots, max(probed_pivots, pivots_per_vector)
            )
            for query_id, query, permutation in zip(
                batch["id"].to_pylist(), query_vectors, permutations
            ):
                candidates = _rank_candidates(*postings.footrule(permutation), radii)
                top_indices, scores = _rerank(
                    query, vectors, candidates[ids[candidates] != query_id], k, shard_k
                )
                results.append(
                    (np.full(len(top_indices), query_id), ids[top_indices], scores)
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
        )

    queries, metrics = materialize_with_metrics(
        _drop_zero_vectors(queries), rows=F.count("*")
    )
    shard_queries = queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(index.shards - 1)))
    )
    return top_k_per_query(
        search_shards(
            index.entries, shard_queries, metrics["rows"], search_shard, _RESULT_SCHEMA
        ),
        k,
    )
