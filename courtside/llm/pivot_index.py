"""Exact maximum inner product search over integer vectors, using an index keyed by nearest pivot and distance."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.annuli import NO_SCORE, Annuli, Shard, distances, norms, score_bounds
from courtside.llm.tables import iter_slices
from courtside.llm.vectors import (
    as_matrix,
    top_k_per_query,
    sample_matrix,
    search_shards,
)
from courtside.session import materialize, materialize_with_metrics, store

_FOUND = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()})
_QUERY = {
    "id": pa.int64(),
    "vector": pa.list_(pa.int64()),
    "floor": pa.int64(),
    "home": pa.int32(),
}
_ROUTES = pa.schema({**_QUERY, "shard": pa.int32(), "cost": pa.float64()})

_SHARDS_PER_PAGE = 4096
_ROWS_PER_PIVOT = 512
_CLUSTERING_STEPS = 5
_QUERIES_AT_ONCE = 2048


@dataclass(frozen=True)
class PivotIndex:
    """``entries`` holds each ``id`` and ``vector`` with its index key (``pivot``, ``distance``) and ``shard``.

    Each shard covers one key range. ``directory`` stores the ring that bounds the vectors of each shard and pivot.
    """

    entries: DataFrame
    directory: DataFrame
    last_shard: int
    pivots: np.ndarray


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantize each vector component ``x`` to the integer ``floor(scale * x)``.

    Vectors whose squared norm could overflow a 64-bit integer are dropped, since their scores are undefined.
    """
    vectors = vectors.withColumn("vector", F.col("vector").cast("array<double>"))
    squared_norm_bound = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + (F.abs(x) * scale + 1) ** 2
    )
    quantized = F.transform("vector", lambda x: F.floor(x * scale))
    return vectors.filter(squared_norm_bound < 2.0**63 * (1 - 1e-9)).withColumn(
        "vector", quantized
    )


def _choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Return k-means centroids of the sample, which give narrower rings than sampled vectors would."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = np.unique(sample[:max_pivots], axis=0)
    for _ in range(_CLUSTERING_STEPS):
        batches = np.array_split(sample, math.ceil(len(sample) / _QUERIES_AT_ONCE))
        nearest = np.concatenate(
            [distances(batch, pivots).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(pivots)
        sizes = np.bincount(nearest, minlength=len(pivots))
        np.add.at(sums, nearest, sample)
        pivots = sums[sizes > 0] / sizes[sizes > 0, None]
    return pivots


def build_index(
    vectors: DataFrame,
    *,
    max_pivots: int = 2048,
    sample_rows: int = 16_384,
    shard_rows: int = 8192,
) -> PivotIndex:
    """Index every row of ``vectors``, the output of :func:`quantize`.

    At most ``max_pivots`` pivots are fitted on a sample of at most ``sample_rows`` vectors. Entries are
    range-partitioned by key into shards of about ``shard_rows`` rows. The id is the tiebreaker, so a hot pivot or
    heavily duplicated vectors span several shards instead of skewing one.
    """
    vectors, metrics = materialize_with_metrics(
        vectors, rows=F.count("*"), width=F.max(F.size("vector"))
    )
    num_rows = metrics["rows"]
    dimensions = metrics["width"] or 1
    sample = sample_matrix(vectors, num_rows, sample_rows, dimensions)
    pivots = _choose_pivots(
        sample, min(max_pivots, math.ceil(num_rows / _ROWS_PER_PIVOT))
    )

    def add_keys(batches):
        for batch in iter_slices(batches):
            matrix = as_matrix(batch["vector"], dimensions)
            nearest = distances(matrix, pivots).argmin(axis=1)
            keys = [
                nearest.astype(np.int32),
                norms(matrix - pivots[nearest]),
                norms(matrix),
            ]
            yield pa.record_batch(
                [*batch.columns, *keys], ["id", "vector", "pivot", "distance", "norm"]
            )

    keyed = vectors.mapInArrow(
        add_keys, "id long, vector array<long>, pivot int, distance double, norm double"
    )
    partitioned = keyed.repartitionByRange(
        max(1, math.ceil(num_rows / shard_rows)), "pivot", "distance", "id"
    )
    entries = store(
        partitioned.withColumn("shard", F.spark_partition_id()), "pivot-index"
    )
    directory = entries.groupBy("shard", "pivot").agg(
        F.min("distance").alias("inner"),
        F.max("distance").alias("outer"),
        F.max("norm").alias("norm"),
    )
    directory, metrics = materialize_with_metrics(directory, last=F.max("shard"))
    return PivotIndex(entries, directory, metrics["last"] or 0, pivots)


def _route_queries(
    index: PivotIndex,
    queries: DataFrame,
    num_queries: int,
    cost_fn: Callable[[np.ndarray, np.ndarray, np.ndarray, Annuli], np.ndarray],
) -> DataFrame:
    """Replicate each query to every ``shard`` with a ring where ``cost_fn(vectors, thresholds, pivots, rings)`` is finite.

    The directory grows with the index, so it is read in pages rather than broadcast.
    """
    pivots = index.pivots

    def route_page(page: pa.Table, query_block: pa.Table) -> pa.Table:
        page = page.sort_by("target")
        rings = Annuli(*(page[name].to_numpy() for name in Annuli._fields))
        shard_ids, offsets = np.unique(page["target"].to_numpy(), return_index=True)
        routes = []
        for batch in iter_slices(query_block.select(list(_QUERY)).to_batches()):
            ring_costs = cost_fn(
                as_matrix(batch["vector"], pivots.shape[1]),
                batch["floor"].to_numpy(),
                pivots,
                rings,
            )
            shard_costs = np.minimum.reduceat(ring_costs, offsets, axis=1)
            query_idx, shard_idx = np.nonzero(np.isfinite(shard_costs))
            columns = [
                *batch.take(query_idx).columns,
                shard_ids[shard_idx],
                shard_costs[query_idx, shard_idx],
            ]
            routes.append(pa.record_batch(columns, schema=_ROUTES))
        return pa.Table.from_batches(routes)

    page_number = (F.col("shard") / _SHARDS_PER_PAGE).cast("int")
    pages = index.directory.withColumns(
        {"target": F.col("shard"), "shard": page_number}
    )
    page_queries = queries.withColumn(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(index.last_shard // _SHARDS_PER_PAGE))),
    )
    return search_shards(pages, page_queries, num_queries, route_page, _ROUTES)


def _nearest_ring_costs(
    vectors: np.ndarray, _: np.ndarray, pivots: np.ndarray, rings: Annuli
) -> np.ndarray:
    """Return a finite cost for the ring nearest to each query's own index key, and infinity for the rest."""
    pivot_distances = distances(vectors, pivots[rings.pivot])
    costs = pivot_distances + np.maximum(
        0, np.maximum(rings.inner - pivot_distances, pivot_distances - rings.outer)
    )
    return np.where(
        np.arange(costs.shape[1]) == costs.argmin(axis=1)[:, None], costs, np.inf
    )


def _candidate_ring_costs(
    vectors: np.ndarray, thresholds: np.ndarray, pivots: np.ndarray, rings: Annuli
) -> np.ndarray:
    """Return zero for rings whose score upper bound meets the query's threshold, and infinity for the rest."""
    return np.where(
        score_bounds(vectors, pivots, rings) >= thresholds[:, None], 0.0, np.inf
    )


def _scan(
    index: PivotIndex, routes: DataFrame, num_queries: int, k: int, ring_rows: int
) -> DataFrame:
    pivots = index.pivots

    def search_shard(entries: pa.Table, query_block: pa.Table) -> pa.Table:
        ids, pivot, distance = (
            entries[name].to_numpy() for name in ("id", "pivot", "distance")
        )
        shard = Shard(
            ids,
            as_matrix(entries["vector"], pivots.shape[1]),
            pivot,
            distance,
            ring_rows,
        )
        results = []
        for batch in query_block.combine_chunks().to_batches(_QUERIES_AT_ONCE):
            query_ids = batch["id"].to_numpy()
            query_vectors = as_matrix(batch["vector"], pivots.shape[1])
            top_ids, scores = shard.search(
                query_ids, query_vectors, batch["floor"].to_numpy(), pivots, k
            )
            query_idx, rank = np.nonzero(scores > NO_SCORE)
            results.append(
                pa.record_batch(
                    [
                        query_ids[query_idx],
                        top_ids[query_idx, rank],
                        scores[query_idx, rank],
                    ],
                    schema=_FOUND,
                )
            )
        return pa.Table.from_batches(results)

    return search_shards(
        index.entries,
        routes.select("id", "vector", "floor", "shard"),
        num_queries,
        search_shard,
        _FOUND,
    )


def search(
    index: PivotIndex, queries: DataFrame, k: int, *, ring_rows: int = 256
) -> DataFrame:
    """Return each query's exact top ``k`` by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A query first searches its home shard, the one covering its own key. The ``k``-th score found there becomes a
    threshold, and shards with an upper bound below it are pruned. Shards are scanned in rings of ``ring_rows`` rows.

    ``queries`` must come from :func:`quantize`. A query never matches its own id. If there are fewer than ``k``
    candidates, all are returned (no rows if there are none). Ties are broken by ascending id. Zero and empty
    vectors are included, and shorter vectors are zero-padded.
    """
    queries, metrics = materialize_with_metrics(queries, rows=F.count("*"))
    num_queries = metrics["rows"]
    no_threshold = F.lit(NO_SCORE)

    home_candidates = _route_queries(
        index,
        queries.withColumns({"floor": no_threshold, "home": F.lit(-1)}),
        num_queries,
        _nearest_ring_costs,
    )
    nearest = home_candidates.groupBy("id").agg(
        F.min(F.struct("cost", "shard", "vector", "floor")).alias("home")
    )
    home_routes = materialize(nearest.select("id", "home.*"))
    home_results = materialize(_scan(index, home_routes, num_queries, k, ring_rows))

    threshold = F.when(F.count("*") == k, F.min("score")).alias("floor")
    thresholds = home_results.groupBy(F.col("query_id").alias("id")).agg(threshold)
    with_thresholds = home_routes.select(
        "id", "vector", F.col("shard").alias("home")
    ).join(thresholds, "id", "left")
    candidate_routes = _route_queries(
        index,
        with_thresholds.withColumn("floor", F.coalesce("floor", no_threshold)),
        num_queries,
        _candidate_ring_costs,
    )
    other_results = _scan(
        index,
        candidate_routes.filter(F.col("shard") != F.col("home")),
        num_queries,
        k,
        ring_rows,
    )
    return top_k_per_query(home_results.unionByName(other_results), k)
