"""Distributed connected components for graphs whose edges may not fit on one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.joins import broadcast_if_small
from courtside.session import (
    reset_plan_statistics,
    materialize,
    materialize_with_metrics,
)

EDGE_SCHEMA = "node long, root long"


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair in place in ``roots``, a union-find array mapping each node to its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_spanning_forest(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, a minimal edge set that preserves connectivity."""
    non_root_idx = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"node": nodes[non_root_idx], "root": nodes[roots[non_root_idx]]}
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [np.column_stack(batch.columns) for batch in batches]:
        nodes, node_idx = np.unique(np.concatenate(edge_arrays), return_inverse=True)
        roots = np.arange(len(nodes))
        union_pairs(roots, *node_idx.reshape(-1, 2).T)
        yield build_spanning_forest(nodes, roots)


def _with_min_root(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum root of the node in ``endpoint_col``. AQE handles join skew at high-degree nodes."""
    min_roots = edges.groupBy(F.col("node").alias("_end")).agg(
        F.min("root").alias("least")
    )
    return edges.join(
        broadcast_if_small(min_roots), F.col(endpoint_col) == F.col("_end"), "left"
    )


def _contract(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step (Kiveris et al., 2014). Neither increases the edge count."""
    large_star = _with_min_root(edges, "root").select(
        "node", F.coalesce("least", "root").alias("root")
    )
    large_star = _with_min_root(materialize(large_star.distinct()), "node")
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return large_star.select(relinked_node.alias("node"), F.col("least").alias("root"))


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum node in its component. Roots get no row of their own.

    ``edges`` holds undirected (``node``, ``root``) pairs. They are contracted across the cluster until they
    converge to stars, or until at most ``links_per_task`` remain, which a single task then resolves.
    """
    edges = edges.filter(F.col("node") != F.col("root"))
    edges = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    # Convergence check: any change reduces either the edge count or the sum of the endpoints.
    endpoint_sum = F.sum(F.col("node").cast("decimal(20)") + F.col("root")).cast(
        "string"
    )
    previous_metrics = None
    while True:
        edges, metrics = materialize_with_metrics(
            edges.distinct(), links=F.count("*"), ends=endpoint_sum
        )
        if metrics == previous_metrics:
            return edges
        if metrics["links"] <= links_per_task:
            return materialize(
                edges.coalesce(1).mapInArrow(_find_local_components, EDGE_SCHEMA)
            )
        edges = _contract(reset_plan_statistics(edges))
        previous_metrics = metrics
