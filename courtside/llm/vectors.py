"""Helpers shared by both vector indexes: validation, bounded sampling, and routing query blocks to shards."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from courtside.operators.ranking import top_k_per_group

QUERIES_PER_TASK = 16_384


def filter_valid_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return the ``id`` and ``vector`` of each valid row, dropping all other columns.

    Rows with a null id, a null vector, or a null or non-finite component are filtered out. Rows are deduplicated
    by id, keeping the minimum vector. Floats are preserved to halve shuffle and storage size, and other numeric
    types are cast to double. Searches use double precision in both cases.
    """
    vectors = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    if vectors.schema["vector"].dataType.simpleString() != "array<float>":
        vectors = vectors.withColumn("vector", F.col("vector").cast("array<double>"))
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    return (
        vectors.where(F.isnotnull("id") & is_finite)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padding or truncating to ``dimensions`` and upcasting floats to doubles."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if values.dtype == np.float32:
        values = values.astype(np.float64)
    if (lengths == dimensions).all():
        return values.reshape(len(lengths), dimensions)
    matrix = np.zeros((len(lengths), max(dimensions, lengths.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def sample_matrix(
    vectors: DataFrame, total: int, size: int, dimensions: int
) -> np.ndarray:
    """Collect up to ``size`` of the ``total`` vectors as a matrix, sampling deterministically by id hash."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(max(1, total)))
    sample = vectors.where(bucket < 2 * size + 32).orderBy(bucket, "id").limit(size)
    return as_matrix(sample.select("vector").toArrow()["vector"], dimensions).astype(
        float
    )


def search_shards(
    index_rows: DataFrame,
    probes: DataFrame,
    n_queries: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Call ``search_fn(index_rows, probes)`` for each ``shard`` and each block of queries that probe it.

    Queries are hash-partitioned into blocks by ``id``, so each call holds only one shard and one block, no matter
    how many queries probe the same shard.
    """
    n_blocks = max(1, math.ceil(n_queries / QUERIES_PER_TASK))
    replicated_index = index_rows.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    salted_probes = probes.withColumn("block", F.pmod(F.hash("id"), F.lit(n_blocks)))

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            search_fn(shard, block)
            if len(shard) and len(block)
            else schema.empty_table()
        )

    cogrouped = replicated_index.groupBy("shard", "block").cogroup(
        salted_probes.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(search_block, from_arrow_schema(schema))


def top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` scores across shards, ranked from 1 with ties broken by ascending ``vec_id``."""
    ranked = top_k_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
