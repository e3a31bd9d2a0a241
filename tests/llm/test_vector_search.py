import math

import numpy as np
import pytest

from courtside.llm import annuli, permutation_index, pivot_index, queries, sql, vectors
from courtside.llm.vectors import filter_valid_vectors
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import embeddings, sample_rows, with_conflicting_columns

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (0, [1.0, 0.0]),
    (1, [2.0, 5.0]),
    (2, [2.0]),
    (3, [0.0, 0.0]),
    (4, [-1.0, 1.0]),
    (5, None),
    (6, [None, 1.0]),
    (7, [math.nan, 1.0]),
    (8, [-math.inf, 1.0]),
    (9, []),
    (None, [9.0, 9.0]),
]


def brute_force(matrix: np.ndarray, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return neighbours


def make_skewed_vectors(count: int) -> np.ndarray:
    """Generate vectors clustered away from the origin with widely varying norms. One third are identical."""
    rng = np.random.default_rng(1)
    matrix = rng.normal(0.3, 1, (12, 24))[rng.integers(0, 12, count)] + rng.normal(
        0, 0.5, (count, 24)
    )
    matrix *= rng.lognormal(0, 0.5, (count, 1))
    matrix[::3] = matrix[0] * 2
    return matrix


def assert_recall(rows, matrix: np.ndarray, k: int) -> None:
    exact = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force(matrix, range(0, len(matrix), 20), k)
    }
    assert len(rows) == len(exact) and len(
        exact & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.95 * len(exact)
    assert all(
        row.score == pytest.approx(matrix[row.query_id] @ matrix[row.vec_id], abs=1e-12)
        for row in rows
    )
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_footrule_from_inverted_files():
    rng = np.random.default_rng(2)
    members = np.array([rng.permutation(12)[:4] for _ in range(30)])
    query = rng.permutation(12)[:7]

    def get_rank(permutation, pivot):
        return list(permutation).index(pivot) if pivot in permutation else 7

    expected = [
        sum(
            abs(get_rank(member, pivot) - get_rank(query, pivot)) for pivot in range(12)
        )
        for member in members
    ]
    assert (
        permutation_index.InvertedFiles(members, 12).footrule(query)[0].tolist()
        == expected
    )


def test_recall_across_multiple_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERIES_PER_TASK", 200)
    matrix = make_skewed_vectors(9000)
    vectors_df = filter_valid_vectors(embeddings(spark, enumerate(matrix)))
    index = permutation_index.build_index(vectors_df, shard_rows=4000)
    assert index.entries.count() == 9000 and index.shards == 3
    assert_recall(
        permutation_index.search(index, vectors_df.filter("id % 20 = 0"), 10).collect(),
        matrix,
        10,
    )


def test_recall_with_neighbours_spread_across_many_shards(spark):
    matrix = np.random.default_rng(4).normal(0, 1, (10_000, 32))
    vectors_df = filter_valid_vectors(embeddings(spark, enumerate(matrix)))
    index = permutation_index.build_index(vectors_df, shard_rows=1000)
    assert_recall(
        permutation_index.search(index, vectors_df.filter("id % 20 = 0"), 5).collect(),
        matrix,
        5,
    )


def test_recall_on_sample_embeddings(spark, data_dirs):
    rows = sorted(
        sample_rows(data_dirs["large"], "embeddings"), key=lambda row: row["vec_id"]
    )
    result_df = queries.approximate_neighbours(spark, data_dirs["large"])
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_recall(result_df.collect(), np.array([row["embedding"] for row in rows]), 20)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (EDGE_CASE_VECTORS, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 4, -1.0)]),
        (EDGE_CASE_VECTORS[:1], []),
        ([], []),
    ],
)
def test_approximate_search_handles_edge_case_rows(spark, rows, expected):
    valid_df = filter_valid_vectors(
        with_conflicting_columns(embeddings(spark, rows), "vector")
    )
    result_df = permutation_index.search(
        permutation_index.build_index(valid_df), valid_df.filter("id IN (0, 3, 7)"), 20
    )
    assert_rows(result_df, expected)


def test_floats_are_stored_as_floats_and_scored_in_double_precision(spark):
    matrix = make_skewed_vectors(200).astype(np.float32).astype(np.float64)
    float_df = embeddings(spark, enumerate(matrix)).selectExpr(
        "vec_id", "cast(embedding AS array<float>) AS embedding"
    )
    vectors_df = filter_valid_vectors(float_df)
    index = permutation_index.build_index(vectors_df)
    assert dict(index.entries.dtypes)["vector"] == "array<float>"
    assert_recall(
        permutation_index.search(index, vectors_df.filter("id % 20 = 0"), 10).collect(),
        matrix,
        10,
    )
    assert_rows(
        pivot_index.quantize(vectors_df, 10**7),
        enumerate(np.floor(matrix * 10**7).astype(np.int64).tolist()),
    )


@pytest.mark.parametrize("scale", [4, 2**25])
def test_exact_search_across_multiple_shards_pages_and_blocks(
    spark, monkeypatch, scale
):
    monkeypatch.setattr(vectors, "QUERIES_PER_TASK", 100)
    monkeypatch.setattr(pivot_index, "_SHARDS_PER_PAGE", 4)
    matrix = make_skewed_vectors(3000)
    quantized_df = pivot_index.quantize(
        filter_valid_vectors(embeddings(spark, enumerate(matrix))), scale
    )
    index = pivot_index.build_index(quantized_df, shard_rows=300)
    assert (
        max(row["count"] for row in index.entries.groupBy("shard").count().collect())
        < 600
    )
    result_df = pivot_index.search(
        index, quantized_df.filter("id % 20 = 0"), 5, ring_rows=32
    )
    assert_rows(
        result_df,
        brute_force(np.floor(matrix * scale).astype(np.int64), range(0, 3000, 20), 5),
    )


def test_bounds_prune_most_comparisons_in_clustered_shard():
    rng = np.random.default_rng(3)
    pivots = rng.normal(0, 100, (20, 16))
    pivot_ids = rng.integers(0, 20, 4000)
    matrix = (pivots[pivot_ids] + rng.normal(0, 10, (4000, 16))).astype(np.int64)
    ids = np.arange(4000)
    shard = annuli.Shard(
        ids, matrix, pivot_ids, annuli.norms(matrix - pivots[pivot_ids]), ring_rows=32
    )
    top_ids, _ = shard.search(
        ids[:50], matrix[:50], np.full(50, annuli.NO_SCORE), pivots, 5
    )
    assert top_ids.ravel().tolist() == [
        row[2] for row in brute_force(matrix, range(50), 5)
    ]
    assert shard.compared < 0.15 * 50 * 4000


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (
            [*EDGE_CASE_VECTORS, (10, [1e30, 1.0])],
            [(1, 8), (2, 8), (3, 0), (9, 0), (4, -4)],
        ),
        (EDGE_CASE_VECTORS[:1], []),
        ([], []),
    ],
)
def test_exact_search_handles_edge_case_rows(spark, rows, expected):
    valid_df = pivot_index.quantize(
        filter_valid_vectors(
            with_conflicting_columns(embeddings(spark, rows), "vector")
        ),
        2,
    )
    result_df = pivot_index.search(
        pivot_index.build_index(valid_df), valid_df.filter("id IN (0, 7)"), 9
    )
    assert_rows(result_df, [(0, rank, *pair) for rank, pair in enumerate(expected, 1)])


def test_exact_search_matches_sql_on_sample_embeddings(spark, data_dirs):
    assert_matches_sql(
        queries.exact_neighbours(spark, data_dirs["large"]),
        sql.EXACT_NEIGHBOURS,
        data_dirs["large"],
    )
