import random
import re

import numpy as np
import pytest
import xxhash

from courtside.llm import hamming, queries, simhash
from courtside.llm.components import connected_components
from tests.compare import assert_rows
from tests.llm.corpus import (
    documents,
    random_text,
    sample_rows,
    table,
    with_conflicting_columns,
)


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints: list[int], radius: int) -> list[int]:
    """Return the lowest index in each fingerprint's connected component, using all-pairs Hamming distances."""
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= radius
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1),
        labels,
    ):
        labels = next_labels
    return labels.tolist()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t",
        "One",
        "a b c d",
        "É\xa0x\x1cy A\x0bB c d E",
        "a " * 9,
        random_text(1, 66_000),
    ],
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode(), 4) % 2**64 == reference_fingerprint(text)


def test_tiling_preserves_connected_components(spark, as_if_large):
    rng, values = random.Random(1), {0, -1, 15, -(2**63)}
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5]))
            )
            values.add(value - 2**63)
    values = sorted(values)
    edges_df = hamming.link_fingerprints(
        table(spark, "fingerprint long", zip(values)), 4, block_rows=50, tile_rows=4
    )
    expected = [
        (value, values[root])
        for value, root in zip(values, brute_force_components(values, 4))
    ]
    assert_rows(
        connected_components(edges_df),
        [(node, root) for node, root in expected if node != root],
    )


def test_tiles_with_distant_population_counts_are_skipped():
    tiles = np.array(
        [
            0b1,
            0b11,
            0b111111,
            0b1111111,
            2**40 - 1,
            2**41 - 1,
            0b111111 << 58,
            0b1111111 << 57,
        ],
        np.uint64,
    )
    assert hamming.find_candidate_tile_pairs(tiles[2:4], tiles, 4, 2).tolist() == [
        [0, 0],
        [0, 2],
    ]


def test_dense_cluster_produces_minimal_edge_count(spark):
    values = {(1 << i) | (1 << j) for i in range(60) for j in range(60)}
    assert (
        hamming.link_fingerprints(
            table(spark, "fingerprint long", zip(values)), 4
        ).count()
        == len(values) - 1
    )


def test_connected_components_converge_without_final_single_task_merge(spark):
    path = random.Random(2).sample(range(-12, 12), 24)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(50, 70)),
        (7, 7),
        (200, 200),
    ]
    expected = [
        *((node, -12) for node in range(-11, 12)),
        *((node, 50) for node in [*range(51, 70), 99]),
    ]
    assert_rows(
        connected_components(
            table(spark, "node long, root long", edges), links_per_task=0
        ),
        expected,
    )


def test_handles_edge_case_rows(spark, as_if_large):
    long = random_text(1, 30_000)
    short = random_text(2, 50)
    rows = [
        (5, None),
        (3, ""),
        (8, long),
        (7, long + " more"),
        (None, long),
        (None, short),
        *[(9, random_text(3, 9))] * 50,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "fingerprint")
    groups_df = simhash.near_duplicate_groups(docs_df).drop("fingerprint")
    assert_rows(
        groups_df,
        [(5, 3), (3, 3), (8, 7), (7, 7), (None, 7), (None, None), *[(9, 9)] * 50],
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"), [rows[1], rows[3], rows[5], rows[6]]
    )


def test_avoids_shuffling_text_when_duplicates_are_few(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    rows = [(key, random_text(key, 40)) for key in range(100)]
    deduped_df = simhash.drop_near_duplicates(
        documents(spark, [*rows, (100, rows[0][1]), (None, rows[1][1])])
    )
    assert (
        "Exchange hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows(deduped_df.select("doc_id", "text"), rows)


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_document_groups_match_brute_force(spark, data_dirs):
    docs = sorted(
        sample_rows(data_dirs["small"], "documents"), key=lambda doc: doc["doc_id"]
    )
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    roots = brute_force_components(fingerprints, 4)
    expected = [
        (doc["doc_id"], f"{fp:016x}", docs[root]["doc_id"])
        for doc, fp, root in zip(docs, fingerprints, roots)
    ]
    assert_rows(queries.near_duplicate_groups(spark, data_dirs["small"]), expected)
