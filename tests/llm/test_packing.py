import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from courtside.llm import nnls, packing, patterns, queries
from courtside.llm.transducer import pack_ids
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    sample_rows,
    table,
    with_conflicting_columns,
)


def assert_contiguous_packing(rows, capacity: int) -> int:
    """Assert that each sequence's chunks are contiguous and fit in ``capacity``, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_solution_is_optimal(seed):
    rng = np.random.default_rng(seed)
    columns = patterns.enumerate_exact_patterns(40, np.ones(41, bool))
    target = rng.random(41) * 99
    weights = rng.random(41)
    matrix = np.array([np.bincount(column, minlength=41) for column in columns]).T
    solution = nnls.solve(columns, target, weights)
    gradient = matrix.T @ (weights * (target - matrix @ solution))
    assert (
        solution.min() >= 0
        and gradient.max() < 1e-5
        and np.abs(gradient[solution > 0]).max() < 1e-5
    )


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    best_fit_layouts = patterns.pack_residuals(
        [histogram.get(length, 0) for length in range(101)], []
    )
    assert sum(layout.repeats for layout in best_fit_layouts) == 1100
    assert (
        sum(layout.repeats for layout in patterns.plan_packing(histogram, 100)) <= 950
    )


@pytest.mark.parametrize(
    ("capacity", "typical"), [(1, 1), (7, 3), (1000, 20), (2048, 700), (2049, 1500)]
)
def test_plan_allocates_one_slot_per_chunk(capacity, typical):
    lengths = (
        np.random.default_rng(1).exponential(typical, 20_000).astype(int) % capacity + 1
    )
    histogram = Counter(lengths.tolist())
    slot_counts = Counter()
    layouts = patterns.plan_packing(histogram, capacity)
    for contents, repeats in layouts:
        assert 0 < sum(length * count for length, count in contents) <= capacity
        for length, count in contents:
            slot_counts[length] += count * repeats
    assert slot_counts == histogram
    assert sum(layout.repeats for layout in layouts) <= 1.01 * math.ceil(
        lengths.sum() / capacity
    )


def test_edge_case_rows_are_chunked_packed_and_assembled(spark, as_if_large):
    docs = [
        (1, None),
        (None, b""),
        (2, pack_ids(list(range(1, 8)))),
        (3, pack_ids(list(range(1, 1001)))),
    ]
    docs += [(4, pack_ids([5, 6]))] * 300
    encoded_df = with_conflicting_columns(
        table(spark, "doc_id long, ids binary", docs), "piece", "offset"
    )
    packed_df = packing.pack(
        packing.split_into_chunks(encoded_df, 8, 0), 8, ["doc_id", "piece"]
    )
    rows = packed_df.collect()
    assert set(CONFLICTING_COLUMNS) < set(packed_df.columns)
    assert Counter(row.doc_id for row in rows) == {1: 1, None: 1, 2: 1, 3: 126, 4: 300}
    long_doc_chunks = sorted((row.start, row.ids) for row in rows if row.doc_id == 3)
    assert b"".join(ids for _, ids in long_doc_chunks) == pack_ids([*range(1, 1001), 0])

    sequences = {
        row.sequence_id: row.ids for row in packing.assemble(packed_df).collect()
    }
    assert assert_contiguous_packing(rows, 8) == len(sequences) == 276
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_handles_empty_input_and_invalid_chunk_lengths(spark):
    assert packing.pack(table(spark, "length int", []), 8, []).collect() == []
    packed_df = packing.pack(table(spark, "length int", [(None,), (0,), (3,)]), 8, [])
    assert set(map(tuple, packed_df.collect())) == {
        (None, None, None),
        (0, None, None),
        (3, 0, 0),
    }
    with pytest.raises(ValueError, match="longer than 8"):
        packing.pack(table(spark, "length int", [(9,)]), 8, [])


def test_packs_sample_documents(spark, data_dirs, library_tokenizer):
    tokenizer = library_tokenizer(queries.DOCUMENT_VOCABULARY)
    expected = []
    for doc in sample_rows(data_dirs["small"], "documents"):
        ids = [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append(
                (
                    doc["doc_id"],
                    chunk_index,
                    start,
                    len(chunk),
                    zlib.crc32(pack_ids(chunk)),
                )
            )
    rows = queries.packed_pieces(spark, data_dirs["small"]).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        assert_contiguous_packing(rows, 2048)
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )
