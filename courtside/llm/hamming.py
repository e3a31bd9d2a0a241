"""Link 64-bit fingerprints within a Hamming radius using exact, tiled comparison.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance. The same holds for
each half, quarter and byte, and the bounds add up across segments of the same width. Fingerprints are therefore
sorted by all of these popcounts and split into tiles, and two tiles are compared only if their popcount ranges are
within the radius. With more fingerprints, the ranges get narrower and more pairs are pruned.

There are two tile sizes: Spark joins large tiles (blocks), and each task compares small tiles that fit in cache.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.components import EDGE_SCHEMA, build_spanning_forest, union_pairs
from courtside.operators.ranking import add_global_row_numbers
from courtside.session import materialize

# Bit masks for the full fingerprint, its halves, quarters and bytes, and the index of each level's first mask.
_SEGMENT_MASKS = [
    (2**width - 1) << shift
    for width in (64, 32, 16, 8)
    for shift in range(0, 64, width)
]
_LEVEL_OFFSETS = [0, 1, 3, 7]
_BLOCKS_PER_SALT = 1024


def _popcount(mask: int) -> Column:
    return F.bit_count(
        F.col("fingerprint").bitwiseAND(F.lit(mask - 2**64 * (mask >> 63)).cast("long"))
    )


def _popcount_ranges(
    fingerprints: np.ndarray, tile_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    popcounts = np.bitwise_count(
        fingerprints[:, None] & np.array(_SEGMENT_MASKS, np.uint64)
    ).astype(np.int8)
    tile_starts = np.arange(0, len(fingerprints), tile_rows)
    return np.minimum.reduceat(popcounts, tile_starts), np.maximum.reduceat(
        popcounts, tile_starts
    )


def find_candidate_tile_pairs(
    left: np.ndarray, right: np.ndarray, radius: int, tile_rows: int
) -> np.ndarray:
    """Return the ``left`` and ``right`` start offsets of tile pairs whose popcount ranges are within ``radius``."""
    (left_low, left_high), (right_low, right_high) = _popcount_ranges(
        left, tile_rows
    ), _popcount_ranges(right, tile_rows)
    lower_bounds = np.maximum(
        0, np.maximum(left_low[:, None] - right_high, right_low - left_high[:, None])
    )
    return (
        np.argwhere(
            np.add.reduceat(lower_bounds, _LEVEL_OFFSETS, axis=2).max(axis=2) <= radius
        )
        * tile_rows
    )


def _compare_blocks(
    batches: Iterator[pa.RecordBatch], radius: int, tile_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["left"], batch["right"]):
            left, right = (block.values.to_numpy().view(np.uint64) for block in pair)
            is_same_block = left[0] == right[0]
            nodes = left if is_same_block else np.concatenate([left, right])
            roots = np.arange(len(nodes))
            right_start = len(nodes) - len(right)
            for row, column in find_candidate_tile_pairs(
                left, right, radius, tile_rows
            ).tolist():
                if is_same_block and column < row:
                    continue
                distances = np.bitwise_count(
                    left[row : row + tile_rows, None]
                    ^ right[column : column + tile_rows]
                )
                if distances.min() <= radius:
                    rows, columns = np.nonzero(distances <= radius)
                    union_pairs(roots, row + rows, right_start + column + columns)
            yield build_spanning_forest(nodes.view(np.int64), roots)


def _build_blocks(fingerprints: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Group sorted fingerprints into numbered blocks with the ``low`` and ``high`` popcount of each segment."""
    # A segment's popcount follows from its parent's and sibling's, so the sort key needs only eight 7-bit counts.
    sort_key = _popcount(_SEGMENT_MASKS[0]).cast("long")
    for mask in _SEGMENT_MASKS[1::2]:
        sort_key = sort_key * 128 + _popcount(mask)
    numbered, num_rows = add_global_row_numbers(
        fingerprints.withColumn("key", sort_key), ["key", "fingerprint"], "position"
    )
    blocks = numbered.groupBy(
        F.expr(f"(position - 1) DIV {block_rows}").alias("block")
    ).agg(
        F.sort_array(F.collect_list(F.struct("position", "fingerprint")))[
            "fingerprint"
        ].alias("fingerprints"),
        F.array(*(F.min(_popcount(mask)) for mask in _SEGMENT_MASKS)).alias("low"),
        F.array(*(F.max(_popcount(mask)) for mask in _SEGMENT_MASKS)).alias("high"),
    )
    return materialize(blocks), math.ceil(num_rows / block_rows)


def _find_candidate_block_pairs(
    blocks: DataFrame, num_blocks: int, radius: int
) -> DataFrame:
    """Find block pairs to compare with an equi-join on total popcount, salted because the key has low cardinality."""
    num_salts = max(1, math.ceil(num_blocks / _BLOCKS_PER_SALT))
    ranges = F.struct("block", "low", "high")
    candidate_popcount = F.explode(
        F.sequence(F.col("low")[0], F.col("high")[0] + radius)
    )
    left = blocks.select(ranges.alias("a"), candidate_popcount.alias("population"))
    left = left.withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_salts - 1)))
    )
    right = blocks.select(ranges.alias("b"), F.col("low")[0].alias("population"))
    right = right.withColumn("salt", F.col("b.block") % num_salts)

    lower_bounds = [
        f"greatest(0, a.low[{i}] - b.high[{i}], b.low[{i}] - a.high[{i}])"
        for i in range(len(_SEGMENT_MASKS))
    ]
    within_radius = [
        f"{' + '.join(lower_bounds[start : 2 * start + 1])} <= {radius}"
        for start in _LEVEL_OFFSETS
    ]
    pairs = left.join(right, ["population", "salt"]).filter(
        " AND ".join(["a.block <= b.block", *within_radius])
    )
    return pairs.select(
        F.col("a.block").alias("left_block"), F.col("b.block").alias("right_block")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    *,
    block_rows: int = 16_384,
    tile_rows: int = 256,
) -> DataFrame:
    """Return edges (``node``, ``root``) connecting distinct ``fingerprint`` values within Hamming distance ``radius``.

    The edges give the same connected components as the full set of matching pairs. Each block pair emits only a
    spanning forest of its matches, so its edge count is linear rather than quadratic in the size of a dense cluster.
    """
    blocks, num_blocks = _build_blocks(fingerprints.select("fingerprint"), block_rows)
    pairs = _find_candidate_block_pairs(blocks, num_blocks, radius)
    for side in ("left", "right"):
        contents = blocks.select(
            F.col("block").alias(f"{side}_block"), F.col("fingerprints").alias(side)
        )
        pairs = pairs.join(contents.hint("merge"), f"{side}_block")
    compare = partial(_compare_blocks, radius=radius, tile_rows=tile_rows)
    return pairs.select("left", "right").mapInArrow(compare, EDGE_SCHEMA)
