"""Window functions over ordered groups that may be too large for one task."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtside.operators.ranking import SortOrder, add_global_row_numbers

SEQUENCE_COLUMN = "_serial"
"""Sequence number column that increments by one between consecutive rows of a group."""

_MAX_BLOCKS = 65_536


def apply_lookback_window(
    df: DataFrame,
    group_key: str,
    sort_order: SortOrder,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    reach: int = 1,
    carry: Sequence[str] = (),
    block_rows: int = 4096,
) -> DataFrame:
    """Add :data:`SEQUENCE_COLUMN` and the window columns from ``build_columns``, per group in ``sort_order``.

    The derived columns may look back at most ``reach`` rows. Columns in ``carry`` are forward-filled with
    no lookback limit and must be non-null on each group's first row.

    The sorted rows are split into fixed-size blocks regardless of group size. Each block overlaps the
    previous one by ``reach`` rows, so no task needs more than one block of a group.
    """
    numbered_df, row_count = add_global_row_numbers(
        df, [group_key, *sort_order], SEQUENCE_COLUMN
    )
    block_size = max(block_rows, reach, math.ceil(row_count / _MAX_BLOCKS))
    block_id = F.expr(f"{SEQUENCE_COLUMN} DIV {block_size}")
    overlap_block_id = F.expr(f"({SEQUENCE_COLUMN} + {reach}) DIV {block_size}")
    window = Window.partitionBy("_block", group_key).orderBy(SEQUENCE_COLUMN)
    derived_df = (
        numbered_df.withColumn(
            "_block", F.explode(F.sequence(block_id, overlap_block_id))
        )
        .withColumns(dict(build_columns(window)))
        .filter(F.col("_block") == block_id)
    )
    return (
        _forward_fill_blocks(derived_df, window, carry) if carry else derived_df
    ).drop("_block")


def _forward_fill_blocks(
    df: DataFrame, window: WindowSpec, columns: Sequence[str]
) -> DataFrame:
    last_values_df = df.groupBy("_block").agg(
        *(
            F.max_by(name, F.when(F.isnotnull(name), F.col(SEQUENCE_COLUMN))).alias(
                name
            )
            for name in columns
        )
    )
    preceding_blocks = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_values = (
        F.last(name, ignorenulls=True).over(preceding_blocks).alias(name)
        for name in columns
    )
    # Safe to broadcast: there is one row per block, and the number of blocks is bounded.
    initial_values_df = F.broadcast(
        last_values_df.select("_block", F.struct(*previous_values).alias("_opening"))
    )

    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fill_exprs = {
        name: F.coalesce(
            F.last(name, ignorenulls=True).over(cumulative_window), f"_opening.{name}"
        )
        for name in columns
    }
    return df.join(initial_values_df, "_block").withColumns(fill_exprs).drop("_opening")
