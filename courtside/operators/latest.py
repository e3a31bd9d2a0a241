"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIXED_WIDTH_TYPES = {"int", "bigint", "double", "date", "timestamp_ntz"}


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("fetched_at",)
) -> DataFrame:
    """Return the full row with the highest ``order_by`` value for each key, preserving its nulls.

    Uses an aggregate rather than a window so that skewed keys are partially aggregated before the shuffle.
    """
    value_types = {name: data_type for name, data_type in df.dtypes if name not in keys}
    grouped = df.groupBy(*keys)
    if len(order_by) == 1 and set(value_types.values()) <= _FIXED_WIDTH_TYPES:
        # Aggregating fixed-width columns individually allows hash aggregation and avoids a sort.
        latest = grouped.agg(
            *(
                F.expr(f"max_by(`{name}`, `{order_by[0]}`) AS `{name}`")
                for name in value_types
            )
        )
    else:
        sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
        latest = grouped.agg(
            F.max_by(F.struct(*value_types), sort_key).alias("_row")
        ).select(*keys, "_row.*")
    return latest.select(*df.columns)
