"""Top-k, ranking and row numbering without moving an entire table or group to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.joins import join_group_summary
from courtside.session import materialize_with_metrics

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame, order_by: SortOrder, k: int, output_col: str = "position"
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, numbered from 1. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return each group's top ``k`` rows by ``order_by``, numbered from 1.

    Spark limits every group to ``k`` rows per task before the shuffle, for any ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    numbered = df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return numbered.filter(F.col(output_col) <= k)


def rank_from_counts(group_cols: Sequence[str], value_col: str) -> Column:
    """Compute rank from a ``count`` per group and value: 1 plus the number of group rows with a higher value."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(F.desc_nulls_last(value_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("count").over(preceding_window), F.lit(0)) + 1


def rank_within_group(
    df: DataFrame, group_cols: Sequence[str], rank_cols: Mapping[str, str]
) -> DataFrame:
    """Add a descending, nulls-last rank for each entry in ``rank_cols`` (output column to value column).

    Ties share a rank and leave a gap. Ranks are computed from value counts and then joined back, since an
    integer stat has only a few thousand distinct values regardless of group size.
    """
    ranked = df
    for rank_col, value_col in rank_cols.items():
        ranks = (
            df.groupBy(*group_cols, value_col)
            .count()
            .withColumn(rank_col, rank_from_counts(group_cols, value_col))
        )
        ranked = join_group_summary(ranked, ranks, [*group_cols, value_col])
    return ranked


def add_global_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> tuple[DataFrame, int]:
    """Sort ``df`` globally and number its rows from 1. Return the result and the total row count.

    Each range partition numbers its rows locally and is offset by the row counts of the preceding partitions.
    """
    # Break ties by input partition so that many identical rows can spread over several range partitions.
    ordered = (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    with_ids, metrics = materialize_with_metrics(
        ordered.withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        ),
        rows=F.count("*"),
    )
    partition_stats = with_ids.groupBy("_range").agg(
        F.count("*").alias("size"), F.max(output_col).alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - F.col("last")
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    offsets = F.broadcast(partition_stats.select("_range", offset.alias("_shift")))
    numbered = with_ids.join(offsets, "_range").withColumn(
        output_col, F.col(output_col) + F.col("_shift")
    )
    return numbered.drop("_range", "_shift"), metrics["rows"]


def with_position(
    df: DataFrame, order_by: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Sort ``df`` by ``order_by`` and add consecutive row numbers starting at 1."""
    return add_global_row_numbers(df, order_by, output_col)[0]
