"""Test the skew-resistant operators against the standard window functions and joins they replace."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtside.operators.joins import (
    broadcast_if_small,
    join_group_summary,
    bloom_prefilter,
    prefiltered_join,
)
from courtside.operators.latest import latest_per_key
from courtside.operators.ranking import (
    rank_within_group,
    top_k_per_group,
    with_position,
)
from courtside.operators.sequences import SEQUENCE_COLUMN, apply_lookback_window
from tests.compare import assert_rows, final_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows in one group, a null group key, and many tied or null values."""
    return spark.range(3000, numPartitions=6).selectExpr(
        "id",
        "nullif(if(id % 3 = 0, 0, id % 50), 7) AS club",
        "nullif(pmod(hash(id), 9), 3) AS pts",
    )


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_rank_within_group_matches_window_rank(skewed, configure, limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    expected_df = skewed.withColumn(
        "place", F.rank().over(Window.partitionBy("club").orderBy(F.desc("pts")))
    )
    assert_rows(
        rank_within_group(skewed, ["club"], {"place": "pts"}), expected_df.collect()
    )


def test_positions_are_consecutive_across_partitions(skewed, as_if_large):
    numbered_df = with_position(skewed, [F.desc("pts"), "id"])
    sorted_rows = skewed.orderBy(F.desc("pts"), "id").collect()
    assert numbered_df.collect() == [
        (*row, position) for position, row in enumerate(sorted_rows, start=1)
    ]
    assert max_partition_fraction(numbered_df) < 0.25


def test_with_position_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    numbered_df = with_position(
        spark.range(4000, numPartitions=16).select(F.lit(1).alias("pts")), ["pts"]
    )
    assert [row.position for row in numbered_df.collect()] == list(range(1, 4001))
    assert max_partition_fraction(numbered_df) <= 0.25


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    top_k_df = top_k_per_group(skewed, ["club"], [F.desc("pts"), "id"], 3)
    assert "row_number(), 3, Partial" in final_plan(top_k_df)
    assert top_k_df.count() == 3 * 50


@pytest.mark.parametrize("block_rows", [1, 7, 4096])
def test_lookback_across_blocks_matches_standard_window(
    skewed, as_if_large, block_rows
):
    def derive_columns(window):
        is_marker = F.lag("id").over(window).isNull() | (F.col("id") % 400 == 0)
        return {
            "recent": F.sum("pts").over(window.rowsBetween(-4, 0)),
            "mark": F.when(is_marker, F.col("id")),
        }

    group_window = Window.partitionBy("club").orderBy("id")
    expected_df = skewed.withColumns(derive_columns(group_window)).withColumn(
        "mark", F.last("mark", True).over(group_window)
    )
    actual_df = apply_lookback_window(
        skewed,
        "club",
        ["id"],
        derive_columns,
        reach=4,
        carry=["mark"],
        block_rows=block_rows,
    )
    assert_rows(actual_df.drop(SEQUENCE_COLUMN), expected_df.collect())


@pytest.mark.parametrize("value_type", ["bigint", "string"])
def test_latest_per_key_keeps_entire_row_including_nulls(spark, value_type):
    df = spark.createDataFrame(
        [(1, 5, 1), (1, None, 2), (1, None, 2), (2, 7, 1)],
        "id int, pts int, fetched_at int",
    )
    latest_df = latest_per_key(
        df.withColumn("pts", F.col("pts").cast(value_type)), ["id"]
    )
    assert_rows(
        latest_df.withColumn("pts", F.col("pts").cast("int")), [(1, None, 2), (2, 7, 1)]
    )


@pytest.mark.parametrize(("width", "is_broadcast"), [(1, True), (1000, False)])
def test_join_side_is_broadcast_only_within_size_threshold(
    spark, skewed, configure, width, is_broadcast
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "10k",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
    lookup_df = spark.range(50).select(
        F.col("id").alias("club"), F.array(F.repeat(F.lit("x"), width)).alias("names")
    )
    assert (
        "Broadcast"
        in final_plan(skewed.join(broadcast_if_small(lookup_df), "club", "left"))
    ) == is_broadcast


def test_bloom_prefilter_uses_broadcast_and_keeps_all_matches_with_few_false_positives(
    spark,
):
    df = spark.range(200_000).selectExpr("id", "string(id % 7) AS club")
    filtered_df = bloom_prefilter(
        df, df.filter("id % 4 = 0").selectExpr("club", "int(id) AS id")
    )
    assert (
        filtered_df.filter("id % 4 = 0").count() == 50_000
        and filtered_df.count() < 50_100
    )
    assert "BroadcastHashJoin" in final_plan(filtered_df.limit(1))


@pytest.mark.parametrize("limit", ["1k", "-1"])
def test_bloom_prefilter_is_skipped_when_it_exceeds_broadcast_threshold(
    spark, configure, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    df = spark.range(200_000)
    assert bloom_prefilter(df, df.filter("id % 4 = 0")) is df


@pytest.mark.parametrize("limit", ["10m", "64b", "-1"])
def test_prefiltered_join_matches_standard_join(skewed, configure, limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    right_df = skewed.filter("club < 9 OR club IS NULL").groupBy("club").count()
    assert_rows(
        prefiltered_join(skewed, right_df, ["club"]),
        skewed.join(right_df, "club").collect(),
    )


def test_hot_key_is_salted_when_summary_is_too_large_to_broadcast(spark, as_if_large):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, NULL, id % 500) AS pts"
    )
    summary_df = (
        df.filter("pts IS NULL OR pts > 9")
        .groupBy("pts")
        .count()
        .withColumn("copies", F.col("count"))
    )
    joined_df = join_group_summary(df, summary_df, ["pts"], "left")
    expected_count = F.when(
        F.expr("pts IS NULL OR pts > 9"), F.count("*").over(Window.partitionBy("pts"))
    )
    assert_rows(joined_df, df.withColumn("copies", expected_count).collect())
    assert max_partition_fraction(joined_df) < 0.35


def test_aqe_splits_skewed_partition_when_join_side_is_too_large_to_broadcast(
    spark, as_if_large, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 100) AS pts"
    )
    assert "skew=true" in final_plan(
        df.join(broadcast_if_small(df.groupBy("pts").count()), "pts")
    )
