"""Strategies for joining a large table to a derived table whose size isn't known in advance."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from courtside.session import materialize_with_metrics

_FIELD_BYTES = 8

# A key is hot if its row count exceeds the average rows per task divided by this value.
_HOT_KEYS_PER_TASK = 4

# Offsets into a key's hash from which its three Bloom filter bit positions are read.
_BLOOM_HASH_SHIFTS = (40, 46, 52)
# Above this fill ratio the false positive rate exceeds 50%, so the filter isn't worth probing.
_MAX_BLOOM_FILL_RATIO = 0.8


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _size_in_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StringType | BinaryType):
        data_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        data_bytes = F.lit(
            sum(
                _size_in_bytes(value[field.name], field.dataType) for field in data_type
            )
        )
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        data_bytes = F.aggregate(
            value, F.lit(0), lambda acc, x: acc + _size_in_bytes(x, element_type)
        )
    else:
        return _FIELD_BYTES
    return F.zeroifnull(data_bytes) + _FIELD_BYTES


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    column_sizes = (
        _size_in_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return F.zeroifnull(F.sum(F.lit(sum(column_sizes))))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the session's broadcast threshold."""
    return size_bytes <= _get_broadcast_threshold(spark)


def apply_join_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``size_bytes`` is within the broadcast threshold, otherwise a sort-merge join."""
    return df.hint(
        "broadcast" if fits_broadcast(df.sparkSession, size_bytes) else "merge"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and mark it for broadcast only if its size is within the broadcast threshold.

    Broadcasting avoids shuffling the large side of the join. If ``df`` is too large it is shuffled, and
    because it is materialized rather than fused with the join, adaptive execution can split skewed partitions.
    """
    materialized, metrics = materialize_with_metrics(df, size=total_bytes(df))
    return apply_join_hint(materialized, metrics["size"])


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop most rows whose key is not in ``keys_df``, without shuffling ``df``. Matching rows are always kept.

    Uses a Bloom filter sized to the broadcast threshold: 10 MB gives a false positive rate of about 2% at four
    million keys. Returns ``df`` unchanged if broadcasting is disabled or the filter is saturated.
    """
    num_words = _get_broadcast_threshold(df.sparkSession) // (2 * _FIELD_BYTES)
    if num_words < 1:
        return df
    # Cast the keys, since equal values hash identically only when their types match.
    key_exprs = (
        f"try_cast(`{key}` AS {data_type})"
        for key, data_type in df.select(*keys_df.columns).dtypes
    )
    key_hash = f"xxhash64({', '.join(key_exprs)})"
    word_index = F.expr(f"pmod({key_hash}, {num_words})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))"
            for n in _BLOOM_HASH_SHIFTS
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    bloom_filter, metrics = materialize_with_metrics(
        bloom_filter, bits=F.zeroifnull(F.sum(F.bit_count("_bits")))
    )
    if metrics["bits"] > _MAX_BLOOM_FILL_RATIO * 64 * num_words:
        return df
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def prefiltered_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or semi join where most ``left`` rows are unmatched and needn't be shuffled.

    ``right`` is broadcast if it is small. Otherwise :func:`bloom_prefilter` reduces ``left`` before the shuffle.
    """
    right, metrics = materialize_with_metrics(right, size=total_bytes(right))
    if not fits_broadcast(left.sparkSession, metrics["size"]):
        left = bloom_prefilter(left, right.select(*keys))
    return left.join(apply_join_hint(right, metrics["size"]), list(keys), how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. The key columns appear once, taken from ``left``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to its ``summary``, which has one row per key with that key's row ``count``.

    A small summary is broadcast. For a large one, the counts identify hot keys: their rows are salted across
    all tasks, and their summary rows are replicated for each salt. The join is null-safe.
    """
    spark, count = df.sparkSession, F.col("count")
    summary, metrics = materialize_with_metrics(
        summary,
        size=total_bytes(summary.drop("count")),
        total=F.sum(count),
        most=F.max(count),
    )
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = (metrics["total"] or 0) / (_HOT_KEYS_PER_TASK * num_tasks)
    if (
        fits_broadcast(spark, metrics["size"])
        or (metrics["most"] or 0) <= skew_threshold
    ):
        return join_null_safe(
            df, apply_join_hint(summary.drop("count"), metrics["size"]), keys, how
        )

    is_hot = count > skew_threshold
    # Safe to broadcast: the threshold allows at most _HOT_KEYS_PER_TASK hot keys per task.
    hot_keys = F.broadcast(
        summary.filter(is_hot).select(*keys, F.lit(num_tasks).alias("_salt"))
    )
    salt = F.zeroifnull(F.spark_partition_id() % F.col("_salt"))
    salted = join_null_safe(df, hot_keys, keys, "left").withColumn("_salt", salt)
    replicas = summary.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_tasks - 1).otherwise(0))),
    )
    return join_null_safe(
        salted, replicas.drop("count").hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, pairs_per_task: int = 1_000_000
) -> DataFrame:
    """Perform a salted inner join on a ``key`` that may be skewed on both sides. Each input is read twice.

    Adaptive execution splits a join by input size, but here the skew is in the output. Each key's ``left`` rows
    are spread over enough salts for its output row count, and its ``right`` rows are replicated for each salt.
    """
    left_counts, right_counts = (
        df.groupBy(key).agg(F.count("*").alias(c))
        for df, c in ((left, "a"), (right, "b"))
    )
    salts_needed = F.least("a", F.ceil(F.col("a") / pairs_per_task * F.col("b"))).alias(
        "_salts"
    )
    hot_keys = broadcast_if_small(
        left_counts.join(right_counts, key)
        .select(key, salts_needed)
        .filter(F.col("_salts") > 1)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = left.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*left.columns), num_salts)
    )
    replicas = right.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = salted.drop("_salts").repartition(num_partitions, key, "_salt")
    return repartitioned.join(replicas.drop("_salts"), [key, "_salt"]).drop("_salt")
