"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.components import connected_components
from courtside.llm.hamming import link_fingerprints
from courtside.llm.tables import derive_column, document_key, clean_text
from courtside.operators.joins import (
    broadcast_if_small,
    apply_join_hint,
    join_group_summary,
    total_bytes,
)
from courtside.session import materialize, materialize_with_metrics

_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 ``text`` as a signed 64-bit integer.

    Text is lowercased (ASCII only) and split on ASCII whitespace. A bit is set if it is set in the XXH64 of more
    than half of the shingles, counting duplicates. Text with fewer than ``shingle_words`` words forms a single
    shingle, and text with no words hashes to zero.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        batch_size = min(_SHINGLES_PER_BATCH, num_shingles - start)
        shingles = map(
            b" ".join,
            zip(
                *(words[i : i + batch_size] for i in range(start, start + shingle_size))
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", batch_size
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(batch_size, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _with_fingerprint(members: DataFrame, shingle_words: int) -> DataFrame:
    hash_fn = partial(fingerprint, shingle_words=shingle_words)
    field = pa.field("fingerprint", pa.int64())
    return materialize(
        derive_column(
            members,
            clean_text("text").cast("binary"),
            field,
            lambda: hash_fn,
            drop=["text"],
        )
    )


def _with_group_representative(
    members: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Label (``member``, ``text``) rows with their ``fingerprint`` and their component's minimum member, ``first``."""
    fingerprints = _with_fingerprint(members, shingle_words)
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("member").alias("first"), F.count("*").alias("count")
        )
    )
    roots = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(
        broadcast_if_small(roots), "fingerprint", "left"
    ).select(
        "fingerprint",
        "first",
        F.col("count").alias("rows"),
        F.coalesce("root", "fingerprint").alias("root"),
    )
    representatives = with_roots.groupBy("root").agg(
        F.min("first").alias("first"), F.count("*").alias("count")
    )
    labelled = (
        join_group_summary(with_roots.drop("first"), representatives, ["root"])
        .drop("root")
        .withColumnRenamed("rows", "count")
    )
    return join_group_summary(fingerprints, labelled, ["fingerprint"])


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Return each row's id, signed 64-bit ``fingerprint`` and ``component_id``, dropping all other columns.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the minimum id in the
    row's connected component. No matching pair is missed. Fingerprints are deduplicated before comparison.

    Null and empty texts have fingerprint zero, which is linked like any other. Each input row produces one output
    row, including duplicate rows and ids. Rows with null ids are linked as usual, and a group with only null ids
    has a null ``component_id``.
    """
    members = docs.select(F.col(id_column).alias("member"), F.col(text).alias("text"))
    grouped = _with_group_representative(members, shingle_words, max_distance)
    return grouped.select(
        F.col("member").alias(id_column),
        "fingerprint",
        F.col("first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Keep the row with the minimum id in each of the :func:`near_duplicate_groups`, with its columns unchanged.

    Null ids sort last. Only one row per group is kept, even if ids or whole rows are duplicated. Texts are joined
    only against the keys of dropped or duplicated rows, avoiding a shuffle when those are small enough to broadcast.
    """
    join_key = document_key(id_column, text).alias("member")
    grouped = _with_group_representative(
        docs.select(join_key, F.col(text).alias("text")), shingle_words, max_distance
    )
    key_counts = grouped.groupBy(
        "member", (F.col("member") == F.col("first")).alias("is_first")
    ).count()
    duplicate_keys = key_counts.filter(~F.col("is_first") | (F.col("count") > 1)).drop(
        "count"
    )
    duplicate_keys, metrics = materialize_with_metrics(
        duplicate_keys,
        size=total_bytes(duplicate_keys),
        repeated=F.count_if("is_first"),
    )
    keyed_docs = docs.select(join_key, F.struct("*").alias("row"))
    deduplicated = keyed_docs.join(
        apply_join_hint(duplicate_keys, metrics["size"]), "member", "left_anti"
    )
    if metrics["repeated"]:
        representative_keys = apply_join_hint(
            duplicate_keys.filter("is_first"), metrics["size"]
        )
        deduplicated = deduplicated.union(
            keyed_docs.join(representative_keys, "member", "left_semi").dropDuplicates(
                ["member"]
            )
        )
    return deduplicated.select("row.*")
