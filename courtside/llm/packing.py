"""Bin-pack tokenized documents into fixed-capacity sequences, splitting only documents that exceed the capacity."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm import patterns
from courtside.llm.bpe import token_count
from courtside.llm.tables import columns_except
from courtside.llm.transducer import pack_ids
from courtside.llm.vocabulary import ID_TYPE
from courtside.operators.ranking import with_position
from courtside.session import store

_SLOT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in ("length", "first_sequence", "first_offset", "copies", "first", "last")
)


def split_into_chunks(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append ``end_id`` to each row's ``ids`` and split them into chunks of ``capacity``; the last may be shorter.

    Each chunk becomes a row with its ``ids``, zero-based index ``piece``, ``start`` offset in the document and
    ``length``, overwriting any columns with those names. Null or empty ids produce one chunk with only ``end_id``.
    """
    chunk_bytes = capacity * ID_TYPE.itemsize
    terminated = encoded.withColumn(
        "ids", F.concat(F.coalesce("ids", F.lit(b"")), F.lit(pack_ids([end_id])))
    )
    starts = F.sequence(F.lit(1), F.octet_length("ids"), F.lit(chunk_bytes))
    passthrough = F.struct(
        *columns_except(terminated, but=["ids", "piece", "start", "length"])
    ).alias("row")
    chunks = terminated.select(
        passthrough,
        F.posexplode(
            F.transform(starts, lambda start: F.substring("ids", start, chunk_bytes))
        ),
    )
    return chunks.select(
        "row.*",
        F.col("col").alias("ids"),
        F.col("pos").alias("piece"),
        (F.col("pos").cast("long") * capacity).alias("start"),
        token_count("col").alias("length"),
    )


def _build_slot_table(layouts: Sequence[patterns.Layout]) -> pa.Table:
    """Build a lookup table that assigns each layout and length a range of positions in the length-sorted chunks."""
    slots, sequence_id = [], 0
    for contents, repeats in layouts:
        offset = 0
        for length, copies in contents:
            slots.append((length, sequence_id, offset, copies, copies * repeats))
            offset += length * copies
        sequence_id += repeats
    rows, num_assigned = [], 0
    for *slot, num_chunks in sorted(slots):
        rows.append((*slot, num_assigned + 1, num_assigned + num_chunks))
        num_assigned += num_chunks
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(_SLOT_SCHEMA)))


def pack(
    chunks: DataFrame, capacity: int, order: Sequence[str], length: str = "length"
) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and ``offset``, packing rows contiguously into few sequences.

    Repeat counts for patterns of up to three lengths are fitted to the ``length`` histogram with non-negative
    least squares and rounded, and the remainder is packed with best fit. Only the histogram is collected to the
    driver. Chunks are then assigned to slots by their position in a range-partitioned sort, which spreads a skewed
    length across as many tasks as needed. Ties in length are broken by the ``order`` columns, nulls first.

    Duplicate rows each get a slot, and empty input produces empty output. Existing ``sequence_id`` and ``offset``
    columns are overwritten, and both are null for rows with a null or non-positive length. Raises ``ValueError``
    if any length exceeds ``capacity``.
    """
    valid_length = F.when(F.col(length) > 0, F.col(length).cast("long"))
    rows = store(
        chunks.select(F.struct("*").alias("row"), valid_length.alias("length")),
        "pieces",
    )
    capped_length = F.least("length", F.lit(capacity + 1))
    histogram = dict(
        rows.filter(F.isnotnull("length")).groupBy(capped_length).count().collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than {capacity}; cut them first."
        )

    # Safe to broadcast: the plan has a few layouts per distinct length, so its size is bounded by the capacity.
    slots = F.broadcast(
        chunks.sparkSession.createDataFrame(
            _build_slot_table(patterns.plan_packing(histogram, capacity))
        )
    )
    numbered = with_position(
        rows,
        [F.asc_nulls_last("length"), *(f"row.{name}" for name in order)],
        "position",
    )
    join_condition = (numbered["length"] == slots["length"]) & F.col(
        "position"
    ).between(F.col("first"), F.col("last"))
    return numbered.join(slots, join_condition, "left").select(
        *(
            F.col("row")[name].alias(name)
            for name in chunks.drop("sequence_id", "offset").columns
        ),
        F.expr("first_sequence + (position - first) DIV copies").alias("sequence_id"),
        (
            F.col("first_offset")
            + F.expr("(position - first) % copies") * slots["length"]
        ).alias("offset"),
    )


def assemble(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, with its ``ids`` and chunk start ``offsets``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    grouped = (
        packed.filter(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
    )
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    return grouped.select(
        "sequence_id", token_ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )
