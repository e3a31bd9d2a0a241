"""Helpers for running streams with the ``availableNow`` trigger and deduplicating across micro-batches."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside.operators.joins import broadcast_if_small, bloom_prefilter
from courtside.session import materialize_with_metrics
from courtside.sources.batches import BATCH_COLUMN, read_batches, write_batch
from courtside.sources.files import empty_table
from courtside.sources.folders import Folder

_BUCKET = "_zone"
_NUM_BUCKETS = 4096


def drain(
    stream_df: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Pass all data added since the last run to ``batch_handler`` in micro-batches, then stop.

    ``batch_handler`` receives each batch's DataFrame and ID. A failed batch is replayed with the same rows and
    ID, which lets the handler write it exactly once. Batch IDs are unique across checkpoints.
    """
    checkpoint_dir = Folder(stream_df.sparkSession, checkpoint)

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = json.loads(checkpoint_dir.read_text("metadata"))["id"]
        batch_handler(batch_df, f"stream-{query_id[:8]}-{epoch_id:09d}")

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
    if not any(checkpoint_dir.find("commits/[0-9]*")):
        # No data has ever arrived. Process an empty batch so that the job's tables are still created.
        batch_handler(
            empty_table(stream_df.sparkSession, stream_df.schema), "stream-start"
        )


class DeduplicatedTable:
    """An append-only table that stores each non-null key once, however late its duplicates arrive.

    New rows are checked against the table itself, avoiding a watermark that drops late rows or an unbounded state store.
    ``bucket_expr`` is an integer derived from the key, such as a day number. A batch reads only the stored rows
    in its own buckets, and Parquet statistics let Spark skip the files that contain none of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        bucket_expr: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._zone = (
            F.lit(0)
            if bucket_expr is None
            else F.pmod(bucket_expr, _NUM_BUCKETS).cast("int")
        )

    def unseen(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Deduplicate ``df`` by key and drop keys already stored by a batch other than ``batch_id``."""
        deduplicated_df = df.dropDuplicates(self.keys)
        if not Folder(self.spark, self.path).exists():
            return deduplicated_df
        bucketed_df, metrics = materialize_with_metrics(
            deduplicated_df.withColumn(_BUCKET, self._zone),
            zones=F.collect_set(_BUCKET),
        )
        existing_df = read_batches(
            self.spark, self.path, bucketed_df.select(*self.keys, _BUCKET).schema
        )
        existing_keys_df = existing_df.filter(
            (F.col(BATCH_COLUMN) != batch_id) & F.col(_BUCKET).isin(*metrics["zones"])
        ).select(*self.keys)
        candidate_keys_df = bloom_prefilter(
            existing_keys_df, bucketed_df.select(*self.keys)
        )
        return bucketed_df.join(
            broadcast_if_small(candidate_keys_df), self.keys, "left_anti"
        ).select(*df.columns)

    def store(self, df: DataFrame, batch_id: str) -> None:
        """Write the output of :meth:`unseen` for ``batch_id``, overwriting any previous write of that batch."""
        write_batch(
            df.withColumn(_BUCKET, self._zone).sortWithinPartitions(_BUCKET),
            self.path,
            batch_id,
        )

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Deduplicate ``df`` and append the rows with new keys."""
        self.store(self.unseen(df, batch_id), batch_id)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the stored rows using ``schema``."""
        return read_batches(self.spark, self.path, schema).drop(BATCH_COLUMN)


def fetch_log(spark: SparkSession, path: str) -> DeduplicatedTable:
    """Return a job's table of processed fetch IDs. IDs increase monotonically, so they are bucketed by range."""
    return DeduplicatedTable(spark, path, ["fetch_id"], F.shiftright("fetch_id", 20))
