"""Incremental loads from a landing directory whose files are overwritten in place."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.plans.uploads import load_uploads, get_upload_outcomes
from courtside.sources.landing import (
    METADATA_FILE_PATTERN,
    PARTIAL_FILE_PATTERN,
    list_landing_files,
    with_contents,
)
from courtside.sources.uploads import UPLOAD_FEEDS
from courtside.sources.warehouse import Warehouse

_RUN_LOG_TABLE = "changed_files"
_SEEN_FILES_SCHEMA = "run_no int, file_id long, object_key string, feed string, landed_at timestamp_ntz, digest binary, body string"


def infer_feed_from_path() -> Column:
    """Infer the feed from the file name in ``path``, returning null for metadata files and unmatched names."""
    file_name = F.when(
        ~F.col("path").rlike(METADATA_FILE_PATTERN), F.substring_index("path", "/", -1)
    )
    return F.coalesce(
        *(
            F.when(file_name.contains(feed), feed)
            for feed in ("top_100", "player_stats", "scores")
        )
    )


def _read_seen_files(warehouse: Warehouse, *run_metadata: dict) -> DataFrame:
    return warehouse.spark.read.schema(_SEEN_FILES_SCHEMA).parquet(
        *(meta["files"] for meta in run_metadata)
    )


def _complete_pending_runs(warehouse: Warehouse) -> None:
    for run_id, meta in warehouse.loaded_batches(_RUN_LOG_TABLE).items():
        if not meta["loaded"]:
            load_uploads(
                _read_seen_files(warehouse, meta).filter(F.isnotnull("body")),
                warehouse,
                run_id,
            )
            warehouse.record_batches(_RUN_LOG_TABLE, {run_id: {**meta, "loaded": True}})


def load_changed_files(
    landing: str, warehouse: Warehouse, feed_mapping: DataFrame | None = None
) -> int:
    """Append the files in ``landing`` whose content changed since the previous run, and return the run number.

    Like any upload, a changed file is loaded or quarantined in full. ``feed_mapping`` maps each ``object_key`` to
    its ``feed``; if omitted, :func:`infer_feed_from_path` is used. Files without a feed are ignored.

    Each run checkpoints a digest of every file and a copy of the changed ones, then loads from that checkpoint.
    The next call completes any interrupted run first, even if the source files have since been overwritten.
    """
    warehouse.create_raw_tables(UPLOAD_FEEDS)
    _complete_pending_runs(warehouse)
    previous_runs = list(warehouse.loaded_batches(_RUN_LOG_TABLE).values())
    run_no = len(previous_runs) + 1

    files_df = list_landing_files(warehouse.spark, landing, hidden=PARTIAL_FILE_PATTERN)
    if feed_mapping is None:
        files_df = files_df.withColumn("feed", infer_feed_from_path()).filter(
            F.isnotnull("feed")
        )
    else:
        files_df = files_df.join(
            feed_mapping.select(F.col("object_key").alias("path"), "feed").distinct(),
            "path",
        )
    if previous_runs:
        previous_df = _read_seen_files(warehouse, previous_runs[-1]).selectExpr(
            "object_key AS path", "digest AS previous"
        )
        files_df = files_df.join(previous_df, "path", "left")

    digest = F.unhex(F.sha2("content", 256))
    is_changed = ~digest.eqNullSafe(F.col("previous")) if previous_runs else F.lit(True)
    checkpoint_df = with_contents(files_df, landing).select(
        F.lit(run_no).alias("run_no"),
        F.xxhash64(F.lit(run_no), "path").alias("file_id"),
        F.col("path").alias("object_key"),
        "feed",
        F.col("modified_at").alias("landed_at"),
        digest.alias("digest"),
        F.when(is_changed, F.col("content").cast("string")).alias("body"),
    )
    checkpoint_path = warehouse.new_log_path(_RUN_LOG_TABLE)
    checkpoint_df.write.parquet(checkpoint_path)
    warehouse.record_batches(
        _RUN_LOG_TABLE,
        {f"files-{run_no:06d}": {"files": checkpoint_path, "loaded": False}},
    )
    _complete_pending_runs(warehouse)
    return run_no


def build_run_report(warehouse: Warehouse) -> DataFrame:
    """Report each file's outcome per run (loaded, rejected or skipped), with cumulative row and point totals."""
    completed_runs = [
        meta
        for meta in warehouse.loaded_batches(_RUN_LOG_TABLE).values()
        if meta["loaded"]
    ]
    outcomes_df = get_upload_outcomes(warehouse).select(
        "file_id", "accepted", "row_count", "total"
    )
    files_df = (
        _read_seen_files(warehouse, *completed_runs)
        .join(outcomes_df, "file_id", "left")
        .fillna(0, ["row_count", "total"])
    )
    cumulative_window = Window.partitionBy("object_key").orderBy("run_no")
    return files_df.select(
        "run_no",
        "object_key",
        "feed",
        F.when(F.isnull("accepted"), "skipped")
        .when(F.col("accepted"), "loaded")
        .otherwise("rejected")
        .alias("action"),
        F.col("row_count").alias("rows_added"),
        F.sum("row_count").over(cumulative_window).alias("row_count"),
        F.sum("total").over(cumulative_window).alias("total"),
    )
