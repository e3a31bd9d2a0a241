"""Jobs that validate, load and publish desk uploads, and maintain their load history and current snapshots."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from courtside.operators.joins import broadcast_if_small, prefiltered_join
from courtside.operators.latest import latest_per_key
from courtside.operators.sequences import SEQUENCE_COLUMN, apply_lookback_window
from courtside.session import cached, materialize, run_concurrently, store
from courtside.sources.batches import BATCH_COLUMN, read_batches, write_batch
from courtside.sources.files import save_parquet, write_parquet
from courtside.sources.keyed import KeyedTable, is_newer
from courtside.sources.landing import publish_files
from courtside.sources.uploads import (
    ACCEPTED_STATUSES,
    UPLOAD_FEEDS,
    get_accepted_records,
    check_uploads,
    parse_stats_by_header,
)
from courtside.sources.warehouse import RECORD_NO, SOURCE_ID, Warehouse

UPLOAD_ORDER = ("landed_at", "file_id")

_UPLOAD_ID_COLUMNS = ("file_id", "feed", "object_key", "landed_at")
_VALIDATION_COLUMNS = ("status", "records", "bad_records", "first_bad")
_UPLOAD_LOG_SCHEMA = "file_id bigint, feed string, object_key string, landed_at timestamp_ntz, status string"


def _log_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/upload_log"


def _to_quarantine_records(validated_df: DataFrame) -> DataFrame:
    return validated_df.select(
        *_UPLOAD_ID_COLUMNS, F.col("status").alias("reason"), "first_bad", "body"
    )


def _with_lineage_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"file_id": SOURCE_ID, "record_no": RECORD_NO})


def validate_uploads(uploads_df: DataFrame, report_path: str) -> DataFrame:
    """Write and return a validation report with each upload's status and first invalid record. Nothing is loaded."""
    return save_parquet(
        check_uploads(uploads_df).select(
            "file_id", "feed", "object_key", *_VALIDATION_COLUMNS
        ),
        report_path,
    )


def load_uploads(
    uploads_df: DataFrame,
    warehouse: Warehouse,
    batch: str,
    feeds: tuple[str, ...] = UPLOAD_FEEDS,
) -> None:
    """Append the valid uploads of ``feeds`` to their raw tables as ``batch``, and quarantine the rest.

    Each file is loaded in full or not at all. Every validation result is written to the warehouse's upload log.
    """
    validated_df = store(check_uploads(uploads_df, feeds), "checked-uploads")
    rejected_df = _to_quarantine_records(
        validated_df.filter(~F.col("status").isin(*ACCEPTED_STATUSES))
    )

    def append_feed(feed: str) -> None:
        warehouse.load_append(
            _with_lineage_columns(get_accepted_records(validated_df, feed)), feed, batch
        )

    run_concurrently(
        warehouse.spark,
        partial(write_batch, rejected_df, warehouse.quarantine_path("uploads"), batch),
        partial(
            write_batch,
            validated_df.select(*_UPLOAD_ID_COLUMNS, *_VALIDATION_COLUMNS),
            _log_path(warehouse),
            batch,
        ),
        *(partial(append_feed, feed) for feed in feeds),
    )


def _aggregate_stored_rows_by_file(
    warehouse: Warehouse, feeds: Sequence[str]
) -> DataFrame:
    def read_points(feed: str) -> DataFrame:
        points_column = "home_score" if feed == "scores" else "pts"
        return warehouse.scan_table(feed).select(
            F.col(SOURCE_ID).alias("file_id"), F.col(points_column).alias("amount")
        )

    grouped_by_file = reduce(DataFrame.union, map(read_points, feeds)).groupBy(
        "file_id"
    )
    return grouped_by_file.agg(
        F.count("*").alias("row_count"), F.sum("amount").alias("total")
    )


def get_upload_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each logged upload with an ``accepted`` flag and the ``row_count`` and ``total`` points loaded from it."""
    log_df = read_batches(warehouse.spark, _log_path(warehouse), _UPLOAD_LOG_SCHEMA)
    outcomes_df = log_df.join(
        _aggregate_stored_rows_by_file(warehouse, UPLOAD_FEEDS), "file_id", "left"
    )
    return outcomes_df.withColumn(
        "accepted", F.col("status").isin(*ACCEPTED_STATUSES)
    ).fillna(0, ["row_count", "total"])


def compute_daily_upload_metrics(warehouse: Warehouse) -> DataFrame:
    """Count accepted and rejected files, and sum the loaded rows and points, per feed and landing date."""
    grouped_by_day = get_upload_outcomes(warehouse).groupBy(
        "feed", F.col("landed_at").cast("date").alias("landed_on")
    )
    return grouped_by_day.agg(
        F.count_if("accepted").alias("files_accepted"),
        F.count_if(~F.col("accepted")).alias("files_rejected"),
        F.sum("row_count").alias("row_count"),
        F.sum("total").alias("total"),
    )


def combine_stats_uploads(uploads_df: DataFrame, output_dir: str) -> DataFrame:
    """Write and return all valid records from the season CSV uploads, which may have different columns.

    Unlike a strict load, this rejects invalid records individually and writes them to ``<output_dir>/quarantine``
    with a reason.
    """
    with cached(parse_stats_by_header(uploads_df)) as parsed_df:
        valid_df = save_parquet(
            parsed_df.filter(F.isnull("fault")).drop("fault", "line"),
            f"{output_dir}/rows",
        )
        rejected_df = parsed_df.filter(F.isnotnull("fault")).select(
            "file_id", F.col("fault").alias("reason"), "line"
        )
        write_parquet(rejected_df, f"{output_dir}/quarantine")
    return valid_df


def publish_latest_uploads(uploads_df: DataFrame, landing_dir: str) -> None:
    """Write each object's latest upload to its path under ``landing_dir``, whether or not it is valid."""
    latest_df = latest_per_key(
        uploads_df.select("object_key", *UPLOAD_ORDER), ["object_key"], UPLOAD_ORDER
    )
    publish_files(
        prefiltered_join(
            uploads_df, latest_df.select("file_id"), ["file_id"], "left_semi"
        ),
        landing_dir,
    )


def update_load_history(uploads_df: DataFrame, path: str, batch: str) -> DataFrame:
    """Upsert ``uploads_df`` into the load history at ``path``, and return the full history.

    Each upload of an object gets a ``version`` and an ``action``: ``first``, ``skipped`` if it matches the
    previous version, or ``changed``. Bodies are compared by digest, so they are neither shuffled nor stored.
    Late-arriving uploads are inserted in order among the existing versions.
    """
    history_table = KeyedTable(uploads_df.sparkSession, path, ["file_id"])
    digests_df = materialize(
        uploads_df.select(
            "object_key",
            *UPLOAD_ORDER,
            F.octet_length("body").cast("bigint").alias("size_bytes"),
            F.unhex(F.sha2("body", 256)).alias("digest"),
        )
    )
    if history_table.exists():
        existing_df = prefiltered_join(
            history_table.read(),
            digests_df.select("object_key").distinct(),
            ["object_key"],
            "left_semi",
        )
        digests_df = digests_df.unionByName(
            existing_df.select(*digests_df.columns)
        ).distinct()

    def detect_changes(window: WindowSpec) -> dict[str, Column]:
        previous_digest = F.lag("digest").over(window)
        is_unchanged = previous_digest.eqNullSafe(F.col("digest"))
        return {
            "action": F.when(previous_digest.isNull(), "first")
            .when(is_unchanged, "skipped")
            .otherwise("changed"),
            "loaded_file_id": F.when(~is_unchanged, F.col("file_id")),
            "first_serial": F.when(previous_digest.isNull(), F.col(SEQUENCE_COLUMN)),
        }

    changes_df = apply_lookback_window(
        digests_df,
        "object_key",
        UPLOAD_ORDER,
        detect_changes,
        carry=["loaded_file_id", "first_serial"],
    )
    versioned_df = changes_df.withColumn(
        "version", F.col(SEQUENCE_COLUMN) - F.col("first_serial") + 1
    )
    history_table.merge(versioned_df.drop(SEQUENCE_COLUMN, "first_serial"), batch)
    return history_table.read().select(
        "file_id", "object_key", "version", "action", "size_bytes", "loaded_file_id"
    )


class DeskSnapshotStore:
    """Maintains each desk's latest valid, non-empty upload in the warehouse's raw ``player_stats`` table.

    Each object has its own batch partition, so applying uploads rewrites only the snapshots that they replace.
    """

    def __init__(self, warehouse: Warehouse):
        warehouse.create_raw_tables(["player_stats"])
        self._warehouse = warehouse
        self._in_use = KeyedTable(
            warehouse.spark, f"{warehouse.root}/desk_uploads", ["object_key"]
        )
        self.quarantine_path = warehouse.quarantine_path("desk_uploads")

    def apply(self, uploads_df: DataFrame, batch: str) -> None:
        """Replace snapshots that have a newer valid file in ``uploads_df``, and quarantine invalid or empty files.

        After a partial failure, retrying with the same uploads completes the update.
        """
        validated_df = materialize(check_uploads(uploads_df, ("player_stats",)))
        is_valid = F.col("status") == "ok"

        def replace_snapshots() -> None:
            valid_df = validated_df.filter(is_valid).select("object_key", *UPLOAD_ORDER)
            latest_df = latest_per_key(valid_df, ["object_key"], UPLOAD_ORDER)
            active_df = self._in_use.merge(
                latest_df, batch, when=is_newer(*UPLOAD_ORDER)
            )
            to_load_df = prefiltered_join(
                validated_df, active_df.select("file_id"), ["file_id"], "left_semi"
            )
            records_df = _with_lineage_columns(
                get_accepted_records(to_load_df, "player_stats", "object_key")
            )
            object_batch = F.concat(F.lit("desk-"), F.md5("object_key"))
            self._warehouse.load_append(
                records_df.withColumn(BATCH_COLUMN, object_batch), "player_stats"
            )

        write_quarantine = partial(
            write_batch,
            _to_quarantine_records(validated_df.filter(~is_valid)),
            self.quarantine_path,
            batch,
        )
        run_concurrently(uploads_df.sparkSession, replace_snapshots, write_quarantine)

    def status(self) -> DataFrame:
        """Return each object's active upload, its row count and total points, and the count of newer rejected ones."""
        active_df = self._in_use.read().select(
            "object_key", "file_id", F.struct(*UPLOAD_ORDER).alias("upload")
        )
        rejected_counts_df = (
            read_batches(
                self._warehouse.spark, self.quarantine_path, _UPLOAD_LOG_SCHEMA
            )
            .join(broadcast_if_small(active_df.drop("file_id")), "object_key", "left")
            .filter(F.isnull("upload") | (F.struct(*UPLOAD_ORDER) > F.col("upload")))
            .groupBy("object_key")
            .agg(F.count_distinct("file_id").alias("newer_refused"))
        )
        file_totals_df = _aggregate_stored_rows_by_file(
            self._warehouse, ["player_stats"]
        ).withColumnRenamed("total", "total_pts")
        metric_columns = ["row_count", "total_pts", "newer_refused"]
        status_df = active_df.join(file_totals_df, "file_id", "left").join(
            rejected_counts_df, "object_key", "full"
        )
        return status_df.select("object_key", "file_id", *metric_columns).fillna(
            0, metric_columns
        )
