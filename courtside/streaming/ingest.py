"""Streaming ingestion into the warehouse's raw tables. Each call loads the data added since the previous run."""

from pyspark.sql import DataFrame

from courtside.operators.games import flatten_games
from courtside.plans.uploads import load_uploads
from courtside.schemas import get_raw_schema
from courtside.session import materialize, run_concurrently
from courtside.sources.batches import write_batch
from courtside.sources.inputs import repartition_small_scan
from courtside.sources.landing import read_landed
from courtside.sources.payloads import SCOREBOARD_SERVICE, entries, unreadable
from courtside.sources.uploads import UPLOAD_FEEDS
from courtside.sources.warehouse import RECORD_NO, SOURCE_ID, Warehouse
from courtside.streaming.runner import drain, fetch_log


def incremental_ingest(
    landing: str, feed: str, warehouse: Warehouse, checkpoint: str
) -> None:
    """Append each file under ``<landing>/<feed>``, including subdirectories, exactly once.

    Files are tracked by path, so every delivery needs a unique file name or directory. For files that are
    overwritten in place, see :func:`courtside.plans.changed_files.load_changed_files`.
    """
    warehouse.create_raw_tables([feed])
    reader = warehouse.spark.readStream.option("recursiveFileLookup", "true")
    stream_df = read_landed(
        reader, feed, f"{landing}/{feed}", get_raw_schema(feed, warehouse.variant)
    )
    drain(
        stream_df,
        checkpoint,
        lambda batch_df, batch_id: warehouse.load_append(batch_df, feed, batch_id),
    )


def ingest_scores(payloads: DataFrame, warehouse: Warehouse, checkpoint: str) -> None:
    """Append games from streamed scoreboard responses, deduplicated by fetch ID. Quarantine malformed responses."""
    warehouse.create_raw_tables(["scores"])
    processed_fetches = fetch_log(warehouse.spark, f"{warehouse.root}/fetch_log/scores")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        responses_df = materialize(
            processed_fetches.unseen(
                SCOREBOARD_SERVICE.parse(repartition_small_scan(batch_df)), batch_id
            )
        )
        games_df = flatten_games(entries(responses_df)).withColumnsRenamed(
            {"fetch_id": SOURCE_ID, "entry_no": RECORD_NO}
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.load_append(games_df, "scores", batch_id),
            lambda: write_batch(
                unreadable(responses_df),
                warehouse.quarantine_path("scores_payloads"),
                batch_id,
            ),
            lambda: processed_fetches.store(responses_df.select("fetch_id"), batch_id),
        )

    drain(payloads, checkpoint, process_batch)


def ingest_uploads(uploads: DataFrame, warehouse: Warehouse, checkpoint: str) -> None:
    """Route each streamed upload to its feed's raw table. Rejected files are quarantined without failing the stream."""
    warehouse.create_raw_tables(UPLOAD_FEEDS)
    drain(
        uploads,
        checkpoint,
        lambda batch_df, batch_id: load_uploads(batch_df, warehouse, batch_id),
    )
