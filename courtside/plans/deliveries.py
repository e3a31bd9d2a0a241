"""Exactly-once ingestion of API responses, including partial and late-arriving deliveries.

New responses for a run date form a batch named after that date: ``2024-06-21``, then ``2024-06-21.2`` and so on.
A batch is recorded after its files land and before it is loaded, so an interrupted run resumes from those
files. Stored batches are never rewritten from the source, so the source need not retain delivered payloads.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from courtside.operators.joins import join_null_safe, prefiltered_join
from courtside.schemas import get_raw_schema
from courtside.session import cached, run_concurrently
from courtside.sources.batches import BATCH_COLUMN, read_batches, write_batch
from courtside.sources.inputs import repartition_small_scan
from courtside.sources.landing import land, read_landed
from courtside.sources.payloads import ServiceSpec, entries, unreadable
from courtside.sources.warehouse import Warehouse


def batch_run_date() -> Column:
    """Extract the run date from the ``_batch`` column."""
    return F.substring_index(BATCH_COLUMN, ".", 1).cast("date")


def _parse_batch_date(batch: str) -> date:
    return date.fromisoformat(batch.partition(".")[0])


@dataclass(frozen=True)
class BatchFeed:
    """A feed whose API responses are flattened and appended to the raw ``table``.

    If ``distinct_per_day`` is set, late batches are deduplicated against that day's existing Parquet files.
    """

    table: str
    service: ServiceSpec
    flatten: Callable[[DataFrame], DataFrame]
    distinct_per_day: bool = False

    def load(
        self,
        payloads: DataFrame,
        warehouse: Warehouse,
        landing: str,
        run_dates: Collection[date] | None = None,
    ) -> list[date]:
        """Land and load the pending ``payloads`` for ``run_dates`` in one pass, and return the loaded dates."""
        source_df = payloads.select("fetch_id", "run_date", "fetched_at", "payload")
        if run_dates is not None:
            source_df = source_df.filter(F.col("run_date").isin(*run_dates))
        self._land_new(
            source_df,
            warehouse,
            f"{landing}/{self.table}/{uuid.uuid4().hex[:12]}",
            run_dates or (),
        )

        pending = {
            batch: meta
            for batch, meta in warehouse.loaded_batches(self.table).items()
            if not meta["loaded"]
        }
        schema = StructType(
            [*get_raw_schema(self.table), StructField(BATCH_COLUMN, StringType())]
        )
        for path in sorted({meta["files"] for meta in pending.values()}):
            warehouse.load_append(
                read_landed(warehouse.spark.read, self.table, path, schema), self.table
            )
        if pending:
            warehouse.record_batches(
                self.table,
                {batch: {**meta, "loaded": True} for batch, meta in pending.items()},
            )
        return sorted(set(map(_parse_batch_date, pending)))

    def _land_new(
        self,
        source_df: DataFrame,
        warehouse: Warehouse,
        path: str,
        run_dates: Collection[date],
    ) -> None:
        spark = warehouse.spark
        batch_log = warehouse.loaded_batches(self.table)
        pending_df, pending_dates = _get_pending_payloads(
            source_df, batch_log, run_dates
        )
        if not pending_dates:
            return
        batch_counts = Counter(map(_parse_batch_date, batch_log))
        batches = [
            f"{day}.{batch_counts[day] + 1}" if batch_counts[day] else str(day)
            for day in pending_dates
        ]
        map_args = ", ".join(
            f"DATE '{day}', '{batch}'" for day, batch in zip(pending_dates, batches)
        )
        batch_expr = F.expr(f"map({map_args})[run_date]")
        fetch_log_path = warehouse.new_log_path(f"{self.table}_fetches")

        # With more dates than cores, partitioning by date reduces the file count and still uses every core.
        partition_columns = (
            ["run_date"]
            if len(pending_dates) > spark.sparkContext.defaultParallelism
            else []
        )
        with cached(
            self.service.parse(repartition_small_scan(pending_df, *partition_columns))
        ) as responses_df:
            # Run this write first to populate the cache; otherwise each concurrent writer would parse the responses.
            responses_df.select("fetch_id", "run_date").write.parquet(fetch_log_path)
            flat_df = self.flatten(entries(responses_df).select("run_date", "entry"))
            flat_df = flat_df.select(*get_raw_schema(self.table).names, "run_date")
            landed_paths = {
                meta["files"]
                for name, meta in batch_log.items()
                if _parse_batch_date(name) in pending_dates
            }
            if self.distinct_per_day and landed_paths:
                flat_df = _exclude_landed_rows(flat_df, landed_paths, pending_dates)
            quarantine_path = warehouse.quarantine_path(f"{self.table}_payloads")
            run_concurrently(
                spark,
                lambda: land(
                    flat_df.withColumn(BATCH_COLUMN, batch_expr).drop("run_date"),
                    self.table,
                    path,
                    by=BATCH_COLUMN,
                ),
                lambda: write_batch(
                    unreadable(responses_df).withColumn(BATCH_COLUMN, batch_expr),
                    quarantine_path,
                ),
            )
        meta = {"files": path, "fetches": fetch_log_path, "loaded": False}
        warehouse.record_batches(self.table, dict.fromkeys(batches, meta))


def _collect_run_dates(df: DataFrame) -> set[date]:
    return set(df.agg(F.collect_set("run_date")).first()[0])


def _get_pending_payloads(
    source_df: DataFrame, batch_log: Mapping[str, dict], run_dates: Collection[date]
) -> tuple[DataFrame, list[date]]:
    """Return unbatched payloads and their dates. A fetch delivered n times is pending until n copies have landed.

    If ``source_df`` is filtered to ``run_dates`` and one of them has a batch, one pass finds both new and late dates.
    """
    landed_dates = set(map(_parse_batch_date, batch_log))
    existing_dates = landed_dates.intersection(run_dates)
    if not existing_dates:
        dates = _collect_run_dates(source_df)
        existing_dates = dates & landed_dates
        if not existing_dates:
            return source_df.filter(F.col("run_date").isin(*dates)), sorted(dates)

    log_paths = sorted(
        {
            meta["fetches"]
            for batch, meta in batch_log.items()
            if _parse_batch_date(batch) in existing_dates
        }
    )
    is_existing_date = F.col("run_date").isin(*existing_dates)
    # All fetches for a new date are pending, so their individual IDs are not needed.
    fetches_df = source_df.select(
        F.when(is_existing_date, F.col("fetch_id")).alias("fetch_id"), "run_date"
    )
    logged_df = (
        source_df.sparkSession.read.schema(fetches_df.schema)
        .parquet(*log_paths)
        .filter(is_existing_date)
    )
    deltas_df = fetches_df.withColumn("copies", F.lit(1)).union(
        logged_df.withColumn("copies", F.lit(-1))
    )
    pending_df = (
        deltas_df.groupBy(*fetches_df.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") > 0)
    )
    dates = _collect_run_dates(pending_df)
    new_df = source_df.filter(F.col("run_date").isin(*dates - existing_dates))
    late_dates = dates & existing_dates
    if not late_dates:
        return new_df, sorted(dates)

    late_df = prefiltered_join(
        source_df.filter(F.col("run_date").isin(*late_dates)),
        pending_df,
        fetches_df.columns,
    )
    replicated_df = late_df.dropDuplicates(["fetch_id"]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return new_df.union(replicated_df.select(*source_df.columns)), sorted(dates)


def _exclude_landed_rows(
    df: DataFrame, paths: Collection[str], run_dates: Collection[date]
) -> DataFrame:
    for path in sorted(paths):
        landed_df = read_batches(df.sparkSession, path, df.drop("run_date").schema)
        landed_df = landed_df.withColumn("run_date", batch_run_date()).filter(
            F.col("run_date").isin(*run_dates)
        )
        df = join_null_safe(df, landed_df, df.columns, "left_anti")
    return df
