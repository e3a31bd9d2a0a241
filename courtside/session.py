"""Spark session setup, the shared working directory, and helpers for jobs that run multiple actions."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

T = TypeVar("T")

# These settings only affect performance and disk usage: every job returns the same rows without them.
_DEFAULT_SPARK_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("courtside")
    if master:
        builder = builder.master(master)
    defaults = {"spark.ui.enabled": "false", "spark.sql.session.timeZone": "UTC"}
    return builder.config(
        map={**defaults, **_DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    A session on a single machine falls back to a temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="courtside-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for a single job run."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so they are computed once and survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, which suits wide rows and allows column pruning."""
    spark = rows.sparkSession
    path = new_work_dir(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute global ``aggregates`` (as JSON values) in the same pass."""
    observed_df = rows.observe(
        "measured", *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    materialized_df = materialize(observed_df)
    # Avoid pyspark.sql.Observation: once a Spark 4.1 session has used one, fitted MLlib models
    # can no longer be sent to its executors.
    metrics = observed_df._jdf.queryExecution().observedMetrics()
    return materialized_df, json.loads(metrics.apply("measured").json())


def reset_plan_statistics(rows: DataFrame) -> DataFrame:
    """Return ``rows`` without the optimizer's size estimate, for loops that join their state more than once.

    Checkpointing preserves the estimate, and such a loop squares it on every iteration until planning stalls.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema()), spark
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context, for reuse across multiple writes. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently. All finish before the first failure is raised."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
