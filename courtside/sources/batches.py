"""Append-only Parquet tables partitioned by batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from courtside.sources.files import empty_table, write_parquet
from courtside.sources.folders import Folder

BATCH_COLUMN = "_batch"


def write_batch(rows: DataFrame, path: str, batch: str | None = None) -> None:
    """Write ``rows`` to the ``batch`` partition, or partition them by their ``_batch`` column if no batch is given.

    Rewriting a batch overwrites its partition, so retries and replays are idempotent.
    """
    if batch is None:
        write_parquet(rows, path, by=BATCH_COLUMN)
    elif "/" in batch:
        raise ValueError(f"A batch name can't hold a slash: {batch!r}")
    else:
        write_parquet(rows, f"{path}/{BATCH_COLUMN}={batch}")


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all batches with ``schema`` plus the ``_batch`` column. Return an empty DataFrame if there are none."""
    data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    full_schema = StructType([*data_schema, StructField(BATCH_COLUMN, StringType())])
    if not Folder(spark, path).exists():
        return empty_table(spark, full_schema)
    return spark.read.schema(full_schema).parquet(path)
