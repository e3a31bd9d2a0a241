"""Helpers for building small DataFrames in the corpus tests."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "count",
    "id",
    "member",
    "removed",
    "first",
    "shard",
    "digest",
    "position",
    "c0",
    "a.b",
)


def table(spark, schema: str, rows) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(list(rows), pa.struct(arrow_schema)))
    ).coalesce(2)


def documents(spark, rows) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def embeddings(spark, rows) -> DataFrame:
    converted_rows = (
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in rows
    )
    return table(spark, "vec_id long, embedding array<double>", converted_rows)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_cols)}
    )


def sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def random_text(seed: int, num_words: int) -> str:
    """Generate a deterministic sequence of synthetic words that differs for each seed."""
    rng = random.Random(seed)
    syllables = ["ka", "ro", "mi", "ten", "su", "val", "de", "pon"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))
