"""JSON, CSV and Parquet writers, and strict loaders that enforce a given schema.

The loaders take ``spark.read`` or ``spark.readStream``, so batch and streaming loads follow the same rules.
A partition column, such as ``run_date=2024-06-21``, is loaded if the schema includes it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from courtside.functions.dates import season_name, utc_time
from courtside.functions.json_text import STRICT_JSON
from courtside.functions.numbers import cast_number
from courtside.functions.text import NULL_TOKENS, null_tokens
from courtside.schemas import INPUT_TABLE_SCHEMAS
from courtside.settings import FIRST_YEAR, LAST_YEAR
from courtside.sources.folders import claim_output_path

Reader = DataFrameReader | DataStreamReader

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Quoted fields may contain newlines, which makes CSV files non-splittable, so cap the rows per file.
_CSV_ROWS_PER_FILE = 500_000


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _make_overwrite_writer(
    rows: DataFrame, path: str, by: str | None
) -> DataFrameWriter:
    claim_output_path(rows.sparkSession, path)
    writer = rows.write.mode("overwrite")
    return (
        writer.partitionBy(by).option("partitionOverwriteMode", "dynamic")
        if by
        else writer
    )


def write_json_records(rows: DataFrame, path: str, by: str | None = None) -> None:
    """Write one JSON object per row, including null fields, and overwrite existing output.

    If ``by`` is set, partition by that column and replace only the partitions written (dynamic partition overwrite).
    """
    _make_overwrite_writer(rows, path, by).json(path, ignoreNullFields=False)


def write_csv(rows: DataFrame, path: str, by: str | None = None) -> None:
    """Write CSV with a header, overwriting existing output. See :func:`write_json_records` for ``by``."""
    _make_overwrite_writer(rows, path, by).options(
        **_CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE
    ).csv(path)


def write_parquet(rows: DataFrame, path: str, by: str | None = None) -> None:
    """Write Parquet, overwriting existing output. See :func:`write_json_records` for ``by``."""
    _make_overwrite_writer(rows, path, by).parquet(path)


def write_partitioned(rows: DataFrame, path: str, by: str) -> None:
    """Write Parquet partitioned by a low-cardinality column, without a shuffle, overwriting all existing output."""
    _make_overwrite_writer(rows, path, by).option(
        "partitionOverwriteMode", "static"
    ).parquet(path)


def save_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet and return a DataFrame that reads it back."""
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_columns_by_type(schema: StructType, data_type: DataType) -> list[str]:
    return [field.name for field in schema if field.dataType == data_type]


def _with_string_fields(schema: StructType, names: Sequence[str]) -> StructType:
    return StructType(
        [StructField(f.name, StringType()) if f.name in names else f for f in schema]
    )


def load_json_typed(
    reader: Reader, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Load JSON records by field name, ignoring extra keys. Malformed JSON or an invalid number fails the load.

    Each line, or each file if ``multi_line`` is set, contains one object or an array of objects.
    """
    numeric_columns = _get_columns_by_type(schema, LongType())
    strict_reader = reader.schema(_with_string_fields(schema, numeric_columns)).options(
        **STRICT_JSON
    )
    return cast_number(
        strict_reader.json(path, mode="FAILFAST", multiLine=multi_line), numeric_columns
    )


def load_csv_positional(reader: Reader, path: str, schema: StructType) -> DataFrame:
    """Load CSV by position, skipping each file's header. A wrong column count or an invalid number fails the load."""
    # With column pruning enabled, a query on a subset of columns wouldn't detect rows with the wrong column count.
    strict_reader = reader.schema(_with_string_fields(schema, schema.names)).options(
        **_CSV_OPTIONS, columnPruning="false"
    )
    df = null_tokens(
        strict_reader.csv(path, mode="FAILFAST", multiLine=True),
        _get_columns_by_type(schema, StringType()),
    )
    return cast_number(df, _get_columns_by_type(schema, LongType()), NULL_TOKENS)


def load_parquet_by_name(reader: Reader, path: str, schema: StructType) -> DataFrame:
    """Load Parquet, matching each file's column names case-insensitively. Timestamps must be ISO 8601 strings.

    Columns missing from a file are null, and columns not in the schema are never read.
    """
    timestamp_columns = _get_columns_by_type(schema, TimestampNTZType())
    df = reader.schema(_with_string_fields(schema, timestamp_columns)).parquet(path)
    return df.withColumns({name: utc_time(F.col(name)) for name in timestamp_columns})


def write_season_partitions(seasons_df: DataFrame, path: str) -> None:
    """Write leaderboard rows partitioned by season, overwriting only the seasons in ``seasons_df``."""
    # Rebalancing produces reasonably sized files in each partition and splits skewed seasons.
    write_parquet(seasons_df.hint("rebalance", "season"), path, by="season")


def scan_season_leaders(
    spark: SparkSession,
    path: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Read the season partitions from ``first_year`` to ``last_year``, including the ``season`` partition column."""
    seasons_df = spark.read.schema(INPUT_TABLE_SCHEMAS["player_seasons"]).parquet(path)
    in_range_df = seasons_df.filter(
        F.col("season").between(season_name(first_year), season_name(last_year))
    )
    return in_range_df.select(*INPUT_TABLE_SCHEMAS["player_seasons"].names)
