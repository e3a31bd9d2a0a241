"""Helpers for reading corpus tables and adding derived columns regardless of existing column names."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from courtside.sources.inputs import input_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}

_SLICE_ROWS = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, which is expected to have at least the columns in :data:`SCHEMAS`."""
    return spark.read.parquet(input_path(data_dir, name))


def clean_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def columns_except(df: DataFrame, *, but: Sequence[str] = ()) -> list[Column]:
    """Return the columns of ``df`` not listed in ``but``, quoting names to handle special characters."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.drop(*but).columns]


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null composite key from the id and a hash of the text. The key sorts by id, nulls last."""
    return F.struct(
        F.isnull(id_column).alias("lacks_id"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("digest"),
    )


def iter_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield small slices of each batch to limit how many rows are held as Python objects at once."""
    for batch in batches:
        for start in range(0, len(batch), _SLICE_ROWS):
            yield batch.slice(start, _SLICE_ROWS)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples."""
    for batch in iter_slices(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert row tuples to small Arrow record batches."""
    for batch in batched(rows, _SLICE_ROWS):
        yield pa.RecordBatch.from_struct_array(pa.array(batch, pa.struct(schema)))


def map_rows(
    df: DataFrame,
    map_fn: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's rows, in order, through ``map_fn``, which yields rows matching ``schema``."""
    return df.mapInArrow(
        lambda batches: rows_to_batches(map_fn(iter_rows(batches)), schema),
        from_arrow_type(pa.struct(schema)),
    )


def derive_column(
    df: DataFrame,
    source: Column,
    output_field: pa.Field,
    transform_factory: Callable[[], Callable[[Any], Any]],
    drop: Sequence[str] = (),
    *,
    by_list: bool = False,
) -> DataFrame:
    """Add or replace the column ``output_field``, computed from ``source``, and remove the columns in ``drop``.

    Each task calls ``transform_factory`` once to create a function that maps a ``source`` value to a result or,
    if ``by_list`` is set, a list of values to a list of results.
    """
    passthrough_columns = df.drop(output_field.name, *drop).columns
    input_df = df.select(*columns_except(df, but=[output_field.name, *drop]), source)
    input_df = input_df.toDF(*(f"c{i}" for i in range(len(passthrough_columns) + 1)))
    *passthrough_fields, source_field = input_df.schema.fields

    def transform_batches(batches):
        transform = None
        for batch in iter_slices(batches):
            transform = transform or transform_factory()
            source_values = batch[source_field.name].to_pylist()
            results = (
                transform(source_values)
                if by_list
                else list(map(transform, source_values))
            )
            yield batch.set_column(
                len(passthrough_fields),
                source_field.name,
                pa.array(results, output_field.type),
            )

    schema = StructType(
        [
            *passthrough_fields,
            StructField(source_field.name, from_arrow_type(output_field.type)),
        ]
    )
    return input_df.mapInArrow(transform_batches, schema).toDF(
        *passthrough_columns, output_field.name
    )
