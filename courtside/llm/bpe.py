"""Byte-pair encoding and decoding of DataFrames using the streaming transducers."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.tables import derive_column, clean_text
from courtside.llm.transducer import Decoder, Encoder
from courtside.llm.vocabulary import ID_TYPE, Vocabulary


def token_count(ids: Column | str) -> Column:
    """Count the tokens in a binary column of packed ids."""
    return (F.octet_length(ids) / ID_TYPE.itemsize).cast("long")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize ``text_col`` and replace it with ``ids``, a binary column of four little-endian bytes per token.

    No special tokens are added, but any that appear in the text map to their ids. Null and empty text yields empty
    ids. Texts and words of any length are encoded without truncation, in constant working memory. Each input row,
    including duplicates, yields one output row. Other columns pass through; an existing ``ids`` is overwritten.
    """
    ids_field = pa.field("ids", pa.binary())
    return derive_column(
        docs,
        clean_text(text_col),
        ids_field,
        lambda: Encoder(vocabulary).encode_all,
        drop=[text_col],
        by_list=True,
    )


def decode(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    *,
    readable: bool = False
) -> DataFrame:
    """Decode ``ids_col`` and replace it with a ``text`` column. See :class:`Decoder` for ``readable``.

    Null and empty ids yield empty text. Other columns pass through; an existing ``text`` is overwritten.
    """
    return derive_column(
        encoded,
        F.coalesce(ids_col, F.lit(b"")),
        pa.field("text", pa.string()),
        lambda: Decoder(vocabulary, readable=readable).decode,
        drop=[ids_col],
    )
