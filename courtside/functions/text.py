"""Text expressions for null tokens, truncation, keyword search, word extraction and CSV parsing."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field values that represent null in a CSV file.
NULL_TOKENS = ("NULL", "null", "")

CONTENT_LIMIT = 200

_WORD = r"[\p{L}\p{N}]+"
_QUOTED = r'"(?:[^"]++|"")*+"'


def null_if_token(text: Column) -> Column:
    """Return null if ``text`` exactly matches a null token, otherwise ``text``."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def null_tokens(
    df: DataFrame, columns: Iterable[str] = ("player", "team")
) -> DataFrame:
    """Replace the null tokens in ``columns`` with null."""
    return df.replace(list(NULL_TOKENS), None, subset=list(columns))


def truncate_content(articles: DataFrame, limit: int = CONTENT_LIMIT) -> DataFrame:
    """Truncate ``content`` longer than ``limit`` to a teaser that ends before the last remaining period, if any."""
    content = F.col("content")
    teaser = F.regexp_replace(F.substring(content, 1, limit - 1), r"\.[^.]*\z", "")
    return articles.withColumn(
        "content", F.when(F.length(content) > limit, teaser).otherwise(content)
    )


def contains_keyword(text: Column, keyword: str) -> Column:
    """Check whether ``text`` contains ``keyword`` as a case-insensitive substring."""
    return text.rlike(f"(?iu){re.escape(keyword)}")


def as_phrase(text: Column) -> Column:
    """Normalise ``text`` to lowercase words (runs of letters or digits) separated by single spaces."""
    return F.lower(F.array_join(F.regexp_extract_all(text, F.lit(_WORD), 0), " "))


def split_lines(body: Column) -> Column:
    """Split ``body`` on LF or CRLF line endings."""
    return F.split(body, r"\r?\n")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields. Fields may be double-quoted, with inner quotes escaped by doubling."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )
