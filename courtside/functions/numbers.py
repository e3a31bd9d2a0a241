"""Casting strings and fractional values to the integers stored in the raw tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_number(text: Column) -> Column:
    """Parse ``text`` as a bigint, rounding half away from zero. Return null on invalid input or overflow."""
    # Try the faster direct cast first. Casting via decimal rounds the values that the direct cast rejects.
    direct_cast = F.when(~text.contains("."), text.try_cast("bigint"))
    return F.coalesce(direct_cast, text.try_cast("decimal(20,0)").try_cast("bigint"))


def cast_number(
    df: DataFrame, columns: Sequence[str], null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Round ``columns`` to bigint. Nulls and ``null_tokens`` become null; other non-numeric values fail the job."""
    if not columns:
        return df

    def cast_or_raise(text: Column, index: Column) -> Column:
        error_message = F.format_string(
            "Not a number in column %s: %s", F.lit(list(columns))[index], text
        )
        has_value = text.isNotNull() & ~text.isin(*null_tokens)
        return F.when(
            has_value, F.coalesce(whole_number(text), F.raise_error(error_message))
        )

    # Transform a single array: repeating the expression per column generates a method too large to JIT-compile.
    raw_values = F.expr(f"array({', '.join(f'string(`{name}`)' for name in columns)})")
    cast_columns = {
        name: F.expr(f"get(_numbers, {index})") for index, name in enumerate(columns)
    }
    return (
        df.withColumn("_numbers", F.transform(raw_values, cast_or_raise))
        .withColumns(cast_columns)
        .drop("_numbers")
    )
