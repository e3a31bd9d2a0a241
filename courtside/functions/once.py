"""Helpers that prevent repeated evaluation of expensive expressions, such as parsing a file."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator so that predicate pushdown cannot duplicate its evaluation."""
    return df.select("*", F.explode(F.array(value)).alias(name))
