"""Season labels, the news date window and ISO 8601 parsing, all independent of the session time zone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.settings import FIRST_YEAR, LAST_YEAR

SEASON_START_MONTH = 8

_LOCAL_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d:\d\d)"


def season_name(start_year: int) -> str:
    """Return the label of the season starting in ``start_year``, e.g. ``1999-00`` for 1999."""
    return f"{start_year}-{(start_year + 1) % 100:02d}"


def season_label(start_year: Column) -> Column:
    """Format a column of start years as season labels, matching :func:`season_name`."""
    return F.concat(
        start_year.cast("string"),
        F.lit("-"),
        F.right((start_year + 1).cast("string"), F.lit(2)),
    )


def season_labels(
    spark: SparkSession, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return ``start_year`` and ``season`` for each year from ``first_year`` to ``last_year``, inclusive."""
    years = spark.range(first_year, last_year + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("start_year")
    )
    return years.withColumn("season", season_label(F.col("start_year")))


def season_start_year(season: Column) -> Column:
    """Extract the start year from a season label."""
    return F.substring(season, 1, 4).cast("int")


def season_of(day: Column) -> Column:
    """Return the label of the season that contains ``day``."""
    return season_label(F.year(day) - (F.month(day) < SEASON_START_MONTH).cast("int"))


def news_date_window(df: DataFrame, as_of: Column) -> DataFrame:
    """Add ``window_start`` and ``window_end``, the inclusive two-day range of a news request on ``as_of``."""
    return df.withColumns({"window_start": F.date_sub(as_of, 1), "window_end": as_of})


def utc_time(text: Column) -> Column:
    """Parse ISO 8601 ``text`` as a UTC ``timestamp_ntz``, or null if invalid. Assume UTC if it has no offset."""
    text_with_offset = F.when(text.rlike(rf"{_LOCAL_TIME}{_ZONE}\z"), text).when(
        text.rlike(rf"{_LOCAL_TIME}\z"), F.concat(text, F.lit("Z"))
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(text_with_offset.try_cast("timestamp")), epoch
    )


def parse_published_at(articles: DataFrame) -> DataFrame:
    """Parse the ``published_at`` string from a news API response into a timestamp."""
    return articles.withColumn("published_at", utc_time(F.col("published_at")))
