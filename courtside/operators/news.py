"""Clean articles from news API responses and search the article archive."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.text import contains_keyword, truncate_content
from courtside.settings import NEWS_KEYWORD, NEWS_LANGUAGE

TEXT_FIELDS = ("title", "description", "content")

# Defaults for an article with no content key and for a missing news source in reports.
MISSING_CONTENT_DEFAULT = "None"
UNKNOWN_SOURCE = "unknown"


def content_default(content: Column) -> Column:
    """Cast the ``content`` variant to a string. A missing key gets the default; an explicit null stays null."""
    return F.when(content.isNull(), MISSING_CONTENT_DEFAULT).otherwise(
        content.cast("string")
    )


def project_articles(articles: DataFrame) -> DataFrame:
    """Flatten the ``entry`` struct into the seven news columns, leaving ``published_at`` as a string."""
    return articles.select(
        "*",
        "entry.title",
        "entry.description",
        "entry.url",
        F.col("entry.source.name").alias("news_source"),
        F.col("entry.publishedAt").alias("published_at"),
        "entry.author",
        content_default(F.col("entry.content")).alias("content"),
    ).drop("entry")


def dedup_articles(articles: DataFrame) -> DataFrame:
    """Deduplicate articles on all columns, so copies from different batches are kept."""
    return articles.distinct()


def clean_news(articles: DataFrame) -> DataFrame:
    """Flatten, truncate and deduplicate articles. Those that differ only past the truncation point are duplicates."""
    return dedup_articles(truncate_content(project_articles(articles)))


def filter_league_articles(
    archive: DataFrame, keyword: str = NEWS_KEYWORD, language: str = NEWS_LANGUAGE
) -> DataFrame:
    """Filter to articles in ``language`` with a publish time and ``keyword`` in the title, description or content."""
    in_title, in_description, in_content = (
        contains_keyword(F.col(name), keyword) for name in TEXT_FIELDS
    )
    return archive.filter(
        (F.col("lang") == language)
        & F.isnotnull("published_at")
        & (in_title | in_description | in_content)
    )


def filter_news(
    archive: DataFrame,
    as_of: date,
    keyword: str = NEWS_KEYWORD,
    language: str = NEWS_LANGUAGE,
) -> DataFrame:
    """Apply :func:`filter_league_articles` to articles published on ``as_of`` or the day before."""
    start, end = (
        F.lit(as_of + timedelta(days)).cast("timestamp_ntz") for days in (-1, 1)
    )
    recent = archive.filter(
        (F.col("published_at") >= start) & (F.col("published_at") < end)
    )
    return filter_league_articles(recent, keyword, language)


def popularity_order() -> list[Column]:
    """Return the sort order: popularity descending, then URL and article ID. Nulls sort last."""
    return [
        F.desc_nulls_last("popularity"),
        F.asc_nulls_last("url"),
        F.asc("article_id"),
    ]


def news_by_popularity(articles: DataFrame, limit: int | None = None) -> DataFrame:
    """Sort articles by descending popularity, optionally keeping only the first ``limit``."""
    ordered = articles.orderBy(*popularity_order())
    return ordered if limit is None else ordered.limit(limit)
