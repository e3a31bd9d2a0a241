"""Reports on the news archive and raw payloads: search, daily pages, outlet statistics and distinct URL counts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.dates import news_date_window
from courtside.functions.text import truncate_content
from courtside.operators.latest import latest_per_key
from courtside.operators.news import (
    UNKNOWN_SOURCE,
    filter_news,
    filter_league_articles,
    popularity_order,
)
from courtside.operators.ranking import top_k_per_group, with_position
from courtside.schemas import NEWS_SCHEMA
from courtside.session import cached, materialize
from courtside.settings import NEWS_KEYWORD, NEWS_LANGUAGE, NEWS_PAGE_SIZE
from courtside.sources.inputs import repartition_small_scan
from courtside.sources.keyed import KeyedTable
from courtside.sources.payloads import NEWS_SERVICE, entries

WEEK_DAYS = 7

# A HyperLogLog sketch with 2**14 registers takes a few kilobytes and has a standard error below 1%.
_SKETCH_LG_CONFIG_K = 14


def search(
    archive: DataFrame,
    as_of: date,
    keyword: str = NEWS_KEYWORD,
    language: str = NEWS_LANGUAGE,
) -> DataFrame:
    """Return all articles matching the daily news request for ``as_of``, ranked by descending popularity."""
    output_cols = ("title", "url", "news_source", "published_at", "popularity")
    # Cache the input because range partitioning scans it twice, first to sample the partition boundaries.
    with cached(
        filter_news(archive, as_of, keyword, language).select(
            "article_id", *output_cols
        )
    ) as matches:
        return with_position(matches, popularity_order()).select(
            "article_id", "position", *output_cols
        )


def build_daily_pages(
    archive: DataFrame,
    keyword: str = NEWS_KEYWORD,
    language: str = NEWS_LANGUAGE,
    page_size: int = NEWS_PAGE_SIZE,
) -> DataFrame:
    """Reconstruct the daily news job's output for each date: one deduplicated page with truncated content."""
    published_on = F.col("published_at").cast("date")
    candidates = truncate_content(
        filter_league_articles(archive, keyword, language)
    ).withColumn("as_of", F.explode(F.array(published_on, F.date_add(published_on, 1))))
    pages = top_k_per_group(candidates, ["as_of"], popularity_order(), page_size)
    deduplicated = pages.groupBy("as_of", *NEWS_SCHEMA.names).agg(
        F.min_by("article_id", "position").alias("article_id"),
        F.min("position").alias("position"),
    )
    return news_date_window(deduplicated, F.col("as_of")).select(
        "as_of", "article_id", "window_start", "position", "url", "content"
    )


def aggregate_daily_outlet_stats(archive: DataFrame) -> DataFrame:
    """Aggregate articles, authors and popularity by outlet and date, with daily share and rolling 7-day article count.

    Articles are deduplicated by URL, keeping the latest crawl.
    """
    crawl_order = ("indexed_at", "article_id")
    crawls = archive.filter(F.isnotnull("url")).select(
        "url", "news_source", "published_at", "author", "popularity", *crawl_order
    )
    daily_stats = materialize(
        latest_per_key(crawls, ["url"], crawl_order)
        .filter(F.isnotnull("published_at"))
        .fillna(UNKNOWN_SOURCE, ["news_source"])
        .groupBy(
            "news_source", F.col("published_at").cast("date").alias("published_on")
        )
        .agg(
            F.count("*").alias("articles"),
            F.count_distinct(F.nullif("author", F.lit(""))).alias("authors"),
            F.zeroifnull(F.sum("popularity")).alias("popularity"),
        )
    )
    # Safe to broadcast: one row per calendar day.
    daily_totals = F.broadcast(
        daily_stats.groupBy("published_on").agg(F.sum("articles").alias("day_articles"))
    )
    rolling_window = (
        Window.partitionBy("news_source")
        .orderBy(F.unix_date("published_on"))
        .rangeBetween(1 - WEEK_DAYS, 0)
    )
    return daily_stats.join(daily_totals, "published_on").select(
        *daily_stats.columns,
        (F.col("articles") / F.col("day_articles")).alias("day_share"),
        F.sum("articles").over(rolling_window).alias("articles_7d"),
    )


def store_url_sketches(payloads: DataFrame, path: str, batch_id: str) -> DataFrame:
    """Upsert a HyperLogLog sketch of URLs for each run date in ``payloads`` and return sketches for all stored dates.

    Sketches are unioned per date, so late-arriving payloads add to their run date. Rerunning a ``batch_id``
    overwrites that batch's sketches.
    """
    urls = (
        entries(NEWS_SERVICE.parse(repartition_small_scan(payloads)))
        .select("run_date", "entry.url")
        .dropna()
    )
    # Hash the URLs first because sketches ignore empty strings.
    daily_sketches = urls.groupBy("run_date").agg(
        F.count("*").alias("entries"),
        F.hll_sketch_agg(F.xxhash64("url"), _SKETCH_LG_CONFIG_K).alias("sketch"),
    )
    sketch_table = KeyedTable(payloads.sparkSession, path, ["run_date", "batch"])
    sketch_table.merge(daily_sketches.withColumn("batch", F.lit(batch_id)), batch_id)
    by_run_date = sketch_table.read().groupBy("run_date")
    return by_run_date.agg(
        F.sum("entries").alias("entries"), F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_urls(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct URL counts from the daily sketches."""
    date_window = Window.orderBy(F.unix_date("run_date"))
    frame_starts = {
        "urls_day": 0,
        "urls_7d": 1 - WEEK_DAYS,
        "urls_to_date": Window.unboundedPreceding,
    }
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(date_window.rangeBetween(start, 0))
        ).alias(name)
        for name, start in frame_starts.items()
    )
    return sketches.select("run_date", "entries", *estimates)
