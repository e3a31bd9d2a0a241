"""Streaming news jobs: article deduplication, windowed counts and top scorer alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.analytics.coverage import MIN_NAME_WORDS
from courtside.functions.dates import parse_published_at
from courtside.functions.text import as_phrase, truncate_content
from courtside.operators.news import (
    UNKNOWN_SOURCE,
    filter_league_articles,
    project_articles,
)
from courtside.operators.phrases import find_phrases
from courtside.schemas import NEWS_SCHEMA
from courtside.session import cached, materialize
from courtside.settings import NEWS_KEYWORD, NEWS_LANGUAGE
from courtside.sources.batches import write_batch
from courtside.sources.inputs import repartition_small_scan
from courtside.sources.keyed import KeyedTable
from courtside.sources.payloads import NEWS_SERVICE, entries, unreadable
from courtside.streaming.runner import DeduplicatedTable, drain


def distinct_articles(payloads: DataFrame, output_dir: str) -> DataFrame:
    """Clean and deduplicate streamed articles, append new ones under ``output_dir`` and return the full table."""
    epoch_day = F.zeroifnull(F.unix_date(F.col("published_at").cast("date")))
    table = DeduplicatedTable(
        payloads.sparkSession, f"{output_dir}/articles", ["digest"], epoch_day
    )
    # Hash before parsing the timestamp, so articles that differ only in timestamp format remain distinct.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*NEWS_SCHEMA.names)), 256))

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            NEWS_SERVICE.parse(repartition_small_scan(batch_df))
        ) as responses_df:
            articles_df = truncate_content(
                project_articles(entries(responses_df).select("entry"))
            )
            table.append(
                parse_published_at(articles_df.withColumn("digest", digest)), batch_id
            )
            write_batch(unreadable(responses_df), f"{output_dir}/quarantine", batch_id)

    drain(payloads, f"{output_dir}/checkpoint", process_batch)
    return table.read(NEWS_SCHEMA)


def window_counts(
    archive: DataFrame,
    output_dir: str,
    keyword: str = NEWS_KEYWORD,
    language: str = NEWS_LANGUAGE,
) -> DataFrame:
    """Count streamed league articles per news source in the news job's two-day sliding windows.

    No watermark is set, because articles must be counted however late they arrive. State is still small:
    one row per source and day. Updated windows are upserted under ``output_dir``; all windows are returned.
    """
    counts_df = (
        filter_league_articles(archive, keyword, language)
        .fillna(UNKNOWN_SOURCE, ["news_source"])
        .groupBy(F.window("published_at", "2 days", "1 day"), "news_source")
        .agg(
            F.count("*").alias("articles"), F.max("popularity").alias("top_popularity")
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .select(
            "window_start", "news_source", "window_end", "articles", "top_popularity"
        )
    )
    table = KeyedTable(
        archive.sparkSession, f"{output_dir}/windows", ["window_start", "news_source"]
    )
    drain(counts_df, f"{output_dir}/checkpoint", table.merge, output_mode="update")
    return table.read().select(*counts_df.columns)


def leader_alerts(
    archive: DataFrame, watch_list_df: DataFrame, output_dir: str
) -> DataFrame:
    """Append an alert for each streamed article whose headline mentions a watched player, and return all alerts.

    ``watch_list_df`` needs ``player_id``, ``player`` and ``position``. Alerts are deduplicated by URL and player.
    """
    phrases_df = materialize(
        watch_list_df.withColumn("phrase", as_phrase(F.col("player")))
    )
    table = DeduplicatedTable(
        archive.sparkSession,
        f"{output_dir}/alerts",
        ["url", "player_id"],
        F.hash("url"),
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        mentions_df = find_phrases(
            batch_df, ["article_id"], phrases_df, MIN_NAME_WORDS
        ).join(phrases_df, "phrase")
        table.append(
            mentions_df.select("url", "player_id", "player", "position"), batch_id
        )

    headlines_df = archive.select(
        "article_id", "url", F.col("title").alias("text")
    ).dropna()
    drain(headlines_df, f"{output_dir}/checkpoint", process_batch)
    return table.read("url string, player_id bigint, player string, position int")
