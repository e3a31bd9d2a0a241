"""Entry points for the streaming jobs. Each streams an input table to completion and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.analytics.leaders import get_current_top_scorers
from courtside.plans.uploads import compute_daily_upload_metrics
from courtside.schemas import SCORES_SCHEMA
from courtside.session import new_work_dir
from courtside.sources.inputs import read_input, stream_input
from courtside.sources.warehouse import RECORD_NO, SOURCE_ID, Warehouse
from courtside.streaming import ingest, news, scoreboard, totals


def stream_scores_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each scoreboard fetch exactly once and return the raw scores table."""
    warehouse = Warehouse.fresh(spark)
    payloads = stream_input(spark, data_dir, "scoreboard_payloads")
    ingest.ingest_scores(payloads, warehouse, f"{warehouse.root}/checkpoint")
    lineage_cols = (
        F.col(SOURCE_ID).alias("fetch_id"),
        F.col(RECORD_NO).alias("game_no"),
    )
    return warehouse.scan_table("scores").select(*lineage_cols, *SCORES_SCHEMA.names)


def stream_landed_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads and return counts of accepted files, rejected files and loaded rows per feed and day."""
    warehouse = Warehouse.fresh(spark)
    ingest.ingest_uploads(
        stream_input(spark, data_dir, "landed_files"),
        warehouse,
        f"{warehouse.root}/checkpoint",
    )
    return compute_daily_upload_metrics(warehouse)


def stream_news_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated articles from all news responses."""
    return news.distinct_articles(
        stream_input(spark, data_dir, "news_payloads"), new_work_dir(spark, "articles")
    )


def stream_live_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every polled game, with each team's largest lead."""
    payloads = stream_input(spark, data_dir, "scoreboard_payloads")
    return scoreboard.live_scoreboard(payloads, new_work_dir(spark, "scoreboard"))


def stream_team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team standings after applying all game snapshots and corrections."""
    return totals.live_standings(
        stream_input(spark, data_dir, "game_snapshots"),
        new_work_dir(spark, "standings"),
    )


def stream_career_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top 500 scorers after applying all season stats and corrections."""
    seasons_df = stream_input(spark, data_dir, "player_seasons")
    return totals.live_career_leaders(seasons_df, new_work_dir(spark, "careers"))


def stream_news_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count league articles per news source in two-day sliding windows."""
    return news.window_counts(
        stream_input(spark, data_dir, "article_index"), new_work_dir(spark, "windows")
    )


def stream_leader_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per article URL and top-100 scorer mentioned in its headline."""
    watch_list_df = get_current_top_scorers(
        read_input(spark, data_dir, "player_seasons")
    )
    articles_df = stream_input(spark, data_dir, "article_index")
    return news.leader_alerts(articles_df, watch_list_df, new_work_dir(spark, "alerts"))
