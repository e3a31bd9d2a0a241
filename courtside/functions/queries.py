"""Queries that apply each row-level function to its input table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside.functions import dates, json_text, numbers, ratios, text
from courtside.operators.news import project_articles
from courtside.operators.seasons import project_stats
from courtside.schemas import PER_GAME_RATES, RATIOS, SHOOTING_RATIOS
from courtside.sources.inputs import read_input, repartition_small_scan
from courtside.sources.payloads import NEWS_SERVICE, entries

_SEASON_KEY_COLUMNS = ("player_id", "season", "season_type", "fetched_at")


def per_game_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five per-game rates for each player-season row."""
    return ratios.per_game_rates(read_input(spark, data_dir, "player_seasons")).select(
        *_SEASON_KEY_COLUMNS, *PER_GAME_RATES
    )


def shooting_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three shooting ratios for each player-season row."""
    return ratios.shooting_ratios(read_input(spark, data_dir, "player_seasons")).select(
        *_SEASON_KEY_COLUMNS, *SHOOTING_RATIOS
    )


def recompute_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each player-season row's ratios from its counting stats and project to the stats model schema."""
    return project_stats(
        ratios.recompute_ratios(read_input(spark, data_dir, "player_seasons")),
        ratios=True,
    )


def cast_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each player-season row's ratios to integers, as a raw table would store them."""
    ratios_df = ratios.recompute_ratios(
        read_input(spark, data_dir, "player_seasons")
    ).select(*_SEASON_KEY_COLUMNS, *RATIOS)
    return numbers.cast_number(ratios_df, RATIOS)


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player and team of each player-season row, replacing CSV null tokens with null."""
    return text.null_tokens(read_input(spark, data_dir, "player_seasons")).select(
        *_SEASON_KEY_COLUMNS, "player", "team"
    )


def truncate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each archived article's content to a teaser."""
    return text.truncate_content(read_input(spark, data_dir, "article_index")).select(
        "article_id", "content"
    )


def season_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the season label for each game snapshot."""
    season = dates.season_of(F.col("game_date")).alias("season")
    return read_input(spark, data_dir, "game_snapshots").select(
        "game_id", "game_date", season
    )


def news_date_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-day news request window for each archived article's crawl date."""
    windows = dates.news_date_window(
        read_input(spark, data_dir, "article_index"), F.col("indexed_at").cast("date")
    )
    return windows.select("article_id", "window_start", "window_end")


def parse_published_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the UTC publication timestamp of each article in the news payloads."""
    articles = entries(
        NEWS_SERVICE.parse(
            repartition_small_scan(read_input(spark, data_dir, "news_payloads"))
        )
    )
    return dates.parse_published_at(project_articles(articles)).select(
        "fetch_id", "entry_no", "published_at"
    )


def json_path_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the id and status by key from each game's JSON in the scoreboard payloads."""
    response = json_text.parse_json_strict(
        F.col("payload"), "struct<scoreboard: struct<games: array<string>>>"
    )
    games = repartition_small_scan(
        read_input(spark, data_dir, "scoreboard_payloads")
    ).select("fetch_id", F.explode(response["scoreboard"]["games"]).alias("game"))
    extracted = json_text.json_path_cast(
        games, "game", StructType.fromDDL("gameId string, gameStatus bigint")
    )
    return extracted.toDF("fetch_id", "game_id", "game_status")
