"""Standalone queries that apply each operator to a full input table in a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.dates import season_of
from courtside.functions.ratios import per_game_rates, recompute_ratios
from courtside.operators import careers, charts, games, news, seasons
from courtside.schemas import NEWS_SCHEMA
from courtside.settings import CURRENT_SEASON, NEWS_DAY
from courtside.sources.inputs import read_input, repartition_small_scan
from courtside.sources.payloads import NEWS_SERVICE, SCOREBOARD_SERVICE, entries


def _read_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "player_seasons")


def _read_past_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.filter_history(_read_seasons(spark, data_dir))


def _read_current_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.filter_season(_read_seasons(spark, data_dir))


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries(
        NEWS_SERVICE.parse(
            repartition_small_scan(read_input(spark, data_dir, "news_payloads"))
        )
    )


def filter_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regular-season rows for the current season."""
    return _read_current_season(spark, data_dir)


def tag_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each game snapshot with its season."""
    return seasons.tag_season(
        read_input(spark, data_dir, "game_snapshots"), season_of(F.col("game_date"))
    )


def union_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union past seasons with the remaining seasons, including all season types."""
    season_stats = _read_seasons(spark, data_dir)
    is_past = F.col("season") < CURRENT_SEASON
    return seasons.union_seasons(
        season_stats.filter(is_past), season_stats.filter(~is_past)
    )


def project_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all season rows to the schema of the raw ``player_stats`` table."""
    return seasons.project_stats(_read_seasons(spark, data_dir))


def sort_by_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all season rows by points, descending."""
    return seasons.sort_by_points(_read_seasons(spark, data_dir))


def top_season_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current season's top 100 rows by points, with their ranks."""
    return seasons.top_season_players(_read_current_season(spark, data_dir))


def season_rank(
    spark: SparkSession, data_dir: str, stats: Sequence[str] = ("pts", "reb", "ast")
) -> DataFrame:
    """Rank all season rows by each of ``stats`` within their season and season type."""
    season_stats = _read_seasons(spark, data_dir).select(
        "player_id", "season", "season_type", "fetched_at", *stats
    )
    return seasons.season_rank(season_stats, stats)


def career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the career span, totals and ratios for each player with a non-null ID."""
    return recompute_ratios(
        careers.career_totals(
            _read_past_seasons(spark, data_dir).filter(F.isnotnull("player_id"))
        )
    )


def career_name_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's lexicographically smallest name."""
    return careers.career_name_min(_read_past_seasons(spark, data_dir))


def career_name_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's earliest name."""
    return careers.career_name_first(_read_past_seasons(spark, data_dir))


def career_teams_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's distinct teams, sorted alphabetically."""
    return careers.career_teams_distinct(_read_past_seasons(spark, data_dir))


def career_teams_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's teams in order of first appearance."""
    return careers.career_teams_ordered(_read_past_seasons(spark, data_dir))


def top_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 :func:`career_totals` rows by points."""
    return careers.top_careers(career_totals(spark, data_dir))


def join_career_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the current season's top 100 scorers to their career totals, regardless of career rank."""
    return careers.join_career_current(
        career_totals(spark, data_dir), top_season_players(spark, data_dir)
    )


def flatten_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each scoreboard response into one row per game."""
    responses = SCOREBOARD_SERVICE.parse(
        repartition_small_scan(read_input(spark, data_dir, "scoreboard_payloads"))
    )
    return games.flatten_games(entries(responses))


def project_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each news response into one row per article, without truncating content."""
    return news.project_articles(_read_articles(spark, data_dir))


def content_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract article content from the news responses, distinguishing a missing key from an explicit null."""
    content = news.content_default(F.col("entry.content")).alias("content")
    return _read_articles(spark, data_dir).select("fetch_id", "entry_no", content)


def clean_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and deduplicate the articles from all news responses as a single batch."""
    return news.clean_news(_read_articles(spark, data_dir).select("entry"))


def dedup_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archived articles on all seven news columns."""
    return news.dedup_articles(
        read_input(spark, data_dir, "article_index").select(*NEWS_SCHEMA.names)
    )


def filter_news(
    spark: SparkSession, data_dir: str, as_of: date = NEWS_DAY
) -> DataFrame:
    """Return archived league articles published on ``as_of`` or the day before."""
    return news.filter_news(read_input(spark, data_dir, "article_index"), as_of)


def news_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archived headlines, sorted by descending popularity."""
    archive = read_input(spark, data_dir, "article_index")
    return news.news_by_popularity(
        archive.select("article_id", "title", "url", "popularity")
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rows by points across all seasons."""
    season_stats = _read_seasons(spark, data_dir)
    return charts.preview_rows(season_stats, seasons.season_stats_order(season_stats))


def dashboard_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the season dashboard's columns for all season rows."""
    return charts.dashboard_dataset(
        recompute_ratios(_read_seasons(spark, data_dir)), "season"
    )


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current season's top ten rows by points."""
    return charts.top_scorers(_read_current_season(spark, data_dir))


def top_scorer_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the current season's top ten scorers."""
    return charts.top_scorer_bars(_read_current_season(spark, data_dir))


def ppg_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points-per-game histogram over all season rows."""
    return charts.ppg_histogram(per_game_rates(_read_seasons(spark, data_dir)))


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data (rebounds vs. assists) for all season rows."""
    return charts.scatter_points(_read_seasons(spark, data_dir))


def bubble_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bubble chart data for all season rows, coloured by team."""
    return charts.bubble_points(_read_seasons(spark, data_dir), "team")


def filter_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows from all seasons whose player name matches one of the current season's top 100 scorers."""
    return charts.filter_players(
        _read_seasons(spark, data_dir), top_season_players(spark, data_dir)
    )


def first_row_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring row for each player name."""
    return charts.first_row_per_player(_read_seasons(spark, data_dir))


def player_radar(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Return the current season's radar chart points, optionally filtered to ``names``."""
    return charts.player_radar(
        per_game_rates(_read_current_season(spark, data_dir)), names
    )
