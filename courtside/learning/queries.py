"""Model entry points: each trains on the tables in a data directory and returns predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtside.learning import forecasts, profiles, topics
from courtside.sources.inputs import read_input, repartition_small_scan


def similar_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar careers for each player who meets the minimum games threshold."""
    return profiles.similar_careers(
        profiles.build_career_profiles(read_input(spark, data_dir, "player_seasons"))
    )


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one of five archetypes to each player who meets the minimum games threshold."""
    return profiles.cluster_archetypes(
        profiles.build_career_profiles(read_input(spark, data_dir, "player_seasons"))
    )


def next_season_ppg_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual current-season points per game for everyone who played last season."""
    return forecasts.forecast_next_season_ppg(
        read_input(spark, data_dir, "player_seasons")
    )


def home_win_forecast(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 3, 1)
) -> DataFrame:
    """Return the home win probability and actual outcome of each game on or after ``cutoff_date``."""
    return forecasts.predict_home_win_probability(
        read_input(spark, data_dir, "game_snapshots"), cutoff_date
    )


def article_popularity_forecast(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 6, 15)
) -> DataFrame:
    """Return predicted and actual log popularity for each article indexed on or after ``cutoff_date``."""
    return forecasts.predict_article_popularity(
        repartition_small_scan(read_input(spark, data_dir, "article_index")),
        cutoff_date,
    )


def news_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each article with its inferred topic."""
    return topics.tag_topics(
        repartition_small_scan(read_input(spark, data_dir, "article_index"))
    )
