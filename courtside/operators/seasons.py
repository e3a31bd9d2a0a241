"""Filter, sort and rank player season stats."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.dates import season_name
from courtside.operators.latest import latest_per_key
from courtside.operators.ranking import rank_within_group
from courtside.schemas import get_raw_schema
from courtside.settings import (
    CURRENT_SEASON,
    FIRST_YEAR,
    LAST_YEAR,
    REGULAR_SEASON,
    SEASON_LIST_LENGTH,
    PipelineVariant,
)


def in_season(season: str, season_type: str) -> Column:
    """Return a predicate matching the given season and season type."""
    return (F.col("season") == season) & (F.col("season_type") == season_type)


def in_history(first_year: int, last_year: int, season_type: str) -> Column:
    """Return a predicate matching the season type and an inclusive range of season start years."""
    return F.col("season").between(season_name(first_year), season_name(last_year)) & (
        F.col("season_type") == season_type
    )


def filter_season(
    seasons: DataFrame, season: str = CURRENT_SEASON, season_type: str = REGULAR_SEASON
) -> DataFrame:
    """Filter rows by season and season type."""
    return seasons.filter(in_season(season, season_type))


def filter_history(
    seasons: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    season_type: str = REGULAR_SEASON,
) -> DataFrame:
    """Filter rows by season type and an inclusive range of season start years."""
    return seasons.filter(in_history(first_year, last_year, season_type))


def get_latest_season_stats(seasons: DataFrame, *columns: str) -> DataFrame:
    """Return the most recently fetched ``columns`` per player and regular season, excluding null player IDs."""
    regular_season_df = seasons.filter(
        (F.col("season_type") == REGULAR_SEASON) & F.isnotnull("player_id")
    )
    projected_df = regular_season_df.select(
        "player_id", "season", *columns, "fetched_at"
    )
    return latest_per_key(projected_df, ["player_id", "season"]).drop("fetched_at")


def get_scoring_stats(seasons: DataFrame, *columns: str) -> DataFrame:
    """Return :func:`get_latest_season_stats` rows with non-null ``pts`` and positive ``gp``, adding ``ppg``."""
    played_df = get_latest_season_stats(seasons, "gp", "pts", *columns).filter(
        F.isnotnull("pts") & (F.col("gp") > 0)
    )
    return played_df.withColumn("ppg", F.try_divide("pts", "gp"))


def tag_season(leaderboard: DataFrame, season: str | Column) -> DataFrame:
    """Add a ``season`` column from a literal or a column expression."""
    return leaderboard.withColumn("season", F.lit(season))


def union_seasons(*leaderboards: DataFrame) -> DataFrame:
    """Union leaderboards by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), leaderboards
    )


def project_stats(
    df: DataFrame, table: str = "player_stats", *, ratios: bool = False
) -> DataFrame:
    """Select a stats table's columns in schema order, casting ``player_id`` to string."""
    columns = get_raw_schema(
        table, PipelineVariant.ETL if ratios else PipelineVariant.ELT
    ).names
    return df.withColumn("player_id", F.col("player_id").cast("string")).select(
        *columns
    )


def leader_order(stat: str = "pts") -> list[Column]:
    """Return sort keys for ``stat`` descending, then ``player_id`` ascending as a string, with nulls last."""
    return [F.desc_nulls_last(stat), F.col("player_id").cast("string").asc_nulls_last()]


def season_stats_order(df: DataFrame, stat: str = "pts") -> list[Column]:
    """Extend :func:`leader_order` with the columns available in ``df`` to break ties between a player's rows."""
    tiebreakers = (
        name for name in ("season", "season_type", "fetched_at") if name in df.columns
    )
    return [*leader_order(stat), *(F.asc_nulls_last(name) for name in tiebreakers)]


def sort_by_points(df: DataFrame) -> DataFrame:
    """Sort rows by points in descending order."""
    return df.orderBy(*season_stats_order(df))


def top_season_players(
    season_df: DataFrame, k: int = SEASON_LIST_LENGTH, stat: str = "pts"
) -> DataFrame:
    """Return the top ``k`` rows of one season's leaderboard, with ``season_rank``.

    The limit applies to row count, not rank. An existing rank is preserved; otherwise ties get the same rank.
    """
    top_df = season_df.orderBy(*season_stats_order(season_df, stat)).limit(k)
    if "season_rank" in season_df.columns:
        return top_df
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last(stat)))
    return top_df.withColumn("season_rank", rank.cast("bigint"))


def season_rank(seasons: DataFrame, stats: Sequence[str] = ("pts",)) -> DataFrame:
    """Add a ``<stat>_rank`` column for each of ``stats``, partitioned by season and season type."""
    return rank_within_group(
        seasons, ["season", "season_type"], {f"{stat}_rank": stat for stat in stats}
    )
