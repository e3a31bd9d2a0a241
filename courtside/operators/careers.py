"""Aggregate player season rows into career statistics.

The ELT and ETL variants produce the same totals but derive names and teams differently: ELT takes the minimum
name and sorts teams alphabetically, while ETL takes the earliest name and lists teams chronologically.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.joins import join_null_safe
from courtside.operators.seasons import leader_order
from courtside.schemas import COUNTERS
from courtside.settings import CAREER_LIST_LENGTH

TEAM_SEPARATOR = " + "


def counter_sums() -> list[Column]:
    """Return a sum expression for each counting stat, aliased to the original column name."""
    return [F.expr(f"sum({counter}) AS {counter}") for counter in COUNTERS]


def format_team_list(teams: Column) -> Column:
    """Format an array of distinct teams as a sorted, delimited string."""
    return F.array_join(F.sort_array(teams), TEAM_SEPARATOR)


def career_totals(seasons: DataFrame) -> DataFrame:
    """Return each player's season count, first and last season, and counting stat totals."""
    return seasons.groupBy("player_id").agg(
        F.size(F.collect_set("season")).cast("bigint").alias("seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        *counter_sums(),
    )


def aggregate_careers_elt(seasons: DataFrame) -> DataFrame:
    """Aggregate ELT careers: minimum name, sorted teams and totals. Null player IDs form a single group."""
    return seasons.groupBy("player_id").agg(
        F.min("player").alias("player"),
        format_team_list(F.collect_set("team")).alias("team"),
        *counter_sums(),
    )


def aggregate_player_teams(seasons: DataFrame) -> DataFrame:
    """Return the first appearance, earliest name, minimum name and totals for each player and team.

    This pre-aggregation limits the arrays collected per career to one element per team.
    """
    appearance_order = F.struct("season", "fetched_at")
    name_by_appearance = F.when(
        F.isnotnull("player"), F.struct("season", "fetched_at", "player")
    )
    return seasons.groupBy("player_id", "team").agg(
        F.min(appearance_order).alias("joined"),
        F.min(name_by_appearance).alias("first_named"),
        F.min("player").alias("least_name"),
        *counter_sums(),
    )


def earliest_player_name() -> Column:
    """Return an aggregate over :func:`aggregate_player_teams` that selects the earliest non-null name."""
    return F.min("first_named")["player"]


def teams_in_season_order() -> Column:
    """Return an aggregate over :func:`aggregate_player_teams` that concatenates teams by first appearance."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("joined", "team")))["team"], TEAM_SEPARATOR
    )


def aggregate_careers_etl(seasons: DataFrame) -> DataFrame:
    """Aggregate ETL careers: earliest name, teams in chronological order, and totals with nulls filled as 0."""
    player_teams = aggregate_player_teams(seasons.filter(F.isnotnull("player_id")))
    careers = player_teams.groupBy("player_id").agg(
        earliest_player_name().alias("player"),
        teams_in_season_order().alias("team"),
        *counter_sums(),
    )
    return careers.fillna(0, list(COUNTERS))


def career_name_min(seasons: DataFrame) -> DataFrame:
    """Return each player's lexicographically smallest name."""
    return aggregate_careers_elt(seasons).select("player_id", "player")


def career_name_first(seasons: DataFrame) -> DataFrame:
    """Return each player's earliest name."""
    return aggregate_careers_etl(seasons).select("player_id", "player")


def career_teams_distinct(seasons: DataFrame) -> DataFrame:
    """Return each player's distinct teams, sorted alphabetically."""
    return aggregate_careers_elt(seasons).select("player_id", "team")


def career_teams_ordered(seasons: DataFrame) -> DataFrame:
    """Return each player's teams in order of first appearance."""
    return aggregate_careers_etl(seasons).select("player_id", "team")


def top_careers(careers: DataFrame, k: int = CAREER_LIST_LENGTH) -> DataFrame:
    """Return the top ``k`` careers by points."""
    return careers.orderBy(*leader_order()).limit(k)


def filter_to_top_careers(seasons: DataFrame, k: int = CAREER_LIST_LENGTH) -> DataFrame:
    """Filter season rows to the top ``k`` players by total points.

    Selecting the players first means only the ID and points columns are shuffled for the full dataset.
    Names, teams and the remaining stats are then aggregated for just ``k`` players.
    """
    total_points = seasons.groupBy("player_id").agg(F.sum("pts").alias("pts"))
    top_player_ids = F.broadcast(top_careers(total_points, k).select("player_id"))
    return join_null_safe(seasons, top_player_ids, ["player_id"], "left_semi")


def join_career_current(careers: DataFrame, current: DataFrame) -> DataFrame:
    """Join careers to each matching row in ``current``, adding its season rank as ``top_100_rank``."""
    return careers.join(
        current.select("player_id", F.col("season_rank").alias("top_100_rank")),
        "player_id",
    )
