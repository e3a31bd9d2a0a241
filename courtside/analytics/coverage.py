"""Link articles to the players and teams they mention. Matching ignores case and punctuation, but not accents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.analytics.leaders import get_current_top_scorers
from courtside.functions.dates import season_of
from courtside.functions.text import as_phrase
from courtside.operators.games import (
    FINAL_STATUS,
    get_game_results,
    explode_game_sides,
    get_latest_games,
)
from courtside.operators.joins import (
    broadcast_if_small,
    many_to_many_join,
    bloom_prefilter,
)
from courtside.operators.news import TEXT_FIELDS
from courtside.operators.phrases import find_phrases
from courtside.operators.seasons import filter_season, get_latest_season_stats
from courtside.session import materialize
from courtside.settings import CURRENT_SEASON, DEFAULT_SCOPE, LeaderboardScope

# Single-word names are too ambiguous to identify a player.
MIN_NAME_WORDS = 2


def _popularity_sort_key() -> Column:
    """Build a sort key that orders articles by popularity ascending (nulls first), then by id descending."""
    return F.struct(
        "popularity", F.bitwise_not("article_id").alias("earliness"), "article_id"
    )


def player_mentions(
    archive: DataFrame, seasons: DataFrame, season: str = CURRENT_SEASON
) -> DataFrame:
    """Return one row per article and mentioned player of ``season``, flagging the fields that matched.

    A mention matches every player with that name.
    """
    season_stats = get_latest_season_stats(filter_season(seasons, season), "player")
    players = materialize(
        season_stats.select("player_id", as_phrase(F.col("player")).alias("phrase"))
    )
    texts = archive.unpivot("article_id", list(TEXT_FIELDS), "field", "text")
    flags = {f"in_{field}": F.bool_or(F.col("field") == field) for field in TEXT_FIELDS}
    mentions = materialize(
        find_phrases(texts, ["article_id", "field"], players, MIN_NAME_WORDS)
        .groupBy("article_id", "phrase")
        .agg(*(flag.alias(name) for name, flag in flags.items()))
    )
    return many_to_many_join(mentions, players, "phrase").select(
        "article_id", "player_id", *flags
    )


def leader_spotlight(
    seasons: DataFrame,
    snapshots: DataFrame,
    archive: DataFrame,
    scope: LeaderboardScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Enrich the season's top scorers with their best-player game count, headline count and top article."""
    leaders = materialize(
        get_current_top_scorers(seasons, scope).withColumn(
            "phrase", as_phrase(F.col("player"))
        )
    )

    game_counts = _count_best_player_games(
        snapshots, leaders.filter(F.col("player") != ""), scope.season
    )
    titles = archive.select("article_id", "popularity", F.col("title").alias("text"))
    headline_counts = (
        find_phrases(titles, ["article_id"], leaders, MIN_NAME_WORDS)
        .groupBy("phrase")
        .agg(
            F.count("*").alias("headlines"),
            F.max(_popularity_sort_key())["article_id"].alias("top_article_id"),
        )
    )
    # Safe to broadcast: the leaderboard has a fixed size, and both aggregates have at most one row per leader.
    profiles = leaders.join(F.broadcast(game_counts), "player", "left").join(
        F.broadcast(headline_counts), "phrase", "left"
    )
    count_cols = ["best_player_games", "headlines"]
    return profiles.select(
        "player_id", "position", "player", "pts", *count_cols, "top_article_id"
    ).fillna(0, count_cols)


def _count_best_player_games(
    snapshots: DataFrame, leaders: DataFrame, season: str
) -> DataFrame:
    """Count the final games from ``season`` onward in which each name in ``leaders`` is listed as a best player.

    ``leaders`` must be small enough to broadcast.
    """
    name_cols = ("home_best_player_name", "away_best_player_name")

    def get_leader_appearances(games: DataFrame) -> DataFrame:
        final_games = games.filter(
            (F.col("game_status") == FINAL_STATUS)
            & (season_of(F.col("game_date")) >= season)
        )
        best_players = final_games.select(
            "game_id", F.explode(F.array_distinct(F.array(*name_cols))).alias("player")
        )
        return best_players.join(F.broadcast(leaders), "player", "left_semi")

    # Prefilter before deduplicating: the latest snapshot is only needed for games with a leader in some snapshot.
    candidates = bloom_prefilter(
        snapshots, get_leader_appearances(snapshots).select("game_id")
    )
    latest_games = get_latest_games(candidates, "game_status", "game_date", *name_cols)
    return (
        get_leader_appearances(latest_games)
        .groupBy("player")
        .agg(F.count("*").alias("best_player_games"))
    )


def game_coverage(snapshots: DataFrame, archive: DataFrame) -> DataFrame:
    """Count the headlines that mention each team in a decided game on the game date or the following day.

    Headlines are pre-aggregated by team and date to avoid a many-to-many join between games and articles.
    """
    team_names = snapshots.select(
        F.explode(F.array("home_team", "away_team")).alias("team")
    ).distinct()
    teams = materialize(team_names.withColumn("phrase", as_phrase(F.col("team"))))
    titles = archive.filter(F.isnotnull("published_at")).select(
        "article_id",
        "popularity",
        F.col("published_at").cast("date").alias("day"),
        F.col("title").alias("text"),
    )
    headline_counts = (
        find_phrases(titles, ["article_id"], teams, min_words=1)
        .withColumn("game_date", F.explode(F.array("day", F.date_sub("day", 1))))
        .groupBy("phrase", "game_date")
        .agg(
            F.count("*").alias("articles"),
            F.max(_popularity_sort_key())["article_id"].alias("top_article_id"),
        )
        .join(teams, "phrase")
    )
    coverage = explode_game_sides(get_game_results(snapshots)).join(
        broadcast_if_small(headline_counts), ["team", "game_date"]
    )
    return coverage.select(
        "game_id", "side", "team", "won", "articles", "top_article_id"
    )
