"""Report entry points. Each reads its input tables from a data directory and applies the league defaults."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtside.analytics import (
    coverage,
    games,
    leaders,
    news,
    players,
    ratings,
    squads,
    teams,
)
from courtside.operators.seasons import filter_history
from courtside.session import new_work_dir
from courtside.settings import NEWS_DAY, NEWS_KEYWORD, NEWS_LANGUAGE
from courtside.sources.inputs import read_input, repartition_small_scan


def _read_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "player_seasons")


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "game_snapshots")


def _read_article_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "article_index")


def career_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players whose name or team list differs between the ELT and ETL career variants."""
    return players.compare_career_variants(
        filter_history(_read_seasons(spark, data_dir))
    )


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's stints of consecutive seasons with a team."""
    return players.compute_team_stints(_read_seasons(spark, data_dir))


def career_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running career totals per player and season, with personal bests and milestones."""
    return players.compute_running_totals(_read_seasons(spark, data_dir))


def season_over_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's season-over-season scoring change, with the most improved ranked first."""
    return players.compute_scoring_changes(_read_seasons(spark, data_dir))


def era_adjusted_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career points normalized to a common points-per-game baseline."""
    return players.compute_era_adjusted_points(
        filter_history(_read_seasons(spark, data_dir))
    )


def playoff_vs_regular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's playoff and regular-season scoring over the same seasons."""
    return players.compare_playoff_scoring(_read_seasons(spark, data_dir))


def ppg_histogram_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a points-per-game histogram for each season."""
    return players.compute_ppg_histograms(_read_seasons(spark, data_dir))


def approx_ppg_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate points-per-game percentiles per season and overall."""
    return players.compute_ppg_quantiles(_read_seasons(spark, data_dir))


def all_time_leaders_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top 100 scorers who started that season in the top 500 by career points."""
    return leaders.all_time_leaders_by_season(_read_seasons(spark, data_dir))


def leader_list_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the membership status of each player on the career or season leaderboard."""
    return leaders.compare_leaderboard_membership(_read_seasons(spark, data_dir))


def category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 players per season for each counting statistic."""
    return leaders.category_leaders(_read_seasons(spark, data_dir))


def leaderboard_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rank changes between consecutive uploads of each top-100 leaderboard."""
    return leaders.compute_rank_changes(read_input(spark, data_dir, "landed_files"))


def team_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scoring and shooting by team and season, by team, by season and overall."""
    return squads.team_season_rollup(_read_seasons(spark, data_dir))


def team_scoring_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's share of their team's points."""
    return squads.compute_scoring_shares(_read_seasons(spark, data_dir))


def teammate_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's degrees of separation from the all-time top scorer in the teammate graph."""
    return squads.teammate_separation(_read_seasons(spark, data_dir))


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings for each season."""
    return teams.standings(_read_snapshots(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of teams that have played each other."""
    return teams.head_to_head(_read_snapshots(spark, data_dir))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's streak, record over the last ten games and rest as of each game."""
    return teams.form(_read_snapshots(spark, data_dir))


def best_player_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each player was their team's best player, with their statistics in those games."""
    return teams.best_player_tally(_read_snapshots(spark, data_dir))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rating per season, based on point margins and opponent strength."""
    return ratings.compute_strength_ratings(_read_snapshots(spark, data_dir))


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's monthly Elo rating."""
    return ratings.compute_elo_ratings(_read_snapshots(spark, data_dir))


def news_search(
    spark: SparkSession,
    data_dir: str,
    keyword: str = NEWS_KEYWORD,
    language: str = NEWS_LANGUAGE,
    as_of: date = NEWS_DAY,
) -> DataFrame:
    """Return league articles published on ``as_of`` or the previous day, ranked by descending popularity."""
    return news.search(_read_article_index(spark, data_dir), as_of, keyword, language)


def news_daily_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the daily news job's output page for each date in the archive."""
    return news.build_daily_pages(_read_article_index(spark, data_dir))


def news_source_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily article counts and popularity for each outlet."""
    return news.aggregate_daily_outlet_stats(_read_article_index(spark, data_dir))


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct article counts from the news payloads."""
    payloads = read_input(spark, data_dir, "news_payloads")
    return news.estimate_distinct_urls(
        news.store_url_sketches(payloads, new_work_dir(spark, "sketches"), "all")
    )


def news_player_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each article to the current-season players it mentions."""
    return coverage.player_mentions(
        repartition_small_scan(_read_article_index(spark, data_dir)),
        _read_seasons(spark, data_dir),
    )


def leader_spotlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile of each top-100 scorer from leaderboard, game and headline data."""
    return coverage.leader_spotlight(
        _read_seasons(spark, data_dir),
        _read_snapshots(spark, data_dir),
        _read_article_index(spark, data_dir),
    )


def game_news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the headlines that mention each team in a decided game."""
    return coverage.game_coverage(
        _read_snapshots(spark, data_dir), _read_article_index(spark, data_dir)
    )


def game_result_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each game's state, flagging amended, overturned and voided results."""
    return games.build_result_history(_read_snapshots(spark, data_dir))


def best_player_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the team code and best player's id for each side of a final game."""
    return games.link_best_players(
        _read_snapshots(spark, data_dir), _read_seasons(spark, data_dir)
    )
