"""DuckDB reference SQL for each query in this package, used by the tests to compute expected results."""

from courtside.sql_fragments import (
    CLEAN_PLAYER,
    CLEAN_TEAM,
    COUNTERS,
    FETCHED_ARTICLES,
    GAME_SEASON,
    POLLED_GAMES,
    PUBLISHED_AT_UTC,
    RATES,
    RATIO_NAMES,
    RATIOS,
    SHOOTING,
    TEASER,
)

_SEASON_KEY_COLUMNS = "player_id, season, season_type, fetched_at"

PER_GAME_RATES = f"SELECT {_SEASON_KEY_COLUMNS}, {RATES} FROM player_seasons"

SHOOTING_RATIOS = f"SELECT {_SEASON_KEY_COLUMNS}, {SHOOTING} FROM player_seasons"

RECOMPUTE_RATIOS = f"SELECT player_id::VARCHAR AS player_id, player, team, {COUNTERS}, {RATIOS} FROM player_seasons"

CAST_NUMBER = f"""
    SELECT {_SEASON_KEY_COLUMNS}, {", ".join(f"round({name})::BIGINT AS {name}" for name in RATIO_NAMES)}
    FROM (SELECT {_SEASON_KEY_COLUMNS}, {RATIOS} FROM player_seasons)"""

NULL_TOKENS = f"SELECT {_SEASON_KEY_COLUMNS}, {CLEAN_PLAYER} AS player, {CLEAN_TEAM} AS team FROM player_seasons"

TRUNCATE_CONTENT = f"SELECT article_id, {TEASER} AS content FROM article_index"

SEASON_LABELS = (
    f"SELECT game_id, game_date, {GAME_SEASON} AS season FROM game_snapshots"
)

NEWS_DATE_WINDOW = """
    SELECT article_id, indexed_at::DATE - 1 AS window_start, indexed_at::DATE AS window_end FROM article_index"""

PARSE_PUBLISHED_AT = f"SELECT fetch_id, entry_no, {PUBLISHED_AT_UTC} AS published_at FROM {FETCHED_ARTICLES}"

JSON_PATH_CAST = (
    f"SELECT fetch_id, game_id, game_status::BIGINT AS game_status FROM {POLLED_GAMES}"
)
