"""DuckDB reference queries that the tests use to verify this package's operators."""

from courtside.sql_fragments import (
    ORDER_BY_SEASON_LINE,
    ORDER_BY_POINTS,
    ORDER_BY_POPULARITY,
    COUNTER_SUMS,
    COUNTERS,
    CURRENT_SEASON_LINES,
    FETCHED_ARTICLES,
    GAME_SEASON,
    HISTORICAL_SEASONS,
    LEAGUE_ARTICLES,
    NEWS_COLUMNS,
    POLLED_GAMES,
    RATES,
    RATIOS,
    TRUNCATED_ARTICLES,
    SORTED_TEAMS,
    TOP_100,
    concat_player_teams,
)


def histogram(relation: str, group_key: str = "0") -> str:
    """Build SQL for a ten-bin histogram of ``ppg`` in ``relation``, grouped by ``group_key``."""
    return f"""(
        SELECT {group_key} AS grouped_by, bin, lo + (bin - 1) * (hi - lo) / 10 AS bin_start,
            lo + bin * (hi - lo) / 10 AS bin_end, count(*) AS players
        FROM (
            SELECT *, if(lo = hi, 1, least(10, 1 + floor(10 * (ppg - lo) / (hi - lo))))::INT AS bin
            FROM (
                SELECT *, min(ppg) OVER (PARTITION BY {group_key}) AS lo, max(ppg) OVER (PARTITION BY {group_key}) AS hi
                FROM {relation} WHERE ppg IS NOT NULL))
        GROUP BY ALL)"""


def bars(top_ten: str) -> str:
    """Build SQL that sums points in ``top_ten`` by player name and numbers the totals in ascending order."""
    return f"""(
        SELECT *, row_number() OVER (ORDER BY pts NULLS LAST, player NULLS LAST)::INT AS position
        FROM (SELECT player, sum(pts)::BIGINT AS pts FROM {top_ten} GROUP BY player))"""


def radar(relation: str) -> str:
    """Build SQL that unpivots each row of ``relation`` into six radar chart points."""
    return f"""(
        SELECT player, unnest([0, 1, 2, 3, 4, 5]) AS pos, player_id::VARCHAR AS player_id,
            unnest(['PTS', 'PPG', 'REB', 'AST', 'MIN', 'PTS']) AS metric,
            unnest([pts, pts / nullif(gp, 0), reb, ast, mins, pts]) AS metric_value
        FROM {relation})"""


def _rank(stat: str) -> str:
    return f"rank() OVER (PARTITION BY season, season_type ORDER BY {stat} DESC NULLS LAST) AS {stat}_rank"


def _best_row_per_name(relation: str) -> str:
    return f"""(
        FROM {relation} WHERE player IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY player ORDER BY {ORDER_BY_SEASON_LINE}) = 1)"""


FILTER_SEASON = f"SELECT * FROM {CURRENT_SEASON_LINES}"

TAG_SEASON = f"SELECT *, {GAME_SEASON} AS season FROM game_snapshots"

UNION_SEASONS = "SELECT * FROM player_seasons"

PROJECT_STATS = f"SELECT player_id::VARCHAR AS player_id, player, team, {COUNTERS} FROM player_seasons"

SORT_BY_POINTS = f"SELECT * FROM player_seasons ORDER BY {ORDER_BY_SEASON_LINE}"

TOP_SEASON_PLAYERS = f"SELECT * FROM {TOP_100}"

SEASON_RANK = f"""
    SELECT player_id, season, season_type, fetched_at, pts, reb, ast,
        {_rank("pts")}, {_rank("reb")}, {_rank("ast")}
    FROM player_seasons"""

CAREER_TOTALS = f"""
    SELECT *, {RATIOS} FROM (
        SELECT player_id, count(DISTINCT season) AS seasons, min(season) AS first_season,
            max(season) AS last_season, {COUNTER_SUMS}
        FROM {HISTORICAL_SEASONS} WHERE player_id IS NOT NULL GROUP BY player_id)"""

CAREER_NAME_MIN = f"SELECT player_id, min(player) AS player FROM {HISTORICAL_SEASONS} GROUP BY player_id"

CAREER_NAME_FIRST = f"""
    SELECT player_id, first(player ORDER BY season, fetched_at) FILTER (player IS NOT NULL) AS player
    FROM {HISTORICAL_SEASONS} WHERE player_id IS NOT NULL GROUP BY player_id"""

CAREER_TEAMS_DISTINCT = f"SELECT player_id, {SORTED_TEAMS} AS team FROM {HISTORICAL_SEASONS} GROUP BY player_id"

CAREER_TEAMS_ORDERED = f"SELECT * FROM {concat_player_teams(HISTORICAL_SEASONS)}"

TOP_CAREERS = f"{CAREER_TOTALS} ORDER BY {ORDER_BY_POINTS} LIMIT 500"

JOIN_CAREER_CURRENT = f"""
    SELECT careers.*, season_rank AS top_100_rank
    FROM ({CAREER_TOTALS}) careers JOIN {TOP_100} USING (player_id)"""

FLATTEN_GAMES = f"SELECT * FROM {POLLED_GAMES}"

PROJECT_ARTICLES = f"SELECT * FROM {FETCHED_ARTICLES}"

CONTENT_DEFAULT = f"SELECT fetch_id, entry_no, content FROM {FETCHED_ARTICLES}"

CLEAN_NEWS = f"SELECT DISTINCT {NEWS_COLUMNS} FROM {TRUNCATED_ARTICLES}"

DEDUP_ARTICLES = f"SELECT DISTINCT {NEWS_COLUMNS} FROM article_index"

FILTER_NEWS = f"SELECT * FROM {LEAGUE_ARTICLES} WHERE published_at::DATE IN ('2024-06-20', '2024-06-21')"

NEWS_BY_POPULARITY = f"SELECT article_id, title, url, popularity FROM article_index ORDER BY {ORDER_BY_POPULARITY}"

PREVIEW_ROWS = f"""
    SELECT *, row_number() OVER (ORDER BY {ORDER_BY_SEASON_LINE})::INT AS position FROM player_seasons QUALIFY position <= 5"""

DASHBOARD_DATASET = f"""
    SELECT player_id, player, team, pts, ppg, fg_percent, fg3_percent, reb, ast, mins
    FROM (SELECT *, {RATIOS} FROM player_seasons)"""

TOP_SCORERS = (
    f"SELECT * FROM {CURRENT_SEASON_LINES} ORDER BY {ORDER_BY_SEASON_LINE} LIMIT 10"
)

TOP_SCORER_BARS = f"SELECT * FROM {bars(f'({TOP_SCORERS})')}"

PPG_HISTOGRAM = f"SELECT * EXCLUDE (grouped_by) FROM {histogram(f'(SELECT {RATES} FROM player_seasons)')}"

SCATTER_POINTS = "SELECT reb, ast FROM player_seasons"

BUBBLE_POINTS = "SELECT player, team AS series, pts, ast, reb FROM player_seasons"

FILTER_PLAYERS = (
    f"SELECT * FROM player_seasons WHERE player IN (SELECT player FROM {TOP_100})"
)

FIRST_ROW_PER_PLAYER = f"SELECT * FROM {_best_row_per_name('player_seasons')}"

PLAYER_RADAR = f"SELECT * FROM {radar(_best_row_per_name(CURRENT_SEASON_LINES))}"
