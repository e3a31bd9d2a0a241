"""What each stream has stored at its end, in DuckDB's SQL. The tests compare the queries with these."""

from courtside.analytics.sql import HEADLINES, TEAM_STANDINGS, named
from courtside.plans.sql import LANDED_FILE_VALIDATION
from courtside.sql_fragments import (
    ORDER_BY_POINTS,
    LEAGUE_ARTICLES,
    SEASON_LINES,
    LOADED_UPLOADS,
    ORDER_BY_LATEST_ENTRY,
    NEWS_COLUMNS,
    POLLED_GAMES,
    PUBLISHED_AT_UTC,
    SCORE_COLUMNS,
    TRUNCATED_ARTICLES,
    WATCH_LIST,
)

STREAM_SCORES_INGEST = f"SELECT DISTINCT fetch_id, entry_no AS game_no, {SCORE_COLUMNS} FROM {POLLED_GAMES}"

STREAM_LANDED_FILES_INGEST = f"""
    WITH stored AS (
        SELECT file_id, count(*) AS n, sum(pts) AS amount FROM (
            SELECT file_id, pts FROM {LOADED_UPLOADS["player_stats"]}
            UNION ALL SELECT file_id, pts FROM {LOADED_UPLOADS["top_100"]}
            UNION ALL SELECT file_id, home_score FROM {LOADED_UPLOADS["scores"]})
        GROUP BY file_id)
    SELECT feed, landed_at::DATE AS landed_on, count(*) FILTER (status IN ('ok', 'empty')) AS files_accepted,
        count(*) - files_accepted AS files_rejected, coalesce(sum(n), 0)::BIGINT AS row_count,
        coalesce(sum(amount), 0)::BIGINT AS total
    FROM landed_files JOIN ({LANDED_FILE_VALIDATION}) USING (file_id, feed) LEFT JOIN stored USING (file_id)
    GROUP BY feed, landed_on"""

STREAM_NEWS_DEDUP = f"""
    SELECT * REPLACE ({PUBLISHED_AT_UTC} AS published_at)
    FROM (SELECT DISTINCT {NEWS_COLUMNS} FROM {TRUNCATED_ARTICLES})"""

STREAM_LIVE_SCOREBOARD = f"""
    SELECT game_id, game_status, home_score, away_score, fetched_at AS last_seen,
        count(DISTINCT fetch_id) OVER game AS polls,
        max(if(home_score > away_score, home_score - away_score, 0)) OVER game AS home_best_lead,
        max(if(away_score > home_score, away_score - home_score, 0)) OVER game AS away_best_lead,
        min(fetched_at) FILTER (game_status = 3) OVER game AS first_final_at
    FROM {POLLED_GAMES} WHERE game_id IS NOT NULL
    WINDOW game AS (PARTITION BY game_id)
    QUALIFY row_number() OVER (game ORDER BY {ORDER_BY_LATEST_ENTRY}) = 1"""

STREAM_TEAM_STANDINGS = f"SELECT season, team, wins, losses, points_for, points_against FROM ({TEAM_STANDINGS})"

STREAM_CAREER_LEADERS = f"""
    SELECT player_id, row_number() OVER (ORDER BY {ORDER_BY_POINTS})::INT AS position, seasons, gp, pts,
        pts / nullif(gp, 0) AS ppg
    FROM (
        SELECT player_id, count(*) AS seasons, sum(gp)::BIGINT AS gp, sum(pts)::BIGINT AS pts
        FROM {SEASON_LINES} WHERE season BETWEEN '1984-85' AND '2022-23' GROUP BY player_id)
    QUALIFY position <= 500"""

STREAM_NEWS_WINDOW_COUNTS = f"""
    SELECT window_start, coalesce(news_source, 'unknown') AS news_source,
        window_start + INTERVAL 2 DAY AS window_end, count(*) AS articles, max(popularity) AS top_popularity
    FROM (SELECT *, (published_at::DATE - unnest([0, 1]))::TIMESTAMP AS window_start FROM {LEAGUE_ARTICLES})
    GROUP BY ALL"""

STREAM_LEADER_ALERTS = f"""
    SELECT DISTINCT url, player_id, player, position
    FROM {named(WATCH_LIST, "player", 2)} JOIN {HEADLINES} ON contains(headline, needle)
    WHERE url IS NOT NULL"""
