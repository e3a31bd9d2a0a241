"""DuckDB reference SQL for each query in this package, used by the tests to compute expected results."""

from courtside.sql_fragments import (
    COUNTER_SUMS,
    COUNTERS,
    GAME_SEASON,
    HISTORICAL_SEASONS,
    NEWS_COLUMNS,
    SCORE_COLUMNS,
    loaded_stats,
)

WRITE_JSON_RECORDS = f"SELECT {SCORE_COLUMNS} FROM game_snapshots"

WRITE_CSV = f"SELECT * FROM {loaded_stats('player_seasons')}"

WRITE_PARQUET = f"SELECT {NEWS_COLUMNS} FROM article_index"

SCAN_SEASON_LEADERS = (
    "SELECT * FROM player_seasons WHERE season BETWEEN '1984-85' AND '2022-23'"
)

SEASON_PARTITION_SCAN = f"""
    SELECT start_year, season, count(season_type) AS row_count, count(DISTINCT player_id) AS players,
        coalesce(sum(pts), 0)::BIGINT AS pts
    FROM (SELECT y::INT AS start_year, printf('%d-%02d', y, (y + 1) % 100) AS season FROM range(1984, 2023) t(y))
    LEFT JOIN {HISTORICAL_SEASONS} USING (season)
    GROUP BY ALL"""

CREATE_RAW_TABLES = f"SELECT {SCORE_COLUMNS} FROM game_snapshots"

LOAD_APPEND = f"SELECT {GAME_SEASON} AS batch, {SCORE_COLUMNS} FROM game_snapshots"

SCAN_TABLE = f"SELECT {NEWS_COLUMNS} FROM article_index"

STAGING_VIEWS = f"SELECT player_id::VARCHAR AS player_id, player, team, {COUNTERS} FROM player_seasons"

MATERIALIZE_TABLE = f"""
    SELECT player_id, count(DISTINCT season) AS seasons, min(season) AS first_season,
        max(season) AS last_season, {COUNTER_SUMS}
    FROM {HISTORICAL_SEASONS} GROUP BY player_id"""
