"""DuckDB reference SQL for each query in this package, used by the tests to compute expected results."""

from courtside.operators.sql import bars, histogram, radar
from courtside.sql_fragments import (
    ORDER_BY_SEASON_LINE,
    ORDER_BY_POINTS,
    CLEAN_PLAYER,
    CLEAN_TEAM,
    COUNTER_NAMES,
    COUNTER_SUMS,
    COUNTERS,
    CSV_LINES,
    CURRENT_SEASON_LINES,
    HISTORICAL_SEASONS,
    JSON_UPLOADS,
    LATEST_GAMES,
    SEASON_LINES,
    LOADED_UPLOADS,
    ORDER_BY_LATEST_ENTRY,
    NEWS_COLUMNS,
    POLLED_GAMES,
    PUBLISHED_AT_UTC,
    RATES,
    RATIO_NAMES,
    RATIOS,
    SCORE_COLUMNS,
    TRUNCATED_ARTICLES,
    SORTED_TEAMS,
    TOP_100,
    UPLOADED_RECORDS,
    csv_records,
    loaded_stats,
    concat_player_teams,
)


def _union_all(queries) -> str:
    return "\nUNION ALL ".join(queries)


def _describe_table(
    variant: str, table: str, columns: list[str], row_count: str = "0"
) -> str:
    string_suffixes = (
        "_id",
        "team",
        "name",
        "player",
        "title",
        "description",
        "url",
        "source",
        "author",
        "content",
    )
    data_types = [
        (
            "timestamp_ntz"
            if c == "published_at"
            else "string" if c.endswith(string_suffixes) else "bigint"
        )
        for c in columns
    ]
    return f"""
        SELECT '{variant}' AS variant, '{table}' AS table_name, unnest({columns}) AS column_name,
            generate_subscripts({columns}, 1)::INT AS position, unnest({data_types}) AS data_type,
            ({row_count})::BIGINT AS row_count"""


WAREHOUSE_SETUP = _union_all(
    _describe_table(variant, *table_spec)
    for variant, ratios in (("elt", []), ("etl", RATIO_NAMES))
    for table_spec in (
        (
            "scores",
            SCORE_COLUMNS.replace(",", " ").split(),
            "SELECT count(*) FROM game_snapshots",
        ),
        ("news", NEWS_COLUMNS.split(", ")),
        ("player_stats", ["player_id", "player", "team", *COUNTER_NAMES, *ratios]),
        (
            "top_100",
            ["player_id", "season_rank", "player", "team", *COUNTER_NAMES, *ratios],
        ),
    )
)

SCORES_FEED_LOAD = f"SELECT run_date, {SCORE_COLUMNS} FROM {POLLED_GAMES}"

NEWS_FEED_LOAD = f"""
    SELECT * REPLACE ({PUBLISHED_AT_UTC} AS published_at)
    FROM (SELECT DISTINCT run_date, {NEWS_COLUMNS} FROM {TRUNCATED_ARTICLES})"""

SEASON_HISTORY_LOAD = f"SELECT * FROM {loaded_stats(HISTORICAL_SEASONS)}"

SEASON_LEADERS = f"""
    SELECT player_id::VARCHAR AS player_id, season_rank, player, team, {COUNTERS}, {RATIOS} FROM {TOP_100}"""


def _top_careers(stats_sql: str) -> str:
    return f"""
        SELECT *, {RATIOS} FROM (
            SELECT player_id, min(player) AS player, {SORTED_TEAMS} AS team, {COUNTER_SUMS}
            FROM ({stats_sql}) GROUP BY player_id)
        ORDER BY {ORDER_BY_POINTS} LIMIT 500"""


def _join_leader_lists(careers_sql: str, season_sql: str) -> str:
    return f"""
        SELECT careers.*, season_rank AS top_100_rank FROM ({careers_sql}) careers JOIN ({season_sql}) USING (player_id)"""


CAREER_LEADERS = _top_careers(SEASON_HISTORY_LOAD)

CURRENT_ALL_TIME_LEADERS = _join_leader_lists(CAREER_LEADERS, SEASON_LEADERS)

REFRESHED_LEADERS = CURRENT_ALL_TIME_LEADERS

RANK_REPORT = f"SELECT player, gp, mins, top_100_rank FROM ({CURRENT_ALL_TIME_LEADERS})"

CAREER_LEADERS_ETL = f"""
    WITH totals AS (
        SELECT player_id, first(player ORDER BY season, fetched_at) FILTER (player IS NOT NULL) AS player,
            {", ".join(f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in COUNTER_NAMES)}
        FROM {HISTORICAL_SEASONS} GROUP BY player_id),
    careers AS (FROM totals JOIN {concat_player_teams(HISTORICAL_SEASONS)} USING (player_id))
    SELECT *, {RATIOS}, round(ppg)::BIGINT AS stored_ppg, round(fg_percent)::BIGINT AS stored_fg_percent
    FROM {loaded_stats("careers")} ORDER BY {ORDER_BY_POINTS} LIMIT 500"""

SEASON_LEADERS_ETL = f"""
    SELECT *, {", ".join(f"round({name})::BIGINT AS stored_{name}" for name in RATIO_NAMES)}
    FROM ({SEASON_LEADERS})"""

GAME_SCORES = f"SELECT {SCORE_COLUMNS} FROM game_snapshots"

NEWS_ARTICLES = f"SELECT {NEWS_COLUMNS} FROM article_index"


def _control_totals(
    raw_queries: dict[str, str],
    model_queries: dict[str, str],
    ppg: tuple[str, ...] = (),
) -> str:
    """Build the control totals query for the raw tables, views and models. Models default to their raw query."""

    def build_totals_query(table: str, kind: str, feed: str, query: str) -> str:
        key_column, sum_expr, name_column = {
            "scores": ("game_id", "home_score", "home_team"),
            "news": ("url", "length(content)", "news_source"),
        }.get(feed, ("player_id", "pts", "player"))
        ppg_expr = (
            "NULL" if feed not in ppg else "ppg" if kind == "model" else "stored_ppg"
        )
        return f"""
            SELECT '{table}' AS table_name, '{kind}' AS kind, count(*) AS row_count,
                count(DISTINCT {key_column}) AS distinct_keys, coalesce(sum({sum_expr}), 0)::BIGINT AS total,
                count({name_column}) AS named_rows, sum({ppg_expr}::DOUBLE) AS ppg_sum
            FROM ({query})"""

    all_models = {
        f"transformed_{feed}": query for feed, query in raw_queries.items()
    } | model_queries
    return _union_all(
        [
            build_totals_query(feed, "raw", feed, query)
            for feed, query in raw_queries.items()
        ]
        + [
            build_totals_query(f"staging_{feed}", "view", feed, query)
            for feed, query in raw_queries.items()
        ]
        + [
            build_totals_query(name, "model", name.removeprefix("transformed_"), query)
            for name, query in all_models.items()
        ]
    )


def _elt_control_totals(
    scores_sql: str, news_sql: str, player_stats_sql: str, top_100_sql: str
) -> str:
    careers_sql = _top_careers(player_stats_sql)
    raw_queries = {
        "scores": scores_sql,
        "news": news_sql,
        "player_stats": player_stats_sql,
        "top_100": top_100_sql,
    }
    model_queries = {
        "transformed_player_stats": careers_sql,
        "current_all_time_leaders": _join_leader_lists(careers_sql, top_100_sql),
    }
    return f"SELECT table_name, kind, row_count, distinct_keys, total FROM ({_control_totals(raw_queries, model_queries)})"


def _etl_control_totals(scores_sql: str, news_sql: str) -> str:
    raw_queries = {
        "scores": scores_sql,
        "news": news_sql,
        "player_stats": CAREER_LEADERS_ETL,
        "top_100": SEASON_LEADERS_ETL,
    }
    return _control_totals(raw_queries, {}, ppg=("player_stats", "top_100"))


LAST_RUN_DATE = "(SELECT max(run_date) FROM (FROM scoreboard_payloads UNION ALL FROM news_payloads))"
_FEED_ROWS = {"scores": SCORES_FEED_LOAD, "news": NEWS_FEED_LOAD}
_FEED_PAYLOADS = {"scores": "scoreboard_payloads", "news": "news_payloads"}

DAILY_REFRESH_ELT = _elt_control_totals(
    SCORES_FEED_LOAD, NEWS_FEED_LOAD, SEASON_HISTORY_LOAD, SEASON_LEADERS
)

DAILY_REFRESH_ETL = f"SELECT * EXCLUDE (named_rows) FROM ({_etl_control_totals(SCORES_FEED_LOAD, NEWS_FEED_LOAD)})"

DAILY_LOAD_WITHOUT_MODELS = f"""
    SELECT table_name, {LAST_RUN_DATE} AS run_date, row_count, distinct_keys, total, named_rows
    FROM ({_etl_control_totals(*(f"FROM ({query}) WHERE run_date = {LAST_RUN_DATE}" for query in _FEED_ROWS.values()))})
    WHERE kind = 'raw'"""

MODEL_BUILD = "SELECT * FROM ({}) WHERE kind <> 'raw'".format(
    _elt_control_totals(
        GAME_SCORES,
        NEWS_ARTICLES,
        LOADED_UPLOADS["player_stats"],
        LOADED_UPLOADS["top_100"],
    )
)

CATCH_UP_BACKFILL = _union_all(
    f"""SELECT '{feed}' AS feed, run_date,
            if(run_date <= '2024-06-18' AND run_date <> '2024-06-10', 'kept', 'loaded') AS action,
            coalesce(row_count, 0) AS row_count
        FROM (SELECT DISTINCT run_date FROM {_FEED_PAYLOADS[feed]})
        LEFT JOIN (SELECT run_date, count(*) AS row_count FROM ({query}) GROUP BY run_date) USING (run_date)"""
    for feed, query in _FEED_ROWS.items()
)


def _dashboard(leaderboard_sql: str, order_by: str, series_column: str) -> str:
    return f"""
        WITH board AS ({leaderboard_sql})
        SELECT 'histogram' AS chart, bin AS position, NULL::VARCHAR AS label, NULL::VARCHAR AS series,
            NULL::DOUBLE AS x, players::DOUBLE AS y, NULL::DOUBLE AS size
        FROM {histogram("board")}
        UNION ALL SELECT 'bars', position, player, NULL, pts, NULL, NULL
        FROM {bars(f"(FROM board ORDER BY {order_by} LIMIT 10)")}
        UNION ALL SELECT 'scatter', NULL, NULL, NULL, reb, ast, NULL FROM board
        UNION ALL SELECT 'bubble', NULL, player, {series_column}, pts, ast, reb FROM board
        UNION ALL SELECT 'radar', pos, player, metric, NULL, metric_value, NULL
        FROM {radar(f"(FROM board ORDER BY {order_by} LIMIT 1)")}"""


SEASON_DASHBOARD = _dashboard(
    f"SELECT *, {RATES} FROM {TOP_100}", ORDER_BY_SEASON_LINE, "team"
)

CAREER_DASHBOARD = _dashboard(CAREER_LEADERS, ORDER_BY_POINTS, "player")

TABLE_PREVIEWS = """
    SELECT table_name, row_number() OVER (
            PARTITION BY table_name ORDER BY seen_at DESC, row_id NULLS LAST, label NULLS LAST)::INT AS position,
        row_id, label, seen_at
    FROM (
        SELECT 'player_seasons', player_id::VARCHAR, player, fetched_at FROM player_seasons
        UNION ALL SELECT 'game_snapshots', game_id, home_team, fetched_at FROM game_snapshots
        UNION ALL SELECT 'article_index', article_id::VARCHAR, title, indexed_at FROM article_index
    ) t(table_name, row_id, label, seen_at)
    QUALIFY position <= 5"""

STATS_CSV_LOAD = f"SELECT * EXCLUDE (record_no) FROM {LOADED_UPLOADS['player_stats']}"

SCORES_JSON_LOAD = f"SELECT * FROM {LOADED_UPLOADS['scores']}"

TOP_100_JSON_LOAD = f"SELECT * FROM {LOADED_UPLOADS['top_100']}"

LANDED_FILE_VALIDATION = f"""
    WITH faults AS ({_union_all(f"SELECT file_id, record_no, fault FROM {query}" for query in UPLOADED_RECORDS.values())}),
    uploads AS (
        SELECT *, file_id IN (SELECT file_id FROM {JSON_UPLOADS} WHERE items IS NULL) AS broken FROM landed_files)
    SELECT file_id, feed, object_key,
        if(broken, 'invalid_json', coalesce(max(fault), if(count(record_no) = 0, 'empty', 'ok'))) AS status,
        if(broken, NULL, count(record_no)) AS records, if(broken, NULL, count(fault)) AS bad_records,
        min(record_no) FILTER (fault IS NOT NULL) AS first_bad
    FROM uploads LEFT JOIN faults USING (file_id)
    GROUP BY file_id, feed, object_key, broken"""

LOAD_HISTORY = """
    SELECT file_id, object_key, version, action, size_bytes,
        arg_max(file_id, version) FILTER (action <> 'skipped') OVER (PARTITION BY object_key ORDER BY version)
            AS loaded_file_id
    FROM (
        SELECT *, row_number() OVER uploads AS version, strlen(body) AS size_bytes,
            CASE WHEN version = 1 THEN 'first' WHEN body = lag(body) OVER uploads THEN 'skipped' ELSE 'changed' END
                AS action
        FROM landed_files WINDOW uploads AS (PARTITION BY object_key ORDER BY landed_at, file_id))"""

STATS_SNAPSHOT_REPLACE = f"""
    WITH uploads AS (
        SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, file_id DESC) AS age
        FROM landed_files WHERE feed = 'player_stats'),
    usable AS (SELECT file_id, count(*) AS n, coalesce(sum(pts), 0) AS pts FROM ({STATS_CSV_LOAD}) GROUP BY ALL)
    SELECT object_key, arg_min(usable.file_id, age) AS file_id, coalesce(arg_min(n, age), 0) AS row_count,
        coalesce(arg_min(pts, age), 0)::BIGINT AS total_pts,
        coalesce(min(age) FILTER (n > 0) - 1, count(*)) AS newer_refused
    FROM uploads LEFT JOIN usable ON usable.file_id = uploads.file_id
    GROUP BY object_key"""

_CSV_HEADER_COLUMNS = ["player_id", "player", "team", *COUNTER_NAMES]
_LINES_BY_HEADER = f"""(
    SELECT file_id, record_no, len(given) = len(header) AS right_width,
        [given[list_position(header, heading)] FOR heading IN {_CSV_HEADER_COLUMNS}] AS fields
    FROM (SELECT file_id, record_no, fields AS given FROM {CSV_LINES} WHERE line_no > 1)
    JOIN (
        SELECT file_id, [if(lower(name) = 'min', 'mins', lower(name)) FOR name IN fields] AS header
        FROM {CSV_LINES} WHERE line_no = 1) USING (file_id))"""

STATS_UNION_BY_NAME = f"SELECT * EXCLUDE (record_no, fault) FROM {csv_records(_LINES_BY_HEADER)} WHERE fault IS NULL"

_GAME_STATE_COLUMNS = (
    "game_id, home_team, away_team, home_score, away_score, game_status, fetched_at"
)

SCORES_UPSERT = f"""
    SELECT {_GAME_STATE_COLUMNS},
        CASE WHEN known THEN 'kept' WHEN bool_or(known) OVER (PARTITION BY game_id) THEN 'updated' ELSE 'inserted' END
            AS action
    FROM (
        SELECT {_GAME_STATE_COLUMNS}, false AS known, fetch_id, entry_no FROM {POLLED_GAMES} WHERE game_id IS NOT NULL
        UNION ALL SELECT {_GAME_STATE_COLUMNS}, true, NULL, NULL FROM {LATEST_GAMES})
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, known DESC, {ORDER_BY_LATEST_ENTRY}) = 1"""

NEWS_UPSERT = f"""
    SELECT url, title, news_source, content, min(run_date) OVER same_url AS first_run_date,
        max(run_date) OVER same_url AS last_run_date, count(DISTINCT fetch_id) OVER same_url AS fetches
    FROM {TRUNCATED_ARTICLES} WHERE url IS NOT NULL
    WINDOW same_url AS (PARTITION BY url)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY {ORDER_BY_LATEST_ENTRY}) = 1"""

SEASON_STATS_UPSERT = """
    SELECT *, dense_rank() OVER fetches AS versions, pts - first_value(pts) OVER fetches AS pts_change
    FROM player_seasons WHERE player_id IS NOT NULL
    WINDOW fetches AS (PARTITION BY player_id, season, season_type ORDER BY fetched_at)
    QUALIFY row_number() OVER (PARTITION BY player_id, season, season_type ORDER BY fetched_at DESC) = 1"""

CAREER_INCREMENTAL_UPDATE = f"""
    SELECT player_id, min(player) AS player, {SORTED_TEAMS} AS team, {COUNTER_SUMS},
        sum(pts) / nullif(sum(gp), 0) AS ppg,
        CASE WHEN min(season) = '2023-24' THEN 'inserted' WHEN max(season) = '2023-24' THEN 'updated' ELSE 'kept' END
            AS action
    FROM (
        SELECT * REPLACE ({CLEAN_PLAYER} AS player, {CLEAN_TEAM} AS team)
        FROM (FROM {HISTORICAL_SEASONS} UNION ALL FROM {CURRENT_SEASON_LINES}) WHERE player_id IS NOT NULL)
    GROUP BY player_id"""

SEASON_RATIOS_SORTED = f"""
    SELECT row_number() OVER (ORDER BY {ORDER_BY_SEASON_LINE}) AS position, player_id::VARCHAR AS player_id,
        season, season_type, player, pts, {RATIOS}
    FROM player_seasons"""

_QUALITY_RULES = {
    "no_id": "player_id IS NULL",
    "null_counter": f"list_count([{COUNTERS}]) < 17",
    "negative_counter": f"list_min([{COUNTERS}]) < 0",
    "no_games": "gp = 0",
    "made_over_attempted": "fgm > fga OR fg3m > fg3a OR ftm > fta",
    "rebound_sum": "reb <> oreb + dreb",
    "point_sum": "pts <> 2 * fgm + fg3m + ftm",
    "repeated_key": "copies > 1",
}

SEASON_QUALITY_AUDIT = _union_all(
    f"""SELECT season, '{rule}' AS rule_name, count(*) AS rows_checked, count(*) FILTER ({predicate}) AS rows_failed
        FROM (SELECT *, count(player_id) OVER (PARTITION BY player_id, season, season_type) AS copies
              FROM player_seasons)
        GROUP BY season"""
    for rule, predicate in _QUALITY_RULES.items()
)

CAREER_INFLATION_AUDIT = f"""
    SELECT player_id, extra_rows, loaded_pts, true_pts,
        row_number() OVER (ORDER BY loaded_pts DESC, player_id::VARCHAR) AS loaded_position,
        row_number() OVER (ORDER BY true_pts DESC, player_id::VARCHAR) AS true_position
    FROM (
        SELECT player_id, count(*) - count(DISTINCT season) AS extra_rows, coalesce(sum(pts), 0)::BIGINT AS loaded_pts
        FROM {HISTORICAL_SEASONS} GROUP BY player_id)
    JOIN (
        SELECT player_id, coalesce(sum(pts), 0)::BIGINT AS true_pts
        FROM {SEASON_LINES} WHERE season BETWEEN '1984-85' AND '2022-23' GROUP BY player_id) USING (player_id)
    QUALIFY extra_rows > 0 OR (loaded_position <= 500) <> (true_position <= 500)"""

FEED_HEALTH = _union_all(
    f"""SELECT '{feed}' AS feed, run_date, count(*) AS fetches, sum(copies - 1)::BIGINT AS redelivered,
            count(*) FILTER (answer IS NULL) AS unreadable,
            count(*) FILTER (answer IS NOT NULL AND size IS NULL) AS without_list,
            count(*) FILTER (size = 0) AS empty_list, count(*) FILTER (size > 0) AS with_entries,
            coalesce(sum(size), 0)::BIGINT AS entries, count(*) FILTER (fetched_at::DATE >= run_date + 2) AS late
        FROM (
            SELECT *, if(json_valid(payload), payload, NULL) AS answer,
                if(json_type(answer, '{json_path}') = 'ARRAY', json_array_length(answer, '{json_path}'), NULL) AS size
            FROM (SELECT *, count(*) AS copies FROM {_FEED_PAYLOADS[feed]} GROUP BY ALL))
        GROUP BY run_date"""
    for feed, json_path in (("scores", "$.scoreboard.games"), ("news", "$.articles"))
)
