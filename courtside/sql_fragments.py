"""DuckDB subqueries and expressions that the ``sql`` module of each package builds on.

Those modules state independently, in plain SQL over the six input tables, what the package's queries
return. The tests compare the two; no job runs this SQL.
"""

COUNTERS = "gp, mins, fgm, fga, fg3m, fg3a, ftm, fta, oreb, dreb, reb, ast, stl, blk, tov, pf, pts"
COUNTER_NAMES = COUNTERS.split(", ")
COUNTER_SUMS = ", ".join(f"sum({name})::BIGINT AS {name}" for name in COUNTER_NAMES)

RATES = """pts / nullif(gp, 0) AS ppg, ast / nullif(gp, 0) AS apg, reb / nullif(gp, 0) AS rpg,
    blk / nullif(gp, 0) AS bpg, stl / nullif(gp, 0) AS spg"""
SHOOTING = """fgm / nullif(fga, 0) AS fg_percent, fg3m / nullif(fg3a, 0) AS fg3_percent,
    ftm / nullif(fta, 0) AS ft_percent"""
RATIOS = f"{RATES}, {SHOOTING}"
RATIO_NAMES = [
    "ppg",
    "apg",
    "rpg",
    "bpg",
    "spg",
    "fg_percent",
    "fg3_percent",
    "ft_percent",
]

SCORE_COLUMNS = """game_id, home_team, away_team, home_score, away_score,
    home_best_player_name, home_best_player_points, home_best_player_rebounds, home_best_player_assists,
    away_best_player_name, away_best_player_points, away_best_player_rebounds, away_best_player_assists"""
NEWS_COLUMNS = "title, description, url, news_source, published_at, author, content"

ORDER_BY_POINTS = "pts DESC NULLS LAST, player_id::VARCHAR NULLS LAST"
ORDER_BY_SEASON_LINE = f"{ORDER_BY_POINTS}, season, season_type, fetched_at"
ORDER_BY_POPULARITY = "popularity DESC NULLS LAST, url NULLS LAST, article_id"
ORDER_BY_LATEST_ENTRY = "fetched_at DESC, fetch_id DESC, entry_no DESC"

CLEAN_PLAYER = "CASE WHEN player NOT IN ('', 'NULL', 'null') THEN player END"
CLEAN_TEAM = "CASE WHEN team NOT IN ('', 'NULL', 'null') THEN team END"
SORTED_TEAMS = "coalesce(string_agg(DISTINCT team, ' + ' ORDER BY team), '')"
TEASER = r"""CASE WHEN length(content) > 200
    THEN regexp_replace(left(content, 199), '\.[^.]*$', '') ELSE content END"""
GAME_SEASON = """strftime(game_date - INTERVAL 7 MONTH, '%Y-') || strftime(game_date + INTERVAL 5 MONTH, '%y')"""

HISTORICAL_SEASONS = "(FROM player_seasons WHERE season_type = 'Regular Season' AND season BETWEEN '1984-85' AND '2022-23')"
CURRENT_SEASON_LINES = (
    "(FROM player_seasons WHERE season_type = 'Regular Season' AND season = '2023-24')"
)
SEASON_LINES = """(
    FROM player_seasons WHERE season_type = 'Regular Season' AND player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY fetched_at DESC) = 1)"""
TOP_100 = f"""(
    SELECT *, rank() OVER (ORDER BY pts DESC NULLS LAST) AS season_rank
    FROM {CURRENT_SEASON_LINES} ORDER BY {ORDER_BY_SEASON_LINE} LIMIT 100)"""
WATCH_LIST = f"""(
    SELECT player_id, player, pts, row_number() OVER (ORDER BY {ORDER_BY_POINTS})::INT AS position
    FROM {SEASON_LINES} WHERE season = '2023-24' QUALIFY position <= 100)"""

LATEST_GAMES = """(
    FROM game_snapshots WHERE game_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1)"""
GAME_RESULTS = f"(FROM {LATEST_GAMES} WHERE game_status = 3 AND home_team <> away_team AND home_score <> away_score)"
GAME_SIDES = "({})".format(
    " UNION ALL ".join(
        f"""SELECT game_id, game_date, {GAME_SEASON} AS season, '{own}' AS side, {own}_team AS team,
                {other}_team AS opponent, {own}_score AS scored, {other}_score AS conceded,
                {own}_score > {other}_score AS won, {own}_best_player_name AS player,
                {own}_best_player_points AS points, {own}_best_player_rebounds AS rebounds,
                {own}_best_player_assists AS assists
            FROM {GAME_RESULTS}"""
        for own, other in (("home", "away"), ("away", "home"))
    )
)

LEAGUE_ARTICLES = """(
    FROM article_index WHERE lang = 'en' AND published_at IS NOT NULL
        AND (title ILIKE '%hoops%' OR description ILIKE '%hoops%' OR content ILIKE '%hoops%'))"""


def loaded_stats(lines: str) -> str:
    """Season ``lines`` as the raw ``player_stats`` table holds them."""
    return f"""(
        SELECT player_id::VARCHAR AS player_id, {CLEAN_PLAYER} AS player, {CLEAN_TEAM} AS team, {COUNTERS}
        FROM {lines})"""


def concat_player_teams(lines: str) -> str:
    """Per player of ``lines``: ``team``, their clubs by first appearance."""
    return f"""(
        SELECT player_id, coalesce(string_agg(team, ' + ' ORDER BY season, fetched_at), '') AS team
        FROM (FROM {lines} QUALIFY row_number() OVER (PARTITION BY player_id, team ORDER BY season, fetched_at) = 1)
        WHERE player_id IS NOT NULL GROUP BY player_id)"""


def normalize_and_pad_words(text: str) -> str:
    """The words of ``text`` in lower case, each with a space on either side."""
    return rf"' ' || lower(array_to_string(regexp_extract_all({text}, '[\pL\pN]+'), ' ')) || ' '"


def _unnest_entries(table: str, path: str) -> str:
    return f"""(
        SELECT fetch_id, run_date, fetched_at, generate_subscripts(items, 1)::INT AS entry_no, unnest(items) AS entry
        FROM (SELECT *, json_extract(if(json_valid(payload), payload, '{{}}'), '{path}[*]') AS items FROM {table}))"""


def _leader_columns(side: str) -> str:
    path = f"$.gameLeaders.{side}Leaders"
    column = f"{side}_best_player"
    stats = (
        f"(entry ->> '{path}.{stat}')::BIGINT AS {column}_{stat}"
        for stat in ("points", "rebounds", "assists")
    )
    return f"entry ->> '{path}.name' AS {column}_name, {', '.join(stats)}"


POLLED_GAMES = f"""(
    SELECT * EXCLUDE (entry), entry ->> '$.gameId' AS game_id,
        entry ->> '$.homeTeam.teamName' AS home_team, entry ->> '$.awayTeam.teamName' AS away_team,
        (entry ->> '$.homeTeam.score')::BIGINT AS home_score, (entry ->> '$.awayTeam.score')::BIGINT AS away_score,
        {_leader_columns("home")}, {_leader_columns("away")}, (entry ->> '$.gameStatus')::INT AS game_status
    FROM {_unnest_entries("scoreboard_payloads", "$.scoreboard.games")})"""

FETCHED_ARTICLES = f"""(
    SELECT * EXCLUDE (entry), entry ->> '$.title' AS title, entry ->> '$.description' AS description,
        entry ->> '$.url' AS url, entry ->> '$.source.name' AS news_source,
        entry ->> '$.publishedAt' AS published_at, entry ->> '$.author' AS author,
        if(list_contains(json_keys(entry), 'content'), entry ->> '$.content', 'None') AS content
    FROM {_unnest_entries("news_payloads", "$.articles")})"""
TRUNCATED_ARTICLES = f"(SELECT * REPLACE ({TEASER} AS content) FROM {FETCHED_ARTICLES})"

PUBLISHED_AT_UTC = r"""CASE
    WHEN regexp_full_match(published_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
    THEN try_cast(regexp_replace(published_at, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes(
        CASE WHEN regexp_matches(published_at, '[+-]\d\d:\d\d$')
        THEN (published_at[-6:-6] || '1')::INT * (published_at[-5:-4]::INT * 60 + published_at[-2:]::INT)
        ELSE 0 END)
    END"""


def _round_to_bigint(text: str) -> str:
    return f"try_cast(round(try_cast({text} AS DECIMAL(38, 18))) AS BIGINT)"


CSV_LINES = r"""(
    SELECT file_id, line_no, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
        [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (
        SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
        FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM landed_files WHERE feed = 'player_stats'))
    WHERE line_no = 1 OR line <> '')"""


def csv_records(lines: str) -> str:
    """The 20 stats columns and the ``fault`` of ``lines`` that have ``fields`` in order and ``right_width``."""
    counters = ", ".join(
        f"{_round_to_bigint(f'cells[{at}]')} AS {name}"
        for at, name in enumerate(COUNTER_NAMES, start=4)
    )
    return rf"""(
        SELECT file_id, record_no, cells[1] AS player_id, cells[2] AS player, cells[3] AS team, {counters},
            CASE WHEN NOT right_width THEN 'wrong_width'
                WHEN len([c FOR c IN cells[4:] IF NOT regexp_full_match(c, '-?\d{{1,18}}(\.\d+)?')]) > 0
                THEN 'bad_number' END AS fault
        FROM (SELECT *, [if(f IN ('', 'NULL', 'null'), NULL, f) FOR f IN fields] AS cells FROM {lines}))"""


# DuckDB's parser forgives a comma before a closing bracket, which JSON does not allow.
JSON_UPLOADS = r"""(
    SELECT file_id, feed, CASE
        WHEN regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]') THEN NULL
        WHEN regexp_matches(body, '^\s*\[') THEN json_extract(if(json_valid(body), body, NULL), '$[*]')::VARCHAR[]
        WHEN len([line FOR line IN lines IF NOT json_valid(line)]) = 0 THEN lines END AS items
    FROM (
        SELECT *, [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '\S')] AS lines
        FROM landed_files WHERE feed <> 'player_stats'))"""


def _json_records(feed: str, keys: dict[str, str], texts: set[str]) -> str:
    def value(column: str) -> str:
        text = f"(item ->> '$.{keys[column]}')"
        if column in texts:
            return text
        return rf"""CASE WHEN json_type(item, '$.{keys[column]}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR regexp_full_match({text}, '-?\d+(\.\d+)?') THEN {_round_to_bigint(text)} END"""

    refused = (
        f"((item ->> '$.{key}') IS NOT NULL AND {column} IS NULL)"
        for column, key in keys.items()
    )
    return f"""(
        SELECT file_id, record_no, {", ".join(f"{value(column)} AS {column}" for column in keys)},
            CASE WHEN {" OR ".join(refused)} THEN 'bad_number' END AS fault
        FROM (
            SELECT file_id, generate_subscripts(items, 1)::INT AS record_no, unnest(items) AS item
            FROM {JSON_UPLOADS} WHERE feed = '{feed}'))"""


UPLOADED_RECORDS = {
    "player_stats": csv_records(
        f"(SELECT *, len(fields) = 20 AS right_width FROM {CSV_LINES} WHERE line_no > 1)"
    ),
    "top_100": _json_records(
        "top_100",
        {
            "player_id": "PLAYER_ID",
            "season_rank": "RANK",
            "player": "PLAYER",
            "team": "TEAM",
        }
        | {name: "MIN" if name == "mins" else name.upper() for name in COUNTER_NAMES},
        {"player_id", "player", "team"},
    ),
    "scores": _json_records(
        "scores",
        {name: name for name in SCORE_COLUMNS.replace(",", " ").split()},
        {
            "game_id",
            "home_team",
            "away_team",
            "home_best_player_name",
            "away_best_player_name",
        },
    ),
}
LOADED_UPLOADS = {
    feed: f"(SELECT * EXCLUDE (fault) FROM {records} QUALIFY count(fault) OVER (PARTITION BY file_id) = 0)"
    for feed, records in UPLOADED_RECORDS.items()
}
