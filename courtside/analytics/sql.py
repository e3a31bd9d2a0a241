"""What each query of this package returns, in DuckDB's SQL. The tests compare the queries with these.

The iterative and the approximate reports have no statement here; they are tested against brute force.
"""

from courtside.operators.sql import FILTER_NEWS, histogram
from courtside.sql_fragments import (
    ORDER_BY_POINTS,
    ORDER_BY_POPULARITY,
    CLEAN_PLAYER,
    CLEAN_TEAM,
    COUNTERS,
    GAME_SEASON,
    HISTORICAL_SEASONS,
    LATEST_GAMES,
    LEAGUE_ARTICLES,
    SEASON_LINES,
    LOADED_UPLOADS,
    NEWS_COLUMNS,
    GAME_SIDES,
    SORTED_TEAMS,
    TEASER,
    WATCH_LIST,
    normalize_and_pad_words,
    concat_player_teams,
)

_TOP_ARTICLE = "first(article_id ORDER BY popularity DESC NULLS LAST, article_id)"

CAREER_VARIANT_DIFF = f"""
    WITH cleaned AS (SELECT * REPLACE ({CLEAN_PLAYER} AS player, {CLEAN_TEAM} AS team) FROM {HISTORICAL_SEASONS})
    SELECT player_id, elt_player, etl_player, elt_team, team AS etl_team,
        elt_player IS DISTINCT FROM etl_player AS name_differs, elt_team <> etl_team AS team_differs
    FROM (
        SELECT player_id, min(player) AS elt_player, {SORTED_TEAMS} AS elt_team,
            first(player ORDER BY season, fetched_at) FILTER (player IS NOT NULL) AS etl_player
        FROM cleaned GROUP BY player_id)
    JOIN {concat_player_teams("cleaned")} USING (player_id)
    WHERE name_differs OR team_differs"""

PLAYER_TEAM_STINTS = f"""
    SELECT player_id, row_number() OVER career::INT AS stint_no, team, first_season, last_season, seasons, pts,
        lag(team) OVER career AS previous_team, last_season = '2023-24' AS is_current
    FROM (
        SELECT player_id, team, min(season) AS first_season, max(season) AS last_season, count(*) AS seasons,
            sum(pts)::BIGINT AS pts
        FROM (
            SELECT *, season[:4]::INT - row_number() OVER (PARTITION BY player_id, team ORDER BY season) AS island
            FROM {SEASON_LINES} WHERE {CLEAN_TEAM} IS NOT NULL)
        GROUP BY player_id, team, island)
    WINDOW career AS (PARTITION BY player_id ORDER BY first_season)"""

CAREER_RUNNING_TOTALS = f"""
    SELECT * EXCLUDE (pts, best), career_pts / nullif(career_gp, 0) AS career_ppg,
        season_no = 1 OR pts > best AS personal_best,
        CASE WHEN career_pts >= 5000 AND career_pts // 5000 * 5000 > career_pts - pts
            THEN career_pts // 5000 * 5000 END AS milestone
    FROM (
        SELECT player_id, season, row_number() OVER career::INT AS season_no,
            sum(coalesce(gp, 0)) OVER career::BIGINT AS career_gp, sum(pts) OVER career::BIGINT AS career_pts,
            sum(coalesce(reb, 0)) OVER career::BIGINT AS career_reb,
            sum(coalesce(ast, 0)) OVER career::BIGINT AS career_ast,
            pts, max(pts) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
        FROM (SELECT * REPLACE (coalesce(pts, 0) AS pts) FROM {SEASON_LINES})
        WINDOW career AS (PARTITION BY player_id ORDER BY season))"""

SEASON_OVER_SEASON = f"""
    WITH kept AS (SELECT *, pts / gp AS ppg FROM {SEASON_LINES} WHERE pts IS NOT NULL AND gp > 0)
    SELECT later.player_id, later.season, later.ppg, earlier.ppg AS previous_ppg,
        later.ppg - earlier.ppg AS ppg_change, later.pts - earlier.pts AS pts_change,
        later.team <> earlier.team AS changed_team,
        rank() OVER (PARTITION BY later.season ORDER BY pts_change DESC) AS improvement_rank
    FROM kept later JOIN kept earlier
        ON later.player_id = earlier.player_id AND later.season[:4]::INT = earlier.season[:4]::INT + 1"""

ERA_ADJUSTED_CAREERS = f"""
    SELECT player_id, count(*) AS seasons, sum(pts)::BIGINT AS pts,
        sum(if(level = 0, 0, pts * common / level)) AS adjusted_pts, adjusted_pts / sum(gp) AS adjusted_ppg
    FROM (
        SELECT *, sum(pts) OVER (PARTITION BY season) / sum(gp) OVER (PARTITION BY season) AS level,
            sum(pts) OVER () / sum(gp) OVER () AS common
        FROM {SEASON_LINES} WHERE season BETWEEN '1984-85' AND '2022-23' AND pts >= 0 AND gp > 0)
    GROUP BY player_id"""

PLAYOFF_VS_REGULAR = """
    WITH kept AS (
        FROM player_seasons
        QUALIFY row_number() OVER (PARTITION BY player_id, season, season_type ORDER BY fetched_at DESC) = 1
            AND pts IS NOT NULL AND gp > 0)
    SELECT player_id, count(*) AS seasons, sum(r.gp)::BIGINT AS regular_gp, sum(r.pts)::BIGINT AS regular_pts,
        sum(p.gp)::BIGINT AS playoff_gp, sum(p.pts)::BIGINT AS playoff_pts,
        regular_pts / regular_gp AS regular_ppg, playoff_pts / playoff_gp AS playoff_ppg,
        playoff_ppg / nullif(regular_ppg, 0) AS playoff_lift
    FROM kept r JOIN kept p USING (player_id, season)
    WHERE r.season_type = 'Regular Season' AND p.season_type = 'Playoffs'
    GROUP BY player_id"""

PPG_HISTOGRAM_BY_SEASON = f"""
    SELECT * RENAME (grouped_by AS season)
    FROM {histogram(f"(SELECT season, pts / nullif(gp, 0) AS ppg FROM {SEASON_LINES})", "season")}"""

ALL_TIME_LEADERS_BY_SEASON = f"""
    WITH kept AS (
        SELECT *, row_number() OVER (PARTITION BY season ORDER BY {ORDER_BY_POINTS}) AS season_position
        FROM {SEASON_LINES} WHERE season >= '1984-85' AND pts IS NOT NULL),
    careers AS (
        SELECT seasons.season, player_id, sum(pts)::BIGINT AS career_pts,
            row_number() OVER (PARTITION BY seasons.season ORDER BY career_pts DESC, player_id::VARCHAR)
                AS career_position
        FROM (SELECT DISTINCT season FROM kept) seasons JOIN kept ON kept.season < seasons.season
        GROUP BY seasons.season, player_id)
    SELECT season, player_id, season_position, pts AS season_pts, career_position, career_pts
    FROM kept JOIN careers USING (season, player_id)
    WHERE season_position <= 100 AND career_position <= 500"""

LEADER_LIST_MEMBERSHIP = f"""
    SELECT player_id, career_pts, career_position, season_pts, season_position,
        CASE WHEN career_position <= 500 AND season_position <= 100 THEN 'both'
            WHEN season_position <= 100 THEN if(career_pts IS NULL, 'newcomer', 'season_only')
            ELSE if(season_pts IS NULL, 'inactive', 'career_only') END AS status
    FROM (
        SELECT player_id, sum(coalesce(pts, 0))::BIGINT AS career_pts,
            row_number() OVER (ORDER BY career_pts DESC, player_id::VARCHAR) AS career_position
        FROM {SEASON_LINES} WHERE season BETWEEN '1984-85' AND '2022-23' GROUP BY player_id)
    FULL JOIN (
        SELECT player_id, coalesce(pts, 0) AS season_pts,
            row_number() OVER (ORDER BY season_pts DESC, player_id::VARCHAR) AS season_position
        FROM {SEASON_LINES} WHERE season = '2023-24') USING (player_id)
    WHERE career_position <= 500 OR season_position <= 100"""

CATEGORY_LEADERS = f"""
    SELECT season, stat,
        row_number() OVER (PARTITION BY season, stat ORDER BY stat_value DESC, player_id::VARCHAR)::INT AS position,
        player_id, player, stat_value, rank() OVER (PARTITION BY season, stat ORDER BY stat_value DESC) AS stat_rank
    FROM {SEASON_LINES} UNPIVOT (stat_value FOR stat IN ({COUNTERS}))
    QUALIFY position <= 10"""

LEADERBOARD_RANK_MOVES = f"""
    WITH ranks AS (SELECT file_id, player_id, min(season_rank) AS place FROM {LOADED_UPLOADS["top_100"]} GROUP BY ALL),
    versions AS (
        SELECT file_id, object_key,
            lag(file_id) OVER (PARTITION BY object_key ORDER BY landed_at, file_id) AS previous_file_id
        FROM landed_files WHERE file_id IN (SELECT file_id FROM ranks) QUALIFY previous_file_id IS NOT NULL),
    older AS (
        SELECT versions.*, player_id, place AS old_rank, true AS was_listed
        FROM versions JOIN ranks ON ranks.file_id = previous_file_id),
    newer AS (
        SELECT versions.*, player_id, place AS new_rank, true AS is_listed
        FROM versions JOIN ranks USING (file_id))
    SELECT file_id, player_id, object_key, previous_file_id, old_rank, new_rank,
        CASE WHEN was_listed IS NULL THEN 'entered' WHEN is_listed IS NULL THEN 'left'
            WHEN old_rank IS NULL OR new_rank IS NULL THEN 'unknown'
            WHEN new_rank < old_rank THEN 'up' WHEN new_rank > old_rank THEN 'down' ELSE 'same' END AS move
    FROM older FULL JOIN newer USING (file_id, player_id, object_key, previous_file_id)
    WHERE player_id IS NOT NULL"""

TEAM_SEASON_ROLLUP = f"""
    SELECT ['team_season', 'team', 'season', 'all'][grouping(club, label) + 1] AS grain,
        coalesce(club, '*') AS team, coalesce(label, '*') AS season, count(DISTINCT player_id) AS players,
        sum(pts)::BIGINT AS pts, sum(reb)::BIGINT AS reb, sum(ast)::BIGINT AS ast,
        sum(fgm) / nullif(sum(fga), 0) AS fg_percent, sum(fg3m) / nullif(sum(fg3a), 0) AS fg3_percent,
        sum(fg3a) / nullif(sum(fga), 0) AS three_share
    FROM (SELECT * EXCLUDE (team, season), coalesce({CLEAN_TEAM}, 'unknown') AS club, season AS label FROM {SEASON_LINES})
    GROUP BY CUBE (club, label) HAVING count(*) > 0"""

TEAM_SCORING_SHARE = f"""
    SELECT player_id, season, team, pts, sum(pts) OVER squad::BIGINT AS team_pts,
        pts / nullif(team_pts, 0) AS pts_share, rank() OVER (squad ORDER BY pts DESC) AS squad_rank,
        first_value(player_id) OVER (squad ORDER BY {ORDER_BY_POINTS}) AS top_scorer_id
    FROM {SEASON_LINES} WHERE pts IS NOT NULL AND {CLEAN_TEAM} IS NOT NULL
    WINDOW squad AS (PARTITION BY season, team)"""

TEAM_STANDINGS = f"""
    SELECT season, team, count(*) AS games, count(*) FILTER (won) AS wins, games - wins AS losses,
        count(*) FILTER (won AND side = 'home') AS home_wins, sum(scored)::BIGINT AS points_for,
        sum(conceded)::BIGINT AS points_against, wins / games AS win_share,
        rank() OVER (PARTITION BY season ORDER BY wins DESC) AS wins_rank
    FROM {GAME_SIDES} GROUP BY season, team"""

HEAD_TO_HEAD = f"""
    SELECT team AS team_a, opponent AS team_b, count(*) AS games, count(*) FILTER (won) AS wins_a,
        games - wins_a AS wins_b, sum(scored)::BIGINT AS points_a, sum(conceded)::BIGINT AS points_b,
        max(abs(scored - conceded)) AS widest_margin, max(game_date) AS last_game_date,
        last(if(won, team, opponent) ORDER BY game_date, game_id) AS last_winner
    FROM {GAME_SIDES} WHERE team < opponent GROUP BY team, opponent"""

TEAM_FORM = f"""
    SELECT team, game_id, game_date, margin,
        if(won, 1, -1) * row_number() OVER (PARTITION BY team, won, island ORDER BY game_date, game_id) AS streak,
        count(*) FILTER (won) OVER (games ROWS 9 PRECEDING) AS last10_wins,
        avg(margin) OVER (games ROWS 9 PRECEDING) AS last10_margin,
        (game_date - lag(game_date) OVER games)::INT AS rest_days
    FROM (
        SELECT *, scored - conceded AS margin,
            row_number() OVER (PARTITION BY team ORDER BY game_date, game_id)
                - row_number() OVER (PARTITION BY team, won ORDER BY game_date, game_id) AS island
        FROM {GAME_SIDES})
    WINDOW games AS (PARTITION BY team ORDER BY game_date, game_id)"""

BEST_PLAYER_TALLY = f"""
    SELECT team, player, count(*) AS games, count(*) FILTER (won) AS wins, sum(points)::BIGINT AS points,
        sum(rebounds)::BIGINT AS rebounds, sum(assists)::BIGINT AS assists, max(points) AS best_points,
        count(*) FILTER (points >= 10 AND rebounds >= 10 AND assists >= 10) AS triple_doubles
    FROM {GAME_SIDES} WHERE player <> '' GROUP BY team, player"""

NEWS_SEARCH = f"""
    SELECT article_id, row_number() OVER (ORDER BY {ORDER_BY_POPULARITY}) AS position,
        title, url, news_source, published_at, popularity
    FROM ({FILTER_NEWS})"""

NEWS_DAILY_PAGES = f"""
    SELECT as_of, article_id, as_of - 1 AS window_start, position, url, content
    FROM (
        SELECT * REPLACE ({TEASER} AS content),
            row_number() OVER (PARTITION BY as_of ORDER BY {ORDER_BY_POPULARITY})::INT AS position
        FROM (SELECT *, published_at::DATE + unnest([0, 1]) AS as_of FROM {LEAGUE_ARTICLES})
        QUALIFY position <= 100)
    QUALIFY position = min(position) OVER (PARTITION BY as_of, {NEWS_COLUMNS})"""

NEWS_SOURCE_DAILY = """
    SELECT *, articles / sum(articles) OVER (PARTITION BY published_on) AS day_share,
        sum(articles) OVER (PARTITION BY news_source ORDER BY published_on RANGE INTERVAL 6 DAY PRECEDING)::BIGINT
            AS articles_7d
    FROM (
        SELECT coalesce(news_source, 'unknown') AS news_source, published_at::DATE AS published_on,
            count(*) AS articles, count(DISTINCT author) FILTER (author <> '') AS authors,
            coalesce(sum(popularity), 0)::BIGINT AS popularity
        FROM (
            FROM article_index WHERE url IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY url ORDER BY indexed_at DESC, article_id DESC) = 1)
        WHERE published_at IS NOT NULL GROUP BY ALL)"""


def named(rows: str, name: str, min_words: int) -> str:
    """Those of ``rows`` whose column ``name`` has at least ``min_words`` words, with them as ``needle``."""
    return rf"""(
        SELECT *, {normalize_and_pad_words(name)} AS needle FROM {rows}
        WHERE len(regexp_extract_all({name}, '[\pL\pN]+')) >= {min_words})"""


HEADLINES = (
    f"(SELECT *, {normalize_and_pad_words('title')} AS headline FROM article_index)"
)

NEWS_PLAYER_MENTIONS = f"""
    SELECT article_id, player_id, coalesce(contains(headline, needle), false) AS in_title,
        coalesce(contains(summary, needle), false) AS in_description,
        coalesce(contains(story, needle), false) AS in_content
    FROM (SELECT *, {normalize_and_pad_words("description")} AS summary, {normalize_and_pad_words("content")} AS story FROM {HEADLINES})
    JOIN {named(f"(FROM {SEASON_LINES} WHERE season = '2023-24')", "player", 2)}
        ON contains(headline, needle) OR contains(summary, needle) OR contains(story, needle)"""

LEADER_SPOTLIGHT = f"""
    SELECT player_id, position, player, pts,
        (SELECT count(*) FROM {LATEST_GAMES}
         WHERE game_status = 3 AND game_date >= '2023-08-01' AND player <> ''
            AND (home_best_player_name = player OR away_best_player_name = player)) AS best_player_games,
        coalesce(headlines, 0) AS headlines, top_article_id
    FROM {WATCH_LIST}
    LEFT JOIN (
        SELECT player_id, count(*) AS headlines, {_TOP_ARTICLE} AS top_article_id
        FROM {named(WATCH_LIST, "player", 2)} JOIN {HEADLINES} ON contains(headline, needle)
        GROUP BY player_id) USING (player_id)"""

GAME_NEWS_COVERAGE = f"""
    SELECT game_id, side, team, won, count(*) AS articles, {_TOP_ARTICLE} AS top_article_id
    FROM {named(GAME_SIDES, "team", 1)}
    JOIN {HEADLINES} ON published_at::DATE BETWEEN game_date AND game_date + 1 AND contains(headline, needle)
    GROUP BY game_id, side, team, won"""

_GAME_STATE = "home_team, away_team, home_score, away_score, game_status"

GAME_RESULT_HISTORY = f"""
    WITH changes AS (
        SELECT *, CASE WHEN game_status = 3 AND home_team <> away_team AND home_score <> away_score
            THEN if(home_score > away_score, home_team, away_team) END AS winner
        FROM (SELECT DISTINCT game_id, fetched_at, {_GAME_STATE} FROM game_snapshots WHERE game_id IS NOT NULL)
        QUALIFY json_array({_GAME_STATE})::VARCHAR
            IS DISTINCT FROM lag(json_array({_GAME_STATE})::VARCHAR) OVER (PARTITION BY game_id ORDER BY fetched_at))
    SELECT game_id, (row_number() OVER game)::INT AS version, fetched_at AS valid_from,
        lead(fetched_at) OVER game AS valid_to, {_GAME_STATE}, winner,
        CASE WHEN winner IS NULL THEN if(lag(winner) OVER game IS NULL, 'open', 'voided')
            WHEN lag(winner) OVER game IS NULL THEN 'decided'
            WHEN lag(winner) OVER game = winner THEN 'amended' ELSE 'overturned' END AS change_kind
    FROM changes WINDOW game AS (PARTITION BY game_id ORDER BY fetched_at)"""

BEST_PLAYER_LINKAGE = f"""
    WITH sides AS (
        SELECT game_id, unnest(['home', 'away']) AS side, {GAME_SEASON} AS season,
            unnest([home_team, away_team]) AS team, unnest([home_best_player_name, away_best_player_name]) AS player
        FROM {LATEST_GAMES} WHERE game_status = 3),
    matches AS (
        SELECT sides.*, line.player_id, line.team AS code,
            count(line.player_id) OVER (PARTITION BY game_id, side) AS candidates
        FROM sides LEFT JOIN {SEASON_LINES} AS line
        ON line.season = sides.season AND lower(trim(line.player, ' ')) = nullif(lower(trim(sides.player, ' ')), '')),
    codes AS (
        SELECT team, code AS team_code FROM matches WHERE candidates = 1 AND code NOT IN ('', 'NULL', 'null')
        GROUP BY team, code QUALIFY row_number() OVER (PARTITION BY team ORDER BY count(*) DESC, code) = 1)
    SELECT game_id, side, season, team, player, candidates, team_code,
        CASE WHEN candidates = 1 THEN min(player_id)
            WHEN count(*) FILTER (code = team_code) = 1 THEN min(player_id) FILTER (code = team_code) END AS player_id
    FROM matches LEFT JOIN codes USING (team) GROUP BY game_id, side, season, team, player, candidates, team_code"""
