"""Brute-force and holdout accuracy checks for queries whose expected results can't be expressed in SQL."""

from collections import defaultdict, deque
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import DataFrame

from courtside.sql_fragments import (
    CLEAN_TEAM,
    FETCHED_ARTICLES,
    SEASON_LINES,
    GAME_RESULTS,
    GAME_SIDES,
)
from tests.compare import assert_matches_sql, assert_rows, connect_duckdb

# Minimum holdout size; accuracy metrics are too noisy on fewer rows.
ENOUGH_TO_JUDGE = 200

SCORING_LINES = f"(SELECT player_id, season, pts / gp AS ppg FROM {SEASON_LINES} WHERE pts IS NOT NULL AND gp > 0)"


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(list(errors)))))


def landing_inventory(result: DataFrame, data_dir: str) -> None:
    latest_size_sql = "SELECT object_key AS path, strlen(last(body ORDER BY landed_at, file_id)) AS size_bytes"
    assert_matches_sql(
        result.drop("modified_at"),
        f"{latest_size_sql} FROM landed_files GROUP BY 1",
        data_dir,
    )
    assert result.filter("modified_at IS NULL").isEmpty()


def team_strength_ratings(result: DataFrame, data_dir: str) -> None:
    summary_sql = (
        "SELECT season, team, count(*) AS games, avg(scored - conceded) AS mean_margin"
    )
    assert_matches_sql(
        result.drop("rating"), f"{summary_sql} FROM {GAME_SIDES} GROUP BY ALL", data_dir
    )

    ratings = {(row.season, row.team): row.rating for row in result.collect()}
    team_index = {key: i for i, key in enumerate(ratings)}
    coefficients = 10 * np.eye(len(team_index))
    rhs = np.full(len(team_index), 1000.0)
    games = fetch_rows(
        data_dir, f"SELECT season, team, opponent, scored - conceded FROM {GAME_SIDES}"
    )
    for season, team, opponent, margin in games:
        row_idx = team_index[season, team]
        coefficients[row_idx, row_idx] += 1
        coefficients[row_idx, team_index[season, opponent]] -= 1
        rhs[row_idx] += margin
    assert list(ratings.values()) == pytest.approx(
        list(np.linalg.solve(coefficients, rhs)), rel=1e-3
    )


def team_elo_ratings(result: DataFrame, data_dir: str) -> None:
    games = fetch_rows(
        data_dir,
        f"SELECT date_trunc('month', game_date)::DATE, team, opponent, won FROM {GAME_SIDES} ORDER BY 1",
    )
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month, monthly_games in groupby(games, key=lambda game: game[0]):
        residuals_by_team = defaultdict(list)
        for _, team, opponent, won in monthly_games:
            residuals_by_team[team].append(
                won - 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
            )
        for team, residuals in residuals_by_team.items():
            ratings[team] += 100 * sum(residuals) / len(residuals)
            expected.append((team, month, len(residuals), ratings[team]))
    assert_rows(result, expected)


def teammate_separation(result: DataFrame, data_dir: str) -> None:
    ranking_sql = f"SELECT player_id FROM {SEASON_LINES} GROUP BY 1 ORDER BY sum(pts) DESC NULLS LAST, player_id::VARCHAR"
    players = [player for (player,) in fetch_rows(data_dir, ranking_sql)]
    rosters_by_player = defaultdict(list)
    players_by_roster = defaultdict(list)
    for player, *roster in fetch_rows(
        data_dir,
        f"SELECT player_id, season, team FROM {SEASON_LINES} WHERE {CLEAN_TEAM} NOTNULL",
    ):
        rosters_by_player[player].append(tuple(roster))
        players_by_roster[tuple(roster)].append(player)

    distances = dict.fromkeys(players[:1], 0)
    queue = deque(players[:1])
    while queue:
        player = queue.popleft()
        for teammate in (
            other
            for roster in rosters_by_player[player]
            for other in players_by_roster.pop(roster, [])
        ):
            if teammate not in distances:
                distances[teammate] = distances[player] + 1
                queue.append(teammate)
    assert_rows(
        result, [(player, players[0], distances.get(player)) for player in players]
    )


def approx_ppg_quantiles(result: DataFrame, data_dir: str) -> None:
    sorted_ppg_sql = f"SELECT coalesce(season, 'all'), list(ppg ORDER BY ppg) FROM {SCORING_LINES} GROUP BY ROLLUP (season)"
    ppg_by_season = {
        season: values
        for season, values in fetch_rows(data_dir, sorted_ppg_sql)
        if values
    }
    rows = sorted(result.collect())
    assert [row[:2] for row in rows] == [
        (season, pct)
        for season in sorted(ppg_by_season)
        for pct in (10, 25, 50, 75, 90, 99)
    ]
    for season, pct, count, ppg in rows:
        values = ppg_by_season[season]
        assert count == len(values)
        ranks = range(
            np.searchsorted(values, ppg, "left") + 1,
            np.searchsorted(values, ppg, "right") + 1,
        )
        assert min(abs(rank - count * pct / 100) for rank in ranks) <= 0.005 * count + 1
    assert all(
        low.ppg <= high.ppg
        for low, high in zip(rows, rows[1:])
        if low.season == high.season
    )


def approx_distinct_articles(result: DataFrame, data_dir: str) -> None:
    urls_by_day = dict(
        fetch_rows(
            data_dir,
            f"SELECT run_date, list(url) FROM {FETCHED_ARTICLES} WHERE url NOTNULL GROUP BY 1",
        )
    )
    rows = result.collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (day, len(urls)) for day, urls in urls_by_day.items()
    )
    for row in rows:
        for estimate, window_days in (
            (row.urls_day, 1),
            (row.urls_7d, 7),
            (row.urls_to_date, np.inf),
        ):
            exact = len(
                {
                    url
                    for day, urls in urls_by_day.items()
                    if 0 <= (row.run_date - day).days < window_days
                    for url in urls
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def _profiles(data_dir: str) -> tuple[dict[int, int], list[int], np.ndarray]:
    """Return the row index, games played and standardised per-game stats of players with at least 82 games."""
    stats = ("pts", "reb", "ast", "stl", "blk")
    careers = fetch_rows(
        data_dir,
        f"""SELECT player_id, sum(gp), {", ".join(f"sum({stat}) / sum(gp)" for stat in stats)} FROM {SEASON_LINES}
            WHERE gp > 0 AND {" + ".join(stats)} IS NOT NULL GROUP BY 1 HAVING sum(gp) >= 82 ORDER BY 1""",
    )
    features = np.array([career[2:] for career in careers])
    if careers:
        features = (features - features.mean(axis=0)) / np.where(
            np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf
        )
    return (
        {career[0]: i for i, career in enumerate(careers)},
        [career[1] for career in careers],
        features,
    )


def similar_careers(result: DataFrame, data_dir: str) -> None:
    player_index, _, features = _profiles(data_dir)
    k = max(0, min(5, len(player_index) - 1))
    rows = sorted(result.collect())
    assert [row[:2] for row in rows] == [
        (player, i + 1) for player in player_index for i in range(k)
    ]
    for player, neighbours in groupby(rows, key=lambda row: row.player_id):
        neighbours = [(row.distance, row.similar_id) for row in neighbours]
        distances = np.linalg.norm(features - features[player_index[player]], axis=1)
        distances[player_index[player]] = np.inf
        assert neighbours == sorted(set(neighbours))
        actual_distances = [distance for distance, _ in neighbours]
        assert np.allclose(
            actual_distances,
            [distances[player_index[other]] for _, other in neighbours],
            rtol=0,
            atol=1e-9,
        )
        assert np.allclose(actual_distances, np.sort(distances)[:k], rtol=0, atol=1e-9)


def player_archetypes(result: DataFrame, data_dir: str) -> float | None:
    player_index, games_played, features = _profiles(data_dir)
    rows = sorted(result.collect())
    assert [row[:2] for row in rows] == list(zip(player_index, games_played))
    if not rows:
        return None
    clusters, labels = np.unique([row.archetype for row in rows], return_inverse=True)
    assert set(clusters) <= set(range(5)) and len(clusters) == min(
        5, len(np.unique(features, axis=0))
    )
    centroids = np.array(
        [features[labels == i].mean(axis=0) for i in range(len(clusters))]
    )
    squared_distances = np.square(features[:, None] - centroids).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.9
    unexplained_variance_ratio = squared_distances[
        np.arange(len(labels)), labels
    ].sum() / (np.square(features).sum() or 1)
    assert unexplained_variance_ratio <= 0.45
    return unexplained_variance_ratio


def next_season_ppg_forecast(result: DataFrame, data_dir: str) -> float | None:
    actuals_sql = f"""
        SELECT player_id, past.ppg AS last_ppg, now.ppg AS actual_ppg
        FROM (FROM {SCORING_LINES} WHERE season = '2022-23') past
        LEFT JOIN (FROM {SCORING_LINES} WHERE season = '2023-24') now USING (player_id)"""
    assert_matches_sql(result.drop("predicted_ppg"), actuals_sql, data_dir)
    rows = result.collect()
    assert all(0 <= row.predicted_ppg < np.inf for row in rows)
    eval_rows = [row for row in rows if row.actual_ppg is not None]
    if len(eval_rows) < ENOUGH_TO_JUDGE:
        return None
    rmse = root_mean_square(row.predicted_ppg - row.actual_ppg for row in eval_rows)
    baseline_rmse = root_mean_square(row.last_ppg - row.actual_ppg for row in eval_rows)
    assert rmse < baseline_rmse
    return rmse / baseline_rmse


def home_win_forecast(result: DataFrame, data_dir: str) -> float | None:
    games_sql = f"SELECT game_id, home_team, away_team, home_score > away_score AS home_won FROM {GAME_RESULTS}"
    assert_matches_sql(
        result.drop("home_win_probability"),
        f"{games_sql} WHERE game_date >= '2024-03-01'",
        data_dir,
    )
    rows = result.collect()
    assert all(0 <= row.home_win_probability <= 1 for row in rows)
    if len(rows) < ENOUGH_TO_JUDGE:
        return None
    [(home_win_rate,)] = fetch_rows(
        data_dir,
        f"SELECT avg(home_won::INT) FROM ({games_sql} WHERE game_date < '2024-03-01')",
    )
    brier_score = (
        root_mean_square(row.home_win_probability - row.home_won for row in rows) ** 2
    )
    baseline_brier_score = (
        root_mean_square(home_win_rate - row.home_won for row in rows) ** 2
    )
    assert brier_score <= 0.95 * baseline_brier_score
    return brier_score / baseline_brier_score


def article_popularity_forecast(result: DataFrame, data_dir: str) -> float | None:
    targets_sql = """
        SELECT article_id, CASE WHEN popularity >= 0 THEN ln(1 + popularity) END AS actual_log_popularity
        FROM article_index"""
    assert_matches_sql(
        result.drop("predicted_log_popularity"),
        f"{targets_sql} WHERE indexed_at >= '2024-06-15'",
        data_dir,
    )
    rows = result.collect()
    assert all(np.isfinite(row.predicted_log_popularity) for row in rows)
    eval_rows = [row for row in rows if row.actual_log_popularity is not None]
    if len(eval_rows) < ENOUGH_TO_JUDGE:
        return None
    [(train_mean,)] = fetch_rows(
        data_dir,
        f"SELECT avg(actual_log_popularity) FROM ({targets_sql} WHERE indexed_at < '2024-06-15')",
    )
    rmse = root_mean_square(
        row.predicted_log_popularity - row.actual_log_popularity for row in eval_rows
    )
    baseline_rmse = root_mean_square(
        train_mean - row.actual_log_popularity for row in eval_rows
    )
    assert rmse <= 0.85 * baseline_rmse
    return rmse / baseline_rmse


def news_topics(result: DataFrame, data_dir: str) -> None:
    assert_matches_sql(
        result.select("article_id"), "SELECT article_id FROM article_index", data_dir
    )
    topics = sorted(
        result.filter("topic IS NOT NULL OR label IS NOT NULL")
        .groupBy("topic", "label")
        .count()
        .collect()
    )
    assert [row.topic for row in topics] == list(range(len(topics))) and all(
        row.label for row in topics
    )
    assert all(
        larger["count"] >= smaller["count"]
        for larger, smaller in zip(topics, topics[1:])
    )
