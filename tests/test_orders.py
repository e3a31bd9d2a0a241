"""Tests for results that depend on sort order or chronological order."""

from courtside.analytics.games import link_best_players, build_result_history
from courtside.operators.news import news_by_popularity
from courtside.operators.seasons import sort_by_points
from tests.compare import assert_rows
from tests.rows import article, june, line, snapshot, table


def test_articles_are_sorted_by_popularity_with_optional_limit(spark, as_if_large):
    read_counts = [5, None, 9, 5, 0, 7]
    articles_df = table(
        spark,
        "article_index",
        [article(n, popularity=count) for n, count in enumerate(read_counts)],
    )
    assert [row.article_id for row in news_by_popularity(articles_df).collect()] == [
        2,
        5,
        0,
        3,
        4,
        1,
    ]
    assert [
        row.article_id for row in news_by_popularity(articles_df, limit=3).collect()
    ] == [2, 5, 0]


def test_player_seasons_are_sorted_by_points_then_id_as_string(spark, as_if_large):
    rows = [line(1, pts=None), line(2, pts=5), line(10, pts=5), line(3, pts=8)]
    assert [
        row.player_id
        for row in sort_by_points(table(spark, "player_seasons", rows)).collect()
    ] == [3, 10, 2, 1]


def test_result_history_classifies_every_change_kind(spark, as_if_large):
    scores = [(0, 0), (9, 5), (9, 5), (9, 6), (9, 10), (9, 9), (9, 5)]
    snapshots = [
        snapshot("1", "A", "B", score, fetched_at=june(day))
        for day, score in enumerate(scores, 1)
    ]
    history_df = build_result_history(table(spark, "game_snapshots", snapshots * 2))
    assert_rows(
        history_df.selectExpr(
            "version", "day(valid_from)", "day(valid_to)", "winner", "change_kind"
        ),
        [
            (1, 1, 2, None, "open"),
            (2, 2, 4, "A", "decided"),
            (3, 4, 5, "A", "amended"),
            (4, 5, 6, "B", "overturned"),
            (5, 6, 7, None, "voided"),
            (6, 7, None, "A", "decided"),
        ],
    )


def test_ambiguous_player_name_is_resolved_by_team_code_inferred_from_other_games(
    spark,
):
    players = [(1, "Al", "AAA"), (2, "Bo", "AAA"), (3, "Bo", "BBB")]
    season_rows = [
        line(player_id, "2023-24", player=name, team=code)
        for player_id, name, code in players
    ]
    games = [
        snapshot("1", "A", "B", home_best_player_name=" AL ", away_best_player_name=""),
        snapshot("2", "A", "B", home_best_player_name="Bo", away_best_player_name="Bo"),
    ]
    linked_df = link_best_players(
        table(spark, "game_snapshots", games),
        table(spark, "player_seasons", season_rows),
    )
    assert_rows(
        linked_df.select("game_id", "team", "candidates", "team_code", "player_id"),
        [
            ("1", "A", 1, "AAA", 1),
            ("1", "B", 0, None, None),
            ("2", "A", 2, "AAA", 2),
            ("2", "B", 2, None, None),
        ],
    )
