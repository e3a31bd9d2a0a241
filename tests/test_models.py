"""Tests for the career and season models and their charts, using a small synthetic player dataset."""

import pytest

from courtside.functions.ratios import per_game_rates
from courtside.operators import charts
from courtside.operators.seasons import (
    project_stats,
    tag_season,
    top_season_players,
    union_seasons,
)
from courtside.plans import models
from courtside.plans.dashboards import publish_dashboard
from tests.compare import assert_rows
from tests.rows import line, table

SELECTED_COLUMNS = ("player_id", "player", "team", "pts", "ast", "ppg", "fg3_percent")


@pytest.fixture
def history(spark):
    rows = [
        line(
            1,
            "2020-21",
            player="Zed Ames",
            team="MOA",
            gp=10,
            pts=200,
            fg3m=10,
            fg3a=40,
        ),
        line(
            1, "2021-22", player="Al Ames", team="COB", gp=20, pts=300, fg3m=20, fg3a=40
        ),
        line(1, "2022-23", player="Al Ames", team="MOA", gp=10, pts=100, fg3a=20),
        line(2, player="Bo Bell", team="BEE", gp=4, pts=106),
        line(10, player="Cy Cole", team=None, gp=2, pts=106, fg3m=6, fg3a=12),
        line(3, "1999-00", player="Di Dunn", team="LIM", ast=None),
        line(None, player="No Id", team="LIM", pts=None),
    ]
    return table(spark, "player_seasons", rows).repartition(3)


@pytest.fixture
def current(spark):
    points = [(1, 900), (2, 900), (99, 800)]
    return table(
        spark,
        "player_seasons",
        [line(player, "2023-24", gp=10, pts=pts) for player, pts in points],
    )


def test_elt_careers_use_min_name_and_sort_teams(history):
    assert models.career_leaders(project_stats(history)).select(
        *SELECTED_COLUMNS
    ).collect() == [
        ("1", "Al Ames", "COB + MOA", 600, 0, 15.0, 0.3),
        ("10", "Cy Cole", "", 106, 0, 53.0, 0.5),
        ("2", "Bo Bell", "BEE", 106, 0, 26.5, None),
        ("3", "Di Dunn", "LIM", 0, None, None, None),
        (None, "No Id", "LIM", None, 0, None, None),
    ]


def test_etl_careers_use_earliest_name_and_preserve_team_order(history):
    assert models.career_leaders_etl(history).select(*SELECTED_COLUMNS).collect() == [
        ("1", "Zed Ames", "MOA + COB", 600, 0, 15.0, 0.3),
        ("10", "Cy Cole", "", 106, 0, 53.0, 0.5),
        ("2", "Bo Bell", "BEE", 106, 0, 26.5, None),
        ("3", "Di Dunn", "LIM", 0, 0, None, None),
    ]


def test_ties_share_season_rank_and_existing_rank_is_preserved(current):
    ranked_df = top_season_players(current)
    assert ranked_df.select("player_id", "season_rank").collect() == [
        (1, 1),
        (2, 1),
        (99, 3),
    ]
    assert (
        top_season_players(ranked_df.filter("player_id = 99")).first().season_rank == 3
    )


def test_career_top_k_applies_before_join_and_breaks_ties_by_string_id(
    history, current
):
    careers_df = models.career_leaders(project_stats(history), k=2)
    season_df = models.season_leaders_etl(union_seasons(current, current))
    leaders_df = models.current_all_time_leaders(careers_df, season_df)
    assert_rows(models.rank_report(leaders_df), [("Al Ames", 40, 0, 1)] * 2)


def test_leaderboards_are_unioned_by_column_name(spark):
    older_df = tag_season(
        spark.createDataFrame([(1, 5)], "player_id int, pts int"), "1984-85"
    )
    newer_df = tag_season(
        spark.createDataFrame([(7, 2, 1)], "pts int, player_id int, fg3m int"),
        "1985-86",
    )
    assert_rows(
        union_seasons(older_df, newer_df),
        [(1, 5, "1984-85", None), (2, 7, "1985-86", 1)],
    )


@pytest.mark.parametrize(
    ("values", "counts"),
    [
        ([0.0, 1.0, 5.0, 9.99, 10.0, None], {1: 1, 2: 1, 6: 1, 10: 2}),
        ([4.0, 4.0], {1: 2}),
        ([None], {}),
    ],
)
def test_histogram_bins(spark, values, counts):
    histogram_df = charts.ppg_histogram(
        spark.createDataFrame([(value,) for value in values], "ppg double")
    )
    assert dict(histogram_df.select("bin", "players").collect()) == counts


def test_radar_uses_best_row_per_player_name_and_closes_polygon(history):
    radar_df = charts.player_radar(
        per_game_rates(history), ["Al Ames", "Nobody"]
    ).orderBy("pos")
    expected = [
        ("PTS", 300),
        ("PPG", 15),
        ("REB", 0),
        ("AST", 0),
        ("MIN", 0),
        ("PTS", 300),
    ]
    assert radar_df.select("metric", "metric_value").collect() == expected


def test_dashboard_writes_leaderboard_and_one_dataset_per_chart(
    spark, current, tmp_path
):
    publish_dashboard(
        models.season_leaders_etl(current),
        "season",
        str(tmp_path),
        ["Player 2", "Player 99"],
    )
    row_counts = {
        folder.name: spark.read.parquet(str(folder)).count()
        for folder in tmp_path.glob("*/")
    }
    assert row_counts == {
        "board": 3,
        "histogram": 2,
        "bars": 3,
        "scatter": 3,
        "bubble": 3,
        "radar": 12,
    }
    assert len(spark.read.parquet(str(tmp_path / "board")).columns) == 10
