"""Tests for ML behaviour that accuracy alone misses: target leakage, reproducibility and small training sets."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from courtside.learning.clustering import POINTS_PER_TASK, repartition_points
from courtside.learning.forecasts import (
    predict_article_popularity,
    predict_home_win_probability,
    forecast_next_season_ppg,
)
from courtside.learning.profiles import cluster_archetypes, build_career_profiles
from courtside.learning.topics import tag_topics
from courtside.sources.inputs import read_input
from tests.compare import assert_rows
from tests.rows import article, june, line, snapshot, table

MARCH = date(2024, 3, 1)
MID_JUNE = date(2024, 6, 15)


def replace_where(df, condition: str, column: str, value: int):
    return df.withColumn(
        column, F.when(F.expr(condition), value).otherwise(F.col(column))
    )


def assert_same_forecasts(expected_df, actual_df, key: str, column: str) -> None:
    expected = dict(expected_df.select(key, column).collect())
    assert expected and dict(actual_df.select(key, column).collect()) == pytest.approx(
        expected, abs=1e-6
    )


def test_ppg_forecast_has_no_target_leakage(spark, data_dirs):
    seasons_df = read_input(spark, data_dirs["small"], "player_seasons")
    modified_df = replace_where(
        seasons_df, "season = '2023-24'", "pts", 9999
    ).repartition(5)
    assert_same_forecasts(
        forecast_next_season_ppg(seasons_df),
        forecast_next_season_ppg(modified_df),
        "player_id",
        "predicted_ppg",
    )


def test_win_probability_depends_only_on_earlier_dates(spark, data_dirs):
    snapshots_df = read_input(spark, data_dirs["awkward"], "game_snapshots")
    snapshots_df = snapshots_df.filter(F.col("game_date") <= MARCH)
    swapped_df = snapshots_df.withColumns(
        {
            target_col: F.when(
                F.col("game_date") == MARCH, F.col(source_col)
            ).otherwise(F.col(target_col))
            for target_col, source_col in (
                ("home_score", "away_score"),
                ("away_score", "home_score"),
            )
        }
    )
    expected_df = predict_home_win_probability(snapshots_df, MARCH)
    actual_df = predict_home_win_probability(swapped_df, MARCH)
    assert_same_forecasts(expected_df, actual_df, "game_id", "home_win_probability")


def test_popularity_forecast_has_no_target_leakage(spark, data_dirs):
    archive_df = read_input(spark, data_dirs["small"], "article_index")
    modified_df = replace_where(
        archive_df, "indexed_at >= '2024-06-15'", "popularity", 10**6
    )
    expected_df = predict_article_popularity(archive_df, MID_JUNE)
    actual_df = predict_article_popularity(modified_df, MID_JUNE)
    assert_same_forecasts(
        expected_df, actual_df, "article_id", "predicted_log_popularity"
    )


@pytest.mark.parametrize("examples", [0, 30])
def test_forecasts_handle_empty_or_constant_training_data(spark, examples):
    training_rows = [
        line(player, season, gp=10, pts=50)
        for player in range(examples)
        for season in ("2020-21", "2021-22")
    ]
    seasons_df = table(
        spark, "player_seasons", [*training_rows, line(99, gp=10, pts=50)]
    )
    assert forecast_next_season_ppg(seasons_df).first().predicted_ppg == pytest.approx(
        5
    )

    games = [
        *(snapshot(str(n), "A", "B") for n in range(examples)),
        snapshot("x", "C", "D", game_date=MARCH),
    ]
    assert (
        0.5
        <= predict_home_win_probability(table(spark, "game_snapshots", games), MARCH)
        .first()
        .home_win_probability
        < 1
    )

    articles = [
        *(article(n, popularity=0, indexed_at=june(1)) for n in range(examples)),
        article(99, None),
    ]
    assert predict_article_popularity(
        table(spark, "article_index", articles), MID_JUNE
    ).collect() == [(99, None, 0)]


def test_archetypes_are_independent_of_input_partitioning(
    spark, data_dirs, as_if_large
):
    seasons_df = read_input(spark, data_dirs["small"], "player_seasons")
    assert_rows(
        cluster_archetypes(build_career_profiles(seasons_df.repartition(7))),
        cluster_archetypes(build_career_profiles(seasons_df)).collect(),
    )


@pytest.mark.parametrize("distinct", [1, 2, 5])
def test_few_distinct_profiles_yield_one_cluster_each(spark, distinct):
    rows = [
        line(player, gp=82, pts=10 ** min(player, distinct - 1))
        for player in range(100)
    ]
    archetypes_df = cluster_archetypes(
        build_career_profiles(table(spark, "player_seasons", rows))
    )
    cluster_sizes = sorted(
        size for _, size in archetypes_df.groupBy("archetype").count().collect()
    )
    assert cluster_sizes == [1] * (distinct - 1) + [101 - distinct]


def test_topics_separate_injuries_trades_drafts_business_and_games(spark, data_dirs):
    archive_df = read_input(spark, data_dirs["medium"], "article_index")
    tagged_rows = (
        tag_topics(archive_df)
        .join(archive_df, "article_id")
        .select("topic", F.lower("title").alias("title"))
        .collect()
    )
    keyword_groups = [
        ("sprain", "knee"),
        ("trade talk", "extension"),
        ("rookie", "draft"),
        ("arena", "ticket"),
        ("outlast",),
    ]
    dominant_topics = set()
    for keywords in keyword_groups:
        topics = [
            row.topic
            for row in tagged_rows
            if any(keyword in (row.title or "") for keyword in keywords)
        ]
        dominant_topic = max(set(topics), key=topics.count)
        assert dominant_topic is not None and topics.count(dominant_topic) >= 0.9 * len(
            topics
        )
        dominant_topics.add(dominant_topic)
    assert len(dominant_topics) == len(keyword_groups)


def test_ppg_forecast_learns_from_five_examples(spark):
    def make_doubling_rows(player: int, seasons: tuple[str, str]) -> list[dict]:
        return [
            line(player, season, gp=10, pts=10 * player * factor)
            for factor, season in enumerate(seasons, 1)
        ]

    training_rows = [
        row
        for player in (2, 5, 9, 14, 20)
        for row in make_doubling_rows(player, ("2019-20", "2020-21"))
    ]
    holdout_rows = [
        row
        for player in (4, 12, 17)
        for row in make_doubling_rows(player, ("2022-23", "2023-24"))
    ]
    forecasts = forecast_next_season_ppg(
        table(spark, "player_seasons", training_rows + holdout_rows)
    ).collect()
    assert [row.predicted_ppg for row in forecasts] == pytest.approx(
        [row.actual_ppg for row in forecasts], abs=0.1
    )


def test_repartition_points_bounds_partition_size(spark):
    num_points = 20 * POINTS_PER_TASK
    sizes_df = (
        repartition_points(spark.range(num_points), "id", num_points)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 1.1 * POINTS_PER_TASK


def test_tag_topics_detects_rare_and_second_language_topics(spark):
    topic_counts = {
        ("en", "ankle sprain surgery"): 1000,
        ("en", "contract salary trade"): 1000,
        ("en", "arena sponsor ticket"): 997,
        ("en", "costume mascot parade"): 3,
        ("es", "lesión rodilla tobillo"): 30,
        ("ES", "contrato salario traspaso"): 30,
        ("es", "derrota triple victoria"): 30,
    }
    documents = [
        document for document, count in topic_counts.items() for _ in range(count)
    ]
    archive_df = table(
        spark,
        "article_index",
        [article(n, title, lang=lang) for n, (lang, title) in enumerate(documents)],
    )
    label_counts_df = tag_topics(archive_df).groupBy("label").count()
    assert_rows(
        label_counts_df,
        [
            (title.replace(" ", ", "), count)
            for (_, title), count in topic_counts.items()
        ],
    )
