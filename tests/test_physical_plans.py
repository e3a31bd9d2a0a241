"""Physical plan tests that catch performance regressions only visible at scale."""

import re

import pytest
from pyspark.sql import functions as F

from courtside.catalog import all_queries
from courtside.operators.joins import many_to_many_join
from courtside.plans import models
from courtside.sources.inputs import read_input
from courtside.sources.uploads import get_accepted_records, check_uploads
from tests.compare import final_plan

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, data_dirs, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )
    return lambda name: final_plan(QUERIES[name](spark, data_dirs["small"]))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"(?<!Reused)Exchange (hash|range)partitioning", plan))


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("top_season_players", 0),
        ("table_previews", 0),
        ("career_totals", 1),
        ("player_radar", 1),
        ("news_daily_pages", 1),
        ("clean_news", 1),
        ("career_running_totals", 2),
        ("player_team_stints", 2),
        ("playoff_vs_regular", 2),
        ("head_to_head", 2),
    ],
)
def test_shuffle_count_is_within_limit(plan_of, name, most):
    assert count_shuffles(plan_of(name)) <= most


@pytest.mark.parametrize(
    "name",
    [
        "ppg_histogram",
        "era_adjusted_careers",
        "all_time_leaders_by_season",
        "game_news_coverage",
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_python_udf(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python", plan_of(name))


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(season,2023-24)" in plan_of("filter_season")
    assert "struct<reb:bigint,ast:bigint>" in plan_of("scatter_points")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(published_at.*EqualTo\(lang,en\)",
        plan_of("filter_news"),
    )


def test_career_leaders_are_selected_from_two_columns_without_global_sort(
    spark, data_dirs
):
    plan = final_plan(
        models.career_leaders(read_input(spark, data_dirs["small"], "player_seasons"))
    )
    assert "ReadSchema: struct<player_id:bigint,pts:bigint>" in plan
    assert "TakeOrderedAndProject(limit=500" in plan and "rangepartitioning" not in plan


def test_payloads_are_parsed_once(plan_of):
    assert (
        plan_of("flatten_games").count("from_json")
        == plan_of("clean_news").count("from_json")
        == 1
    )


def test_uploads_are_parsed_in_one_operator_and_validated_without_shuffle(
    spark, data_dirs
):
    validated_df = check_uploads(
        read_input(spark, data_dirs["small"], "landed_files"), ("scores",)
    )
    plan = final_plan(get_accepted_records(validated_df, "scores"))
    operators = plan.split("+- ")
    assert (
        sum("from_json" in operator for operator in operators) == 1
        and count_shuffles(plan) == 0
    )


def test_leader_list_membership_avoids_global_sort(spark, plan_of, monkeypatch):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def capture_plan_and_checkpoint(df):
        plans.append(final_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", capture_plan_and_checkpoint)
    plans.append(plan_of("leader_list_membership"))
    assert "TakeOrderedAndProject(limit=500" in "".join(
        plans
    ) and "rangepartitioning" not in "".join(plans)


def test_many_to_many_join_distributes_hot_key_across_tasks(spark, as_if_large):
    articles_df, players_df = (
        spark.range(300).selectExpr(f"id AS {side}", "greatest(id, 199) AS name")
        for side in "ap"
    )
    pairs_df = many_to_many_join(articles_df, players_df, "name", pairs_per_task=500)
    task_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(task_sizes) == pairs_df.distinct().count() == 200 * 200 + 100
        and max(task_sizes) < sum(task_sizes) / 3
    )
