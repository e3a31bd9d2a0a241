"""Idempotency, failure and restart tests for the warehouse and daily refresh. Malformed inputs are synthetic."""

import logging
from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from courtside.plans.deliveries import batch_run_date
from courtside.plans.feeds import (
    create_history_view,
    load_landed_snapshot,
    load_news,
    load_scores,
    load_snapshot,
    source_digests,
)
from courtside.plans.inspection import compute_control_totals
from courtside.plans.models import ANALYSIS_MODEL, build_models
from courtside.plans.refresh import Feeds, backfill, daily_refresh
from courtside.schemas import STATS_TABLES
from courtside.settings import LeaderboardScope, PipelineVariant
from courtside.sources.inputs import input_path, read_input
from courtside.sources.landing import land
from courtside.sources.warehouse import Warehouse
from tests.compare import assert_rows, with_read_counter, final_plan
from tests.rows import (
    api_response,
    csv_body,
    csv_line,
    game,
    june,
    line,
    news,
    scoreboard,
    snapshot,
    table,
)

JOB_FAILURE = (PySparkException, Py4JJavaError)


def make_feeds(spark, *days: int) -> Feeds:
    return Feeds(
        table(
            spark,
            "scoreboard_payloads",
            [scoreboard(day, game(f"00{day}"), day=day) for day in days],
        ),
        table(
            spark,
            "news_payloads",
            [news(day, {"url": "u"}, {"url": "u"}, day=day) for day in days],
        ),
        table(
            spark,
            "player_seasons",
            [line(1, pts=5), line(2, pts=9), line(1, "2023-24", pts=7)],
        ),
    )


def sizes(warehouse: Warehouse, *tables: str) -> list[int]:
    return [warehouse.scan_table(name).count() for name in tables]


def stored_files(warehouse: Warehouse, *tables: str) -> set[str]:
    return {path for name in tables for path in warehouse.scan_table(name).inputFiles()}


def test_reloading_batch_is_idempotent(spark, warehouse):
    for batch_id, game_id in (("a", "1"), ("a", "1"), ("b", "2")):
        warehouse.load_append(
            table(spark, "game_snapshots", [snapshot(game_id, "A", "B")]),
            "scores",
            batch_id,
        )
    assert_rows(
        warehouse.scan_table("scores").select("_batch", "game_id"),
        [("a", "1"), ("b", "2")],
    )


def test_namespace_must_be_valid_identifier(spark, tmp_path):
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(spark, "two words", str(tmp_path))


def test_warehouse_rejects_pipeline_variant_change(spark, warehouse):
    with pytest.raises(ValueError, match="is an elt warehouse"):
        Warehouse(
            spark, warehouse.namespace, warehouse.root, PipelineVariant.ETL
        ).create_raw_tables()


@pytest.mark.parametrize("bad", [csv_line() + ",1", csv_line(pts="DNP")])
def test_malformed_snapshot_preserves_existing_rows(spark, warehouse, tmp_path, bad):
    load_snapshot("player_stats", make_feeds(spark).seasons, warehouse, str(tmp_path))
    (tmp_path / "player_stats" / "late.csv").write_text(csv_body(csv_line(), bad))
    with pytest.raises(JOB_FAILURE):
        load_landed_snapshot("player_stats", warehouse, str(tmp_path))
    assert_rows(
        warehouse.scan_table("player_stats").select("player_id", "pts"),
        [("1", 5), ("2", 9)],
    )


def test_snapshot_overwrites_previous_unless_empty(spark, warehouse, tmp_path, caplog):
    seasons_df = make_feeds(spark).seasons
    for scope in (
        LeaderboardScope(),
        LeaderboardScope(season="2022-23", season_list_length=1),
        LeaderboardScope(season_type="Playoffs"),
    ):
        load_snapshot("top_100", seasons_df, warehouse, str(tmp_path), scope)
    assert warehouse.scan_table("top_100").select(
        "player_id", "season_rank"
    ).collect() == [("2", 1)]
    assert "top_100 snapshot is empty" in caplog.text


def test_history_view_matches_loaded_snapshot(spark, warehouse, data_dirs, tmp_path):
    scope = LeaderboardScope(first_year=1999, season_type="Playoffs")
    view_warehouse = Warehouse.fresh(spark)
    view_warehouse.create_raw_tables([])
    create_history_view(
        input_path(data_dirs["awkward"], "player_seasons"), view_warehouse, scope
    )
    seasons_df = read_input(spark, data_dirs["awkward"], "player_seasons")
    load_snapshot("player_stats", seasons_df, warehouse, str(tmp_path), scope)
    view_df = view_warehouse.scan_table("player_stats")
    assert_rows(
        view_df, warehouse.scan_table("player_stats").select(*view_df.columns).collect()
    )


def test_malformed_payloads_are_quarantined_and_run_date_is_marked_loaded(
    spark, warehouse, tmp_path
):
    responses = [
        api_response(1, None),
        api_response(2, "<html>"),
        api_response(3, '{"status": "error"}'),
    ]
    payloads_df = table(spark, "news_payloads", responses)
    assert load_news(payloads_df, warehouse, str(tmp_path)) == [june(1).date()]
    assert load_news(payloads_df, warehouse, str(tmp_path)) == []
    quarantined_df = spark.read.parquet(warehouse.quarantine_path("news_payloads"))
    assert_rows(
        quarantined_df.select("payload", "reason"),
        [(None, "no_payload"), ("<html>", "invalid_json")],
    )


def test_parsed_payloads_are_cached_before_concurrent_writes(
    spark, warehouse, tmp_path, monkeypatch
):
    def assert_cached_and_land(df, *args, **kwargs):
        cached_relation = (
            df._jdf.queryExecution().optimizedPlan().collectLeaves().head()
        )
        assert cached_relation.cacheBuilder().isCachedColumnBuffersLoaded()
        land(df, *args, **kwargs)

    monkeypatch.setattr("courtside.plans.deliveries.land", assert_cached_and_land)
    payloads_df = table(
        spark,
        "scoreboard_payloads",
        [scoreboard(1, game("a"), game(None)), api_response(2, None)] * 2,
    )
    load_scores(payloads_df, warehouse, str(tmp_path))
    assert_rows(warehouse.scan_table("scores").select("game_id"), [("a",), (None,)] * 2)
    assert_rows(
        spark.read.parquet(warehouse.quarantine_path("scores_payloads")).select(
            "fetch_id"
        ),
        [(2,)] * 2,
    )


def test_late_arriving_payload_is_appended_only_to_its_run_date(
    spark, warehouse, tmp_path
):
    responses = [
        scoreboard(1, game("a")),
        scoreboard(2, game("b"), day=2),
        scoreboard(3, game("c"), fetched_at=june(9)),
    ]
    load_scores(
        table(spark, "scoreboard_payloads", responses[:2]), warehouse, str(tmp_path)
    )
    assert load_scores(
        table(spark, "scoreboard_payloads", responses), warehouse, str(tmp_path)
    ) == [june(1).date()]
    assert_rows(warehouse.scan_table("scores").select("game_id"), ["a", "b", "c"])


def test_loads_for_same_run_date_accumulate_regardless_of_source_retention(
    spark, warehouse, tmp_path
):
    def load_games(game_ids: str) -> str:
        payloads_df = table(
            spark,
            "scoreboard_payloads",
            [scoreboard(ord(game_id), game(game_id)) for game_id in game_ids],
        )
        load_scores(payloads_df, warehouse, str(tmp_path))
        return "".join(
            sorted(row.game_id for row in warehouse.scan_table("scores").collect())
        )

    assert [load_games(ids) for ids in ("a", "b", "cdd", "cdd", "aab")] == [
        "a",
        "ab",
        "abcdd",
        "abcdd",
        "aabcdd",
    ]
    assert warehouse.scan_table("scores").select(
        batch_run_date()
    ).distinct().collect() == [(june(1).date(),)]


def test_payloads_for_loaded_run_date_are_scanned_once(spark, warehouse, tmp_path):
    payloads_df = make_feeds(spark, 1).scoreboards
    load_scores(payloads_df, warehouse, str(tmp_path))
    payloads_df, read_counter = with_read_counter(payloads_df)
    assert load_scores(payloads_df, warehouse, str(tmp_path), [june(1).date()]) == []
    assert read_counter.value == 1


def test_explicit_run_dates_handle_late_loaded_new_and_missing_payloads(
    spark, warehouse, tmp_path
):
    def load_responses(*responses: dict) -> list[int]:
        payloads_df = table(spark, "scoreboard_payloads", responses)
        run_dates = [june(day).date() for day in range(1, 6)]
        return [
            loaded_date.day
            for loaded_date in load_scores(
                payloads_df, warehouse, str(tmp_path), run_dates
            )
        ]

    first, second, expired = (
        scoreboard(day, game(str(day)), day=day) for day in (1, 2, 3)
    )
    missing_id = scoreboard(None, game("4"), day=4)
    missing_date = scoreboard(9, game("9"), run_date=None)
    assert load_responses(first, second, expired) == [1, 2, 3]
    assert load_responses(
        first, first, second, missing_id, missing_id, missing_date
    ) == [1, 4]
    assert load_responses() == load_responses(first, missing_id, missing_date) == []
    assert_rows(warehouse.scan_table("scores").select("game_id"), "112344")


def test_news_is_deduplicated_per_run_date_across_loads(spark, warehouse, tmp_path):
    original, reformatted = (
        {"url": "u", "publishedAt": f"2024-06-01T00:00:00{tz_suffix}"}
        for tz_suffix in ("", "Z")
    )
    for responses in (
        [news(1, original)],
        [news(2, original, reformatted, {"url": "v"}), news(3, original, day=2)],
    ):
        load_news(table(spark, "news_payloads", responses), warehouse, str(tmp_path))
    stored_df = warehouse.scan_table("news").select(F.day(batch_run_date()), "url")
    assert_rows(stored_df, [(1, "u"), (1, "u"), (1, "v"), (2, "u")])


@pytest.mark.parametrize("stop", ["during the write", "after the write"])
def test_interrupted_load_recovers_from_landed_files(
    spark, warehouse, tmp_path, monkeypatch, stop
):
    def load_and_fail(df, table_name):
        failing_expr = F.when(
            F.col("game_id") == "002", F.raise_error("power cut")
        ).otherwise(F.col("game_id"))
        output_df = (
            df.withColumn("game_id", failing_expr) if stop == "during the write" else df
        )
        Warehouse.load_append(warehouse, output_df, table_name)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        (*JOB_FAILURE, OSError), match="power cut"
    ):
        patch.setattr(warehouse, "load_append", load_and_fail)
        load_scores(make_feeds(spark, 1, 2).scoreboards, warehouse, str(tmp_path))
    load_scores(make_feeds(spark, 2, 3).scoreboards, warehouse, str(tmp_path))
    assert_rows(
        warehouse.scan_table("scores").select("game_id"), [("001",), ("002",), ("003",)]
    )


def test_corrected_row_updates_models_and_reloads_only_affected_snapshot(
    spark, warehouse, tmp_path
):
    def run_refresh(career_points: int) -> set[str]:
        seasons_df = table(
            spark,
            "player_seasons",
            [line(1, pts=career_points), line(1, "2023-24", pts=7)],
        )
        daily_refresh(
            replace(make_feeds(spark), seasons=seasons_df), warehouse, str(tmp_path)
        )
        return stored_files(warehouse, "top_100")

    assert run_refresh(10) == run_refresh(99)
    assert warehouse.scan_table(ANALYSIS_MODEL).first().pts == 99


def test_refresh_scans_unchanged_leaderboards_once(spark, warehouse, tmp_path):
    feeds = make_feeds(spark)
    daily_refresh(feeds, warehouse, str(tmp_path), models=False)
    seasons_df, read_counter = with_read_counter(feeds.seasons)
    daily_refresh(
        replace(feeds, seasons=seasons_df), warehouse, str(tmp_path), models=False
    )
    assert read_counter.value == feeds.seasons.count()


def test_digest_detects_row_changes_only_in_its_own_feed(spark):
    def get_changed_feeds(
        before: list[dict],
        after: list[dict],
        scope: LeaderboardScope = LeaderboardScope(),
    ) -> set[str]:
        old, new = (
            source_digests(table(spark, "player_seasons", rows), scope)
            for rows in (before, after)
        )
        return {feed for feed in STATS_TABLES if old[feed] != new[feed]}

    past, current = line(None), line(1, "2023-24")
    assert source_digests(table(spark, "player_seasons", [])) == dict.fromkeys(
        STATS_TABLES
    )
    assert (
        get_changed_feeds(
            [past, current],
            [current, past, line(1, None), line(1, season_type="Playoffs")],
        )
        == set()
    )
    assert (
        get_changed_feeds([past], [past, past])
        == get_changed_feeds([line(1, gp=None)], [line(1, mins=None)])
        == {"player_stats"}
    )
    assert get_changed_feeds([past], [past, current]) == {"top_100"}
    assert get_changed_feeds(
        [past], [past, current], LeaderboardScope(last_year=2023)
    ) == set(STATS_TABLES)


def test_leaderboard_failure_does_not_block_scores_or_news(
    spark, warehouse, tmp_path, caplog
):
    feeds = make_feeds(spark, 1)
    with pytest.raises(JOB_FAILURE):
        daily_refresh(
            replace(feeds, seasons=feeds.seasons.select("pts").toDF("other")),
            warehouse,
            str(tmp_path),
        )
    assert "is tried again" in caplog.text
    assert (
        sizes(warehouse, "scores", "news") == [1, 1]
        and warehouse.model_versions.current() is None
    )


def test_incremental_model_writes_only_new_and_reloaded_batches(spark, warehouse):
    def load_and_build(batch_id: str, game_id: str) -> set[str]:
        warehouse.load_append(
            table(spark, "game_snapshots", [snapshot(game_id, "A", "B")]),
            "scores",
            batch_id,
        )
        build_models(warehouse, ["scores"], only_stale=True)
        return stored_files(warehouse, "transformed_scores")

    first = load_and_build("day: 1", "1")
    second = load_and_build("day: 2", "2")
    third = load_and_build("day: 1", "3")
    assert (
        first < second
        and len(second) == len(third) == 2
        and second & third == second - first
    )
    assert_rows(
        warehouse.scan_table("transformed_scores"),
        warehouse.scan_table("staging_scores").collect(),
    )
    assert len(warehouse.model_versions.superseded()) == 1


def test_backfill_loads_missing_dates_without_rewriting_loaded_dates(
    spark, warehouse, tmp_path
):
    backfill(make_feeds(spark, 1, 3), warehouse, str(tmp_path))
    files_before = stored_files(warehouse, "scores", "news")
    loaded_dates = backfill(make_feeds(spark, 1, 2, 3, 4), warehouse, str(tmp_path))
    assert (
        loaded_dates["scores"]
        == loaded_dates["news"]
        == [june(2).date(), june(4).date()]
    )
    assert files_before < stored_files(warehouse, "scores", "news")
    assert sizes(warehouse, "transformed_scores", "transformed_news") == [4, 4]


def test_failed_build_publishes_no_models(spark, warehouse):
    with warehouse.model_build() as build:
        build.materialize_table(spark.range(1), "first")
    with pytest.raises(JOB_FAILURE), warehouse.model_build() as build:
        build.materialize_table(spark.range(2), "first")
        build.materialize_table(
            spark.range(2).filter(F.raise_error("out of disk").isNull()), "second"
        )
    warehouse.attach()
    assert sizes(warehouse, "first") == [1]
    assert not spark.catalog.tableExists(f"{warehouse.model_namespace}.second")


def test_rebuild_replaces_model_even_if_schema_changes(spark, warehouse):
    for df in (spark.range(3), spark.range(2), spark.range(1).toDF("renamed")):
        with warehouse.model_build() as build:
            build.materialize_table(df, "model")
        assert warehouse.scan_table("model").columns == df.columns
        assert sizes(warehouse, "model") == [df.count()]
    assert len(warehouse.model_versions.superseded()) == 2


class FlakyWarehouse(Warehouse):
    news_failures = 0

    def load_append(self, df, table, batch=None):
        if table == "news" and self.news_failures:
            self.news_failures -= 1
            raise OSError("storage unavailable")
        super().load_append(df, table, batch)


def test_step_is_retried_after_transient_failure(spark, tmp_path, caplog):
    flaky_warehouse = FlakyWarehouse.fresh(spark)
    flaky_warehouse.news_failures = 1
    with caplog.at_level(logging.WARNING):
        daily_refresh(make_feeds(spark, 1), flaky_warehouse, str(tmp_path))
    assert "Step news failed" in caplog.text
    assert sizes(flaky_warehouse, "transformed_news", ANALYSIS_MODEL) == [1, 1]


def test_failed_refresh_publishes_no_models_and_resumes_from_persisted_state(
    spark, tmp_path
):
    tables = (
        "scores",
        "news",
        "transformed_scores",
        "transformed_news",
        ANALYSIS_MODEL,
    )
    flaky_warehouse = FlakyWarehouse.fresh(spark)
    daily_refresh(make_feeds(spark, 1), flaky_warehouse, str(tmp_path))
    flaky_warehouse.news_failures = 2
    with pytest.raises(OSError, match="storage unavailable"):
        daily_refresh(make_feeds(spark, 1, 2), flaky_warehouse, str(tmp_path))

    # Use another namespace over the same files to simulate a new session with an empty catalog.
    restarted_warehouse = Warehouse(
        spark, f"{flaky_warehouse.namespace}_again", flaky_warehouse.root
    )
    restarted_warehouse.attach()
    assert sizes(restarted_warehouse, *tables) == [2, 1, 1, 1, 1]
    files_before = stored_files(restarted_warehouse, "scores", *STATS_TABLES)
    for _ in range(2):
        daily_refresh(make_feeds(spark, 1, 2), restarted_warehouse, str(tmp_path))
        assert sizes(restarted_warehouse, *tables) == [2, 2, 2, 2, 1]
    assert stored_files(restarted_warehouse, "scores", *STATS_TABLES) == files_before


def test_refresh_rebuilds_only_stale_tables(spark, warehouse, tmp_path):
    stats_tables = (*STATS_TABLES, "transformed_player_stats", ANALYSIS_MODEL)
    daily_refresh(make_feeds(spark, 1), warehouse, str(tmp_path))
    files_before = stored_files(warehouse, *stats_tables)
    feeds = make_feeds(spark, 1, 2)
    daily_refresh(feeds, warehouse, str(tmp_path))
    assert stored_files(warehouse, *stats_tables) == files_before

    correction_df = table(spark, "player_seasons", [line(1, pts=1, fetched_at=june(2))])
    warehouse.load_append(
        table(spark, "game_snapshots", [snapshot("9", "A", "B")]), "scores", "by-hand"
    )
    daily_refresh(
        replace(feeds, seasons=feeds.seasons.union(correction_df)),
        warehouse,
        str(tmp_path),
    )
    assert warehouse.scan_table(ANALYSIS_MODEL).first().pts == 6
    assert sizes(warehouse, "transformed_scores", "transformed_news") == [3, 2]


def test_control_totals_share_one_scan_per_raw_table_and_view(
    spark, warehouse, tmp_path
):
    run = daily_refresh(make_feeds(spark, 1), warehouse, str(tmp_path))
    plan = final_plan(compute_control_totals(warehouse, run.tables))
    assert plan.count(f"FileScan parquet spark_catalog.{warehouse.raw_namespace}.") == 4


def test_control_totals_count_duplicates_and_nulls_and_detect_view_mismatch(
    spark, warehouse
):
    def get_control_totals():
        tables = ["scores", "staging_scores", "news", "staging_news"]
        return compute_control_totals(warehouse, tables).drop("ppg_sum")

    games = [
        snapshot("1", "A", "B"),
        snapshot("1", "A", "B"),
        snapshot(None, None, "B", (None, 1)),
    ]
    warehouse.load_append(table(spark, "game_snapshots", games), "scores", "today")
    warehouse.staging_views()
    other_totals = [
        ("scores", "raw", 3, 1, 200, 2),
        ("news", "raw", 0, 0, 0, 0),
        ("staging_news", "view", 0, 0, 0, 0),
    ]
    assert_rows(
        get_control_totals(), [*other_totals, ("staging_scores", "view", 3, 1, 200, 2)]
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {warehouse.model_namespace}.staging_scores AS "
        f"SELECT * FROM {warehouse.raw_namespace}.scores WHERE game_id IS NULL"
    )
    assert_rows(
        get_control_totals(), [*other_totals, ("staging_scores", "view", 1, 0, 0, 0)]
    )


def test_load_only_variant_loads_latest_run_date_and_builds_no_models(spark, tmp_path):
    warehouse = Warehouse.fresh(spark, PipelineVariant.ETL)
    for _ in range(2):
        run = daily_refresh(
            make_feeds(spark, 1, 2),
            warehouse,
            str(tmp_path),
            catch_up=False,
            models=False,
        )
        assert (run.run_date, sizes(warehouse, *run.tables)) == (
            june(2).date(),
            [1, 1, 2, 1],
        )
    assert (
        spark.sql(f"SHOW TABLES IN {warehouse.model_namespace}")
        .filter("NOT isTemporary")
        .isEmpty()
    )
    formats = {
        path.relative_to(tmp_path).parts[0]: path.suffix
        for path in Path(tmp_path).rglob("part-*")
    }
    assert formats == {
        "scores": ".json",
        "news": ".parquet",
        "player_stats": ".csv",
        "top_100": ".json",
    }

    raw_files = stored_files(warehouse, *run.tables)
    assert len(build_models(warehouse)) == 8
    assert stored_files(warehouse, *run.tables) == raw_files
