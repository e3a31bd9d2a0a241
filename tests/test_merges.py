"""Tests for table merges and upload jobs, which must be idempotent and independent of batching and order."""

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from courtside.analytics.news import estimate_distinct_urls, store_url_sketches
from courtside.plans import sql
from courtside.plans.changed_files import load_changed_files, build_run_report
from courtside.plans.models import build_models
from courtside.plans.uploads import (
    DeskSnapshotStore,
    combine_stats_uploads,
    load_uploads,
    update_load_history,
)
from courtside.plans.upserts import (
    CurrentArticlesTable,
    CurrentGamesTable,
    CurrentSeasonStatsTable,
    CareerTotalsTable,
)
from courtside.sources.folders import VersionedFolder
from courtside.sources.keyed import (
    KeyedTable,
    build_pushdown_filter,
    incoming,
    is_newer,
    merge_action,
    stored,
)
from courtside.sources.uploads import check_uploads
from courtside.sources.warehouse import Warehouse
from tests import awkward
from tests.compare import assert_matches_sql, assert_rows, with_read_counter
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
    upload,
)

JOB_FAILURE = (PySparkException, Py4JJavaError)


def make_df(spark, *rows):
    return spark.createDataFrame(rows, "id int, shelf string, version int")


def overlapping_batches(spark, table_name: str):
    """Return two overlapping batches and a replay of the first. The split ignores timestamps and duplicates."""
    rows = awkward.TABLES[table_name]
    first = rows[len(rows) // 3 :]
    second = rows[: len(rows) // 2]
    return [
        (table(spark, table_name, batch), str(batch_id))
        for batch_id, batch in enumerate((first, second, first))
    ]


@pytest.fixture
def shelves(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.merge(
        make_df(spark, (1, "a", 1), (2, "a", 5), (3, "b/c", 1), (4, None, 1)), "start"
    )
    return keyed_table


def test_merge_inserts_updates_and_keeps_rows(spark, shelves):
    source_df = make_df(spark, (1, "z", 2), (2, "z", 2), (4, "z", 2), (5, "z", 2))
    shelves.merge(source_df, "next", when=is_newer("version"))
    assert_rows(
        shelves.read().select("id", "version", merge_action("next")),
        [
            (1, 2, "updated"),
            (2, 5, "kept"),
            (3, 1, "kept"),
            (4, 2, "updated"),
            (5, 2, "inserted"),
        ],
    )


def bytes_read(spark) -> int:
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def test_small_merge_into_large_table_avoids_full_scan_and_rewrite(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.merge(
        spark.range(1_000_000).withColumn("text", F.md5(F.col("id").cast("string"))),
        "start",
    )
    initial_files = set(keyed_table.read().inputFiles())
    table_size = keyed_table.versions.folder.size()
    bytes_before = bytes_read(spark)
    keyed_table.merge(
        spark.range(50)
        .union(spark.range(999_975, 1_000_025))
        .withColumn("text", F.lit("new")),
        "next",
    )
    assert bytes_read(spark) - bytes_before < table_size / 5
    assert (
        spark.read.parquet(
            *set(keyed_table.read().inputFiles()) - initial_files
        ).count()
        == 100
    )
    assert keyed_table.read().agg(
        F.count("*"), F.count_if(F.col("text") == "new")
    ).first() == (1_000_025, 100)


def test_compaction_does_not_restore_deleted_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("courtside.sources.keyed._MOST_RUNS", 3)
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.merge(
        spark.range(50_000).selectExpr("int(id)", "'a' AS shelf", "1 AS version"),
        "start",
    )
    initial_files = set(keyed_table.read().inputFiles())
    for version in range(4):
        keyed_table.merge(
            make_df(spark, (version, "b", version)),
            str(version),
            keep=F.col("version") > 0,
        )
    assert len(keyed_table.versions.current().parts) == 3 and initial_files < set(
        keyed_table.read().inputFiles()
    )
    assert_rows(
        keyed_table.read().filter("id < 5").select("id", "shelf"),
        [(1, "b"), (2, "b"), (3, "b"), (4, "a")],
    )


def test_merge_can_delete_rows(spark, shelves):
    update_exprs = {"version": stored("version") + incoming("version")}
    shelves.merge(
        make_df(spark, (3, "b/c", -1)),
        "next",
        update=update_exprs,
        keep=F.col("version") > 0,
    )
    assert sorted(row.id for row in shelves.read().collect()) == [1, 2, 4]


def test_failed_merge_leaves_table_unchanged(spark, shelves):
    rows_before = shelves.read().collect()
    with pytest.raises(JOB_FAILURE):
        shelves.merge(
            make_df(spark, (1, "a", 2)),
            "next",
            update={"version": F.raise_error("lost").cast("int")},
        )
    assert_rows(shelves.read(), rows_before)
    shelves.merge(make_df(spark, (1, "a", 2)), "next")
    assert shelves.read().filter("id = 1").first().version == 2


def test_game_upsert_replaces_entire_row_only_for_newer_fetch(spark, tmp_path):
    games = CurrentGamesTable(spark, str(tmp_path))
    initial_rows = [
        snapshot(game_id, "A", "B", fetched_at=june(2), home_best_player_name="Al")
        for game_id in "12"
    ]
    games.merge_snapshots(table(spark, "game_snapshots", initial_rows), "start")
    # The third response is deliberately malformed for this test.
    responses = [
        scoreboard(1, game("1"), day=2),
        scoreboard(2, game("2"), game(None), day=3),
        api_response(3, "{"),
    ]
    for batch_id in ("first", "again"):
        games.merge_answers(table(spark, "scoreboard_payloads", responses), batch_id)
        result_df = games.table.read().select(
            "game_id", "home_team", "home_best_player_name"
        )
        assert_rows(result_df, [("1", "A", "Al"), ("2", "Ash Owls", None)])
    for kind, fetch_id in (("payloads", 3), ("games", 2)):
        assert_rows(
            spark.read.parquet(f"{tmp_path}/quarantine/{kind}/_batch=first").select(
                "fetch_id"
            ),
            [[fetch_id]],
        )


def test_article_upsert_is_independent_of_batching(spark, data_dirs, tmp_path):
    for payloads_df, batch_id in overlapping_batches(spark, "news_payloads"):
        CurrentArticlesTable(spark, str(tmp_path)).merge_answers(payloads_df, batch_id)
    assert_matches_sql(
        CurrentArticlesTable(spark, str(tmp_path)).read(),
        sql.NEWS_UPSERT,
        data_dirs["awkward"],
    )


def test_season_stats_upsert_is_independent_of_batching(
    spark, data_dirs, tmp_path, as_if_large
):
    for seasons_df, batch_id in overlapping_batches(spark, "player_seasons"):
        CurrentSeasonStatsTable(spark, str(tmp_path)).merge_lines(seasons_df, batch_id)
    assert_matches_sql(
        CurrentSeasonStatsTable(spark, str(tmp_path)).read(),
        sql.SEASON_STATS_UPSERT,
        data_dirs["awkward"],
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine").select(
        "player_id"
    ).distinct().collect() == [(None,)]


def test_season_stats_upsert_reads_batch_once(spark, tmp_path):
    for day in (1, 2):
        seasons_df, read_counter = with_read_counter(
            table(spark, "player_seasons", [line(1, fetched_at=june(day)), line(None)])
        )
        CurrentSeasonStatsTable(spark, str(tmp_path)).merge_lines(seasons_df, str(day))
        assert read_counter.value == 2


def test_season_stats_upsert_repartitions_input_split_before_aggregating(
    spark, tmp_path, monkeypatch
):
    fetches = [
        line(1, fetched_at=june(day, hour))
        for day in range(1, 21)
        for hour in range(20)
    ]
    table(spark, "player_seasons", fetches).coalesce(1).write.parquet(
        f"{tmp_path}/input"
    )
    seasons_df = spark.read.parquet(f"{tmp_path}/input")
    stats_table = CurrentSeasonStatsTable(spark, str(tmp_path))
    original_group_by = type(seasons_df).groupBy
    partition_sizes = []

    def spy_group_by(df, *keys):
        partition_sizes.extend(
            n
            for _, n in original_group_by(
                df.dropna(subset="line"), F.spark_partition_id()
            )
            .count()
            .collect()
        )
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(seasons_df), "groupBy", spy_group_by)
    stats_table.merge_lines(seasons_df, "start")
    assert (
        sum(partition_sizes) == stats_table.read().first().versions == 400
        and max(partition_sizes) < 250
    )


def test_pushdown_filter_skips_unrelated_fetch_log_entries(spark, tmp_path):
    stats_table = CurrentSeasonStatsTable(spark, str(tmp_path))
    for day in (1, 2):
        stats_table.merge_lines(
            table(spark, "player_seasons", [line(1, fetched_at=june(day))]), str(day)
        )
    earlier_df, later_df = (
        spark.read.parquet(str(path))
        for path in sorted(tmp_path.glob("rows/*/sightings-*"))
    )
    filtered_df = earlier_df.filter(
        build_pushdown_filter(later_df.select("fetched_at"))
    )
    assert filtered_df.collect() == []
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 0


def test_fetch_log_entries_stored_as_timestamps_still_deduplicate(spark, tmp_path):
    seasons_df = table(spark, "player_seasons", [line(1)])
    stats_table = CurrentSeasonStatsTable(spark, str(tmp_path))
    initial_df = seasons_df.selectExpr(
        "*", "struct(fetched_at, pts) AS first_fetch", "1L AS versions"
    )
    stats_table.table.merge(
        initial_df,
        "start",
        logs={"sightings": seasons_df.select(*stats_table.table.keys, "fetched_at")},
    )
    for batch_id in ("next", "again"):
        stats_table.merge_lines(
            table(spark, "player_seasons", [line(1), line(1, fetched_at=june(2))]),
            batch_id,
        )
        assert stats_table.read().first().versions == 2


def test_season_stats_upsert_handles_duplicates_nulls_and_empty_batches(
    spark, tmp_path
):
    # 02:30 falls in the session time zone's DST gap, where it would resolve to 03:30.
    in_gap, after_gap = (
        line(2, pts=hour, fetched_at=datetime(2024, 3, 10, hour, 30)) for hour in (2, 3)
    )
    first_batch = [line(1, pts=None), line(None), line(3, None)] * 2 + [
        in_gap,
        after_gap,
    ]
    later_batch = [
        line(1, pts=None),
        line(1, pts=8, team=None, fetched_at=june(2)),
        in_gap,
    ]
    stats_table = CurrentSeasonStatsTable(spark, str(tmp_path))
    for batch_id, rows in enumerate(([], first_batch, [], [line(None)], later_batch)):
        stats_table.merge_lines(table(spark, "player_seasons", rows), str(batch_id))
    assert_rows(
        stats_table.read().select(
            "player_id", "season", "team", "pts", "versions", "pts_change"
        ),
        [
            (1, "2022-23", None, 8, 2, None),
            (2, "2022-23", "AAA", 3, 2, 1),
            (3, None, "AAA", 0, 1, 0),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("_batch"),
        [(1,), (1,), (3,)],
    )


def test_desk_snapshots_are_independent_of_batching(spark, data_dirs, warehouse):
    snapshot_store = DeskSnapshotStore(warehouse)
    for uploads_df, batch_id in overlapping_batches(spark, "landed_files"):
        snapshot_store.apply(uploads_df, batch_id)
    assert_matches_sql(
        snapshot_store.status(), sql.STATS_SNAPSHOT_REPLACE, data_dirs["awkward"]
    )


def test_desk_snapshot_is_replaced_only_by_valid_upload_from_same_desk(
    spark, warehouse
):
    snapshot_store = DeskSnapshotStore(warehouse)
    first_batch = [
        upload(n, "player_stats", csv_body(csv_line(pts=n)), desk)
        for n, desk in enumerate("abc")
    ]
    # The upload from desk "a" is deliberately invalid synthetic data.
    changes = [(3, "a", "x"), (4, "b", 9)]
    later_batch = [
        upload(n, "player_stats", csv_body(csv_line(pts=pts)), desk, day=2)
        for n, desk, pts in changes
    ]
    for batch_id, uploads in (("first", first_batch), ("later", later_batch)):
        snapshot_store.apply(table(spark, "landed_files", uploads), batch_id)
    assert_rows(
        warehouse.scan_table("player_stats").select("_source_id", "pts"),
        [(0, 0), (4, 9), (2, 2)],
    )
    build_models(warehouse, ["player_stats"])
    assert warehouse.scan_table("transformed_player_stats").first().pts == 11


def test_load_history_is_independent_of_batching(spark, data_dirs, tmp_path):
    for uploads_df, batch_id in overlapping_batches(spark, "landed_files"):
        history_df = update_load_history(uploads_df, str(tmp_path), batch_id)
    assert_matches_sql(history_df, sql.LOAD_HISTORY, data_dirs["awkward"])


def test_season_is_added_to_career_totals_only_once(spark, tmp_path):
    careers = CareerTotalsTable(spark, str(tmp_path))
    past_season = line(1, "2021-22", team="MOA", pts=5, ast=None)
    new_season = line(1, team="COB", pts=None, ast=None)
    for batch_id, row in enumerate((past_season, new_season, new_season, past_season)):
        careers.fold_in(table(spark, "player_seasons", [row]), str(batch_id))
    with pytest.raises(JOB_FAILURE, match="folded in already"):
        careers.fold_in(
            table(spark, "player_seasons", [new_season, line(1, "2023-24")]), "mixed"
        )
    assert careers.read().select("team", "pts", "ast").collect() == [
        ("COB + MOA", 5, None)
    ]


def test_url_sketches_merge_across_runs(spark, tmp_path):
    for day, urls in ((1, "ab"), (7, "bc"), (8, "cd"), (8, "cd")):
        payloads_df = table(
            spark,
            "news_payloads",
            [news(day, *({"url": url} for url in urls), day=day)],
        )
        sketches_df = store_url_sketches(payloads_df, str(tmp_path), str(day))
    counts = [row[1:] for row in sorted(estimate_distinct_urls(sketches_df).collect())]
    assert counts == [(2, 2, 2, 2), (2, 2, 3, 3), (2, 2, 3, 4)]


def test_rejected_upload_loads_no_rows_and_is_quarantined_with_reason(spark, warehouse):
    # The invalid uploads are synthetic test data.
    bodies = [
        csv_body(csv_line()),
        csv_body(csv_line(), csv_line(pts="x")),
        csv_body("1,2"),
        "",
    ]
    uploads = [
        *(upload(n, "player_stats", body) for n, body in enumerate(bodies)),
        upload(4, "scores", "[{"),
    ]
    for _ in range(2):
        load_uploads(table(spark, "landed_files", uploads), warehouse, "today")
    assert warehouse.scan_table("player_stats").select("_source_id").collect() == [(0,)]
    assert_rows(
        spark.read.parquet(warehouse.quarantine_path("uploads")).select(
            "reason", "first_bad", "body"
        ),
        [
            ("bad_number", 2, bodies[1]),
            ("wrong_width", 1, bodies[2]),
            ("invalid_json", None, "[{"),
        ],
    )


def test_combining_by_header_quarantines_only_invalid_rows(spark, tmp_path):
    uploads_df = table(
        spark,
        "landed_files",
        [upload(1, "player_stats", "pts,Min\r\n5,3\r\nx,3\r\n7\r\n")],
    )
    assert combine_stats_uploads(uploads_df, str(tmp_path)).select(
        "pts", "mins", "gp"
    ).collect() == [(5, 3, None)]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [(1, "bad_number", "x,3"), (1, "wrong_width", "7")],
    )


def test_failed_merge_does_not_commit_fetch_log_entries(spark, tmp_path, monkeypatch):
    def fail_commit(*args):
        raise OSError("power cut")

    def merge(day: int) -> tuple:
        articles = CurrentArticlesTable(spark, str(tmp_path))
        articles.merge_answers(
            table(spark, "news_payloads", [news(day, {"url": "u"}, day=day)]), str(day)
        )
        return articles.read().select("fetches", F.day("last_run_date")).first()

    merge(1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(VersionedFolder, "commit", fail_commit)
        merge(2)
    assert [merge(1), merge(2)] == [(1, 1), (2, 2)]


def test_late_arriving_payload_updates_daily_sketch(spark, tmp_path):
    for fetch_id, urls in ((1, "abc"), (2, "cd"), (2, "cd")):
        payloads_df = table(
            spark, "news_payloads", [news(fetch_id, *({"url": url} for url in urls))]
        )
        sketches_df = store_url_sketches(payloads_df, str(tmp_path), str(fetch_id))
    assert estimate_distinct_urls(sketches_df).select(
        "entries", "urls_day"
    ).collect() == [(5, 4)]


def test_malformed_json_line_is_not_completed_by_next_line(spark):
    # Deliberately malformed for this test.
    bodies = [
        '[{"game_id":"1"}],"x":1',
        '{"game_id":"1"},{"game_id":"2"\n"home_score":3}',
    ]
    uploads_df = table(
        spark,
        "landed_files",
        [upload(n, "scores", body) for n, body in enumerate(bodies)],
    )
    assert [row.status for row in check_uploads(uploads_df).collect()] == [
        "invalid_json"
    ] * 2


def test_changed_file_loads_exactly_once_when_overwritten_after_failed_run(
    warehouse, tmp_path, monkeypatch
):
    def write_and_load(points: int) -> None:
        (tmp_path / "player_stats.csv").write_text(csv_body(csv_line(pts=points)))
        load_changed_files(str(tmp_path), warehouse)

    def load_and_fail(*args):
        Warehouse.load_append(warehouse, *args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(warehouse, "load_append", load_and_fail)
        write_and_load(1)
    write_and_load(2)
    write_and_load(2)
    report_df = build_run_report(warehouse).select("run_no", "action", "total")
    assert_rows(report_df, [(1, "loaded", 1), (2, "loaded", 3), (3, "skipped", 3)])
