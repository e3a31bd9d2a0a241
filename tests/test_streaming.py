"""Streaming results must match a single batch run regardless of micro-batch boundaries, restarts and replays."""

import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from courtside.analytics.leaders import get_current_top_scorers
from courtside.plans.uploads import compute_daily_upload_metrics
from courtside.schemas import SCORES_SCHEMA
from courtside.settings import LeaderboardScope
from courtside.sources.inputs import stream_input
from courtside.sources.keyed import KeyedTable
from courtside.sources.warehouse import Warehouse
from courtside.streaming import ingest, news, runner, scoreboard, sql, totals
from tests import awkward
from tests.compare import assert_matches_sql, assert_rows
from tests.rows import (
    csv_body,
    csv_line,
    append_input_file,
    june,
    line,
    snapshot,
    table,
)


def make_warehouse(stream_df, state_dir: str) -> Warehouse:
    return Warehouse(
        stream_df.sparkSession,
        re.sub(r"\W", "_", Path(state_dir).parent.name),
        state_dir,
    )


def scores(stream_df, state_dir: str):
    warehouse = make_warehouse(stream_df, state_dir)
    ingest.ingest_scores(stream_df, warehouse, f"{state_dir}/checkpoint")
    return warehouse.scan_table("scores").selectExpr(
        "_source_id fetch_id", "_record_no game_no", *SCORES_SCHEMA.names
    )


def uploads(stream_df, state_dir: str):
    warehouse = make_warehouse(stream_df, state_dir)
    ingest.ingest_uploads(stream_df, warehouse, f"{state_dir}/checkpoint")
    return compute_daily_upload_metrics(warehouse)


def alerts(stream_df, state_dir: str):
    seasons_df = table(
        stream_df.sparkSession, "player_seasons", awkward.TABLES["player_seasons"]
    )
    return news.leader_alerts(stream_df, get_current_top_scorers(seasons_df), state_dir)


JOBS = {
    "scores": (scores, "scoreboard_payloads", sql.STREAM_SCORES_INGEST),
    "uploads": (uploads, "landed_files", sql.STREAM_LANDED_FILES_INGEST),
    "articles": (news.distinct_articles, "news_payloads", sql.STREAM_NEWS_DEDUP),
    "scoreboard": (
        scoreboard.live_scoreboard,
        "scoreboard_payloads",
        sql.STREAM_LIVE_SCOREBOARD,
    ),
    "standings": (totals.live_standings, "game_snapshots", sql.STREAM_TEAM_STANDINGS),
    "careers": (
        totals.live_career_leaders,
        "player_seasons",
        sql.STREAM_CAREER_LEADERS,
    ),
    "windows": (news.window_counts, "article_index", sql.STREAM_NEWS_WINDOW_COUNTS),
    "alerts": (alerts, "article_index", sql.STREAM_LEADER_ALERTS),
}


def drain_and_crash(stream_df, checkpoint, process_batch, **options):
    """Write a full micro-batch, then fail before the checkpoint commit so that it is replayed on restart."""

    def process_then_fail(batch_df, batch_id):
        process_batch(batch_df, batch_id)
        raise OSError("power cut")

    runner.drain(stream_df, checkpoint, process_then_fail, **options)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_restarts_and_replay(
    spark, data_dirs, tmp_path, monkeypatch, name
):
    job, source, expected_sql = JOBS[name]
    rows = awkward.TABLES[source]

    def append_chunk_and_run(chunk_index: int):
        append_input_file(tmp_path, source, rows[chunk_index::3])
        return job(
            stream_input(spark, str(tmp_path), source, files_per_batch=1),
            str(tmp_path / "state"),
        )

    append_chunk_and_run(0).count()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        for module in (ingest, news, scoreboard, totals):
            patch.setattr(module, "drain", drain_and_crash)
        append_chunk_and_run(1)
    assert_matches_sql(append_chunk_and_run(2), expected_sql, data_dirs["awkward"])


def test_voided_result_is_retracted_despite_failure_between_table_merges(
    spark, tmp_path, monkeypatch
):
    def run_standings():
        return totals.live_standings(
            stream_input(spark, str(tmp_path), "game_snapshots"),
            str(tmp_path / "state"),
        )

    append_input_file(
        tmp_path,
        "game_snapshots",
        [snapshot("1", "A", "B"), snapshot("2", "A", "C", fetched_at=june(5))],
    )
    assert_rows(
        run_standings().select("team", "wins", "losses"),
        [("A", 2, 0), ("B", 0, 1), ("C", 0, 1)],
    )

    voided = snapshot("1", "A", "B", game_status=1, fetched_at=june(2))
    stale = snapshot("2", "A", "C", (0, 9))
    append_input_file(tmp_path, "game_snapshots", [voided, stale])
    original_merge = KeyedTable.merge

    def merge_only_games(keyed_table, *args, **kwargs):
        if keyed_table.keys != ["game_id"]:
            raise OSError("power cut")
        return original_merge(keyed_table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(KeyedTable, "merge", merge_only_games)
        run_standings()
    assert_rows(
        run_standings().select("team", "wins", "losses"), [("A", 1, 0), ("C", 0, 1)]
    )


def test_careers_are_fully_scanned_only_to_fill_leaderboard_vacancy(
    spark, tmp_path, monkeypatch
):
    original_read, full_scans = KeyedTable.read, []
    monkeypatch.setattr(
        KeyedTable, "read", lambda self: full_scans.append(self) or original_read(self)
    )

    def update_leaders(day: int, points: dict) -> tuple[list[int], int]:
        append_input_file(
            tmp_path,
            "player_seasons",
            [
                line(player_id, pts=pts, fetched_at=june(day))
                for player_id, pts in points.items()
            ],
        )
        stream_df = stream_input(spark, str(tmp_path), "player_seasons")
        leaders_df = totals.live_career_leaders(
            stream_df, str(tmp_path / "state"), LeaderboardScope(career_list_length=2)
        )
        return [row.player_id for row in leaders_df.orderBy("position").collect()], len(
            full_scans
        )

    assert update_leaders(1, {1: 50, 2: None, 3: None, 4: None}) == ([1, 2], 1)
    assert update_leaders(2, {3: 30, 4: 20}) == ([1, 3], 1)
    assert update_leaders(3, {10: 30, 5: 30}) == ([1, 10], 1)
    assert update_leaders(4, {1: 25}) == ([10, 3], 2)
    assert update_leaders(1, {3: 99}) == ([10, 3], 2)


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "game_snapshots.parquet").mkdir()
    stream_df = stream_input(spark, str(tmp_path), "game_snapshots")
    assert totals.live_standings(stream_df, str(tmp_path / "state")).isEmpty()


def test_landed_files_are_ingested_exactly_once(warehouse, tmp_path):
    for delivery_id in ("a", "a", "b"):
        landing_dir = tmp_path / "player_stats" / delivery_id
        landing_dir.mkdir(parents=True, exist_ok=True)
        (landing_dir / "stats.csv").write_text(csv_body(csv_line(delivery_id)))
        ingest.incremental_ingest(
            str(tmp_path), "player_stats", warehouse, str(tmp_path / "checkpoint")
        )
    assert_rows(warehouse.scan_table("player_stats").select("player_id"), ["a", "b"])
