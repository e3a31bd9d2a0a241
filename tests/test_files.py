"""Tests for writing, loading, publishing and listing files. Malformed files are synthetic test data."""

import json
from datetime import UTC, datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside.operators.games import flatten_games
from courtside.operators.news import project_articles
from courtside.plans.audits import audit_seasons
from courtside.plans.exports import export_season_ratios
from courtside.plans.uploads import publish_latest_uploads
from courtside.schemas import (
    NEWS_SCHEMA,
    PLAYER_STATS_SCHEMA,
    SCORES_SCHEMA,
    TOP_100_SCHEMA,
)
from courtside.sources import files
from courtside.sources.inputs import read_input
from courtside.sources.landing import (
    PARTIAL_FILE_PATTERN,
    list_landing_files,
    publish_files,
    read_landed,
)
from courtside.sources.payloads import scan_news_articles, scan_scoreboard
from tests.compare import assert_rows
from tests.rows import csv_body, csv_line, game, line, table, upload

LOAD_FAILURE = (PySparkException, Py4JJavaError)


@pytest.mark.parametrize(
    ("write", "load"),
    [
        (files.write_csv, files.load_csv_positional),
        (files.write_json_records, files.load_json_typed),
    ],
)
def test_round_trip_preserves_edge_case_strings(spark, tmp_path, write, load):
    texts = [
        " a ",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "#a",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\t",
        "é\U0001f3c0",
        None,
    ]
    texts += ["﻿a", "a\x00b", "name", "x" * 100_000]
    schema = StructType.fromDDL("name string, pts bigint")
    rows = [(text, points) for text in texts for points in (None, -(2**63))]
    write(spark.createDataFrame(rows, schema).coalesce(2), str(tmp_path))
    assert_rows(load(spark.read, str(tmp_path), schema), rows)


def test_writer_overwrites_only_its_own_output(spark, tmp_path):
    files.write_parquet(spark.range(5), str(tmp_path / "out"))
    assert files.save_parquet(spark.range(2), str(tmp_path / "out")).count() == 2
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    with pytest.raises(FileExistsError):
        files.write_parquet(spark.range(1), str(tmp_path / "theirs"))
    assert spark.read.parquet(str(tmp_path / "theirs")).count() == 3


def test_csv_maps_columns_by_position_with_null_tokens_and_rounding(spark, tmp_path):
    lines = [
        csv_line(1, '"Ames, Jr."', "26.5"),
        csv_line("NULL", "null", ""),
        csv_line(3, '""', "NULL"),
    ]
    (tmp_path / "stats.csv").write_text(csv_body(*lines).replace("PTS", "POINTS"))
    loaded_df = files.load_csv_positional(
        spark.read, str(tmp_path), PLAYER_STATS_SCHEMA
    )
    assert_rows(
        loaded_df.select("player_id", "player", "pts"),
        [("1", "Ames, Jr.", 27), (None,) * 3, ("3", None, None)],
    )


@pytest.mark.parametrize(
    "bad", [csv_line() + ",1", csv_line()[2:], csv_line(pts="n/a")]
)
def test_malformed_csv_row_fails_despite_column_pruning(spark, tmp_path, bad):
    (tmp_path / "stats.csv").write_text(csv_body(csv_line(), bad))
    with pytest.raises(LOAD_FAILURE):
        files.load_csv_positional(
            spark.read, str(tmp_path), PLAYER_STATS_SCHEMA
        ).select("gp").collect()


def test_json_accepts_arrays_and_maps_fields_by_name(spark, tmp_path):
    (tmp_path / "none.json").write_text("[]")
    (tmp_path / "one.json").write_text(
        '[{"EXTRA": 1, "MIN": 12.5, "PLAYER_ID": 2544, "RANK": "3", "pts": 9}]'
    )
    loaded_df = read_landed(spark.read, "top_100", str(tmp_path), TOP_100_SCHEMA)
    assert loaded_df.schema == TOP_100_SCHEMA
    assert loaded_df.select("player_id", "season_rank", "mins", "pts").collect() == [
        ("2544", 3, 13, None)
    ]


def test_multiline_json_loads_and_truncated_json_fails(spark, tmp_path):
    text = json.dumps([{"game_id": "007"}, {"game_id": "008"}], indent=2)
    (tmp_path / "whole.json").write_text(text)
    assert (
        files.load_json_typed(
            spark.read, str(tmp_path), SCORES_SCHEMA, multi_line=True
        ).count()
        == 2
    )
    (tmp_path / "cut.json").write_text(text[:-9])
    with pytest.raises(LOAD_FAILURE):
        files.load_json_typed(
            spark.read, str(tmp_path), SCORES_SCHEMA, multi_line=True
        ).collect()


def test_parquet_columns_are_resolved_by_name_per_file(spark, tmp_path):
    spark.createDataFrame([("a", "Wire")], "TITLE string, source string").write.mode(
        "append"
    ).parquet(str(tmp_path))
    newer_rows = [("2024-06-20T12:00:00+02:00", "Wire", "b")]
    spark.createDataFrame(
        newer_rows, ["Published_At", "news_source", "title"]
    ).write.mode("append").parquet(str(tmp_path))
    loaded_df = files.load_parquet_by_name(spark.read, str(tmp_path), NEWS_SCHEMA)
    assert loaded_df.schema == NEWS_SCHEMA
    expected = [("a", None, None), ("b", "Wire", datetime(2024, 6, 20, 10))]
    assert_rows(loaded_df.select("title", "news_source", "published_at"), expected)


def test_season_partitions_outside_range_are_pruned(spark, tmp_path):
    files.write_season_partitions(
        table(spark, "player_seasons", [line(1, "1999-00"), line(2, "2001-02")]),
        str(tmp_path),
    )
    (tmp_path / "season=2001-02" / "broken.parquet").write_text("not Parquet")
    leaders_df = files.scan_season_leaders(spark, str(tmp_path), 1998, 2000)
    assert leaders_df.select("player_id", "season").collect() == [(1, "1999-00")]


def test_saved_api_responses_are_read_one_per_file(spark, tmp_path):
    (tmp_path / "full.json").write_text(
        json.dumps({"scoreboard": {"games": [game("0042300405")]}}, indent=1)
    )
    (tmp_path / "idle.json").write_text('{"scoreboard": {"games": []}}')
    (tmp_path / "news.json").write_text(
        '{"articles": [{}, {"content": null, "source": null}]}'
    )
    games_df = flatten_games(scan_scoreboard(spark, str(tmp_path)))
    assert games_df.select(
        "game_id", "home_score", "home_best_player_name"
    ).collect() == [("0042300405", 100, None)]
    articles_df = project_articles(scan_news_articles(spark, str(tmp_path)))
    assert articles_df.select("content", "news_source").collect() == [
        ("None", None),
        (None, None),
    ]


def test_republishing_overwrites_files_with_exact_bytes(spark, tmp_path):
    uploads = [
        upload(1, "scores", "old"),
        upload(2, "top_100", ""),
        upload(3, "scores", "né\r\nw"),
    ]
    publish_latest_uploads(
        table(spark, "landed_files", uploads[:2]), str(tmp_path / "the landing")
    )
    publish_latest_uploads(
        table(spark, "landed_files", uploads), str(tmp_path / "the landing")
    )

    assert (
        tmp_path / "the landing" / "desk" / "scores"
    ).read_bytes() == "né\r\nw".encode()
    listing = sorted(list_landing_files(spark, str(tmp_path / "the landing")).collect())
    assert [row[:2] for row in listing] == [("desk/scores", 6), ("desk/top_100", 0)]
    assert abs(
        listing[0].modified_at.replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(minutes=10)


@pytest.mark.parametrize("key", ["../outside", "/outside", "desk/../../outside"])
def test_publish_rejects_path_traversal_in_object_key(spark, tmp_path, key):
    with pytest.raises(PySparkException, match="Not a relative path"):
        publish_files(
            spark.createDataFrame([(key, "x")], ["object_key", "body"]),
            str(tmp_path / "landing"),
        )
    assert not (tmp_path / "outside").exists()


def test_listing_excludes_metadata_files(spark, tmp_path):
    files.write_csv(spark.range(1, numPartitions=1), str(tmp_path / "stats" / "today"))
    assert [
        row.path[:22] for row in list_landing_files(spark, str(tmp_path)).collect()
    ] == ["stats/today/part-00000"]


def test_listing_includes_all_published_keys_recursively(spark, tmp_path):
    keys = [
        "_temporary/x.csv",
        "a/_SUCCESS",
        "a/.b.crc",
        *(f"scores/desks/{n}/today.json" for n in range(20)),
    ]
    publish_files(
        spark.createDataFrame([(key, "") for key in keys], ["object_key", "body"]),
        str(tmp_path),
    )
    listing = (
        list_landing_files(spark, str(tmp_path), hidden=PARTIAL_FILE_PATTERN)
        .select("path", F.spark_partition_id())
        .collect()
    )
    assert sorted(path for path, _ in listing) == sorted(keys)
    assert (
        len(
            {
                partition_id
                for path, partition_id in listing
                if path.startswith("scores/")
            }
        )
        > 1
    )


def test_flat_directory_listing_is_complete_and_spans_partitions(spark, tmp_path):
    sizes = {f"{n}.json": n % 3 for n in range(10_050)}
    for name, size in sizes.items():
        (tmp_path / name).write_text("x" * size)
    (tmp_path / "dangling").symlink_to(tmp_path / "absent")
    listing_df = list_landing_files(spark, str(tmp_path))
    assert_rows(listing_df.select("path", "size_bytes"), sizes.items())
    assert listing_df.select(F.spark_partition_id()).distinct().count() > 1
    assert list_landing_files(spark, str(tmp_path / "absent")).collect() == []


def test_export_is_sorted_across_part_files(spark, data_dirs, tmp_path, as_if_large):
    seasons_df = read_input(spark, data_dirs["awkward"], "player_seasons")
    export_season_ratios(seasons_df.limit(5), str(tmp_path))
    export_season_ratios(seasons_df, str(tmp_path))
    part_files = sorted(tmp_path.glob("part-*"))
    records = [
        json.loads(text)
        for part_file in part_files
        for text in part_file.read_text().splitlines()
    ]
    assert len(part_files) > 1 and {len(record) for record in records} == {14}
    assert [record["position"] for record in records] == list(
        range(1, seasons_df.count() + 1)
    )


def test_audit_splits_input_into_passed_and_quarantined(spark, tmp_path):
    rows = [
        line(1, gp=1),
        line(2, gp=1),
        line(2, gp=1),
        line(None, gp=1, fgm=2**62, fga=2**62),
    ]
    audit_seasons(table(spark, "player_seasons", rows), str(tmp_path))
    assert_rows(
        spark.read.parquet(str(tmp_path)).select("outcome", "player_id", "faults"),
        [
            ("passed", 1, ""),
            *[("quarantined", 2, "repeated_key")] * 2,
            ("quarantined", None, "no_id,point_sum"),
        ],
    )
