"""End-to-end CLI tests, from warehouse setup to dashboard export."""

import pytest

from courtside.catalog import all_queries
from courtside.cli import main
from courtside.plans import sql
from tests.compare import assert_matches_sql
from tests.rows import csv_body, csv_line


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())


def test_warehouse_workflow_end_to_end(spark, data_dirs, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse"), "--namespace", "day"]
    source_args = ["--data", data_dirs["small"], "--landing", str(tmp_path / "landing")]
    main(["setup", *warehouse_args])
    main(
        [
            "refresh",
            *warehouse_args,
            *source_args,
            "--run-date",
            "2024-06-01",
            "--no-models",
        ]
    )
    main(["backfill", *warehouse_args, *source_args])
    main(["build-models", *warehouse_args])
    main(["dashboards", *warehouse_args, "--output", str(tmp_path / "boards")])
    main(["figures", *warehouse_args, "top_100"])
    main(
        [
            "sql",
            *warehouse_args,
            "SELECT 'rows: ' || count(*) FROM day_models.transformed_top_100",
        ]
    )

    stdout = capsys.readouterr().out
    assert "scores: loaded 2024-06-02" in stdout
    assert f"rows: {spark.table('day_raw.top_100').count()} " in stdout
    leaders_df = spark.table("day_models.current_all_time_leaders")
    assert_matches_sql(leaders_df, sql.CURRENT_ALL_TIME_LEADERS, data_dirs["small"])
    assert (
        spark.read.parquet(str(tmp_path / "boards" / "career" / "radar")).count() == 6
    )


def test_ingestion_is_idempotent(spark, data_dirs, tmp_path):
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--namespace",
        "ingested",
    ]
    (tmp_path / "player_stats").mkdir()
    (tmp_path / "player_stats" / "stats.csv").write_text(csv_body(csv_line()))
    counts = []
    for _ in range(2):
        main(["ingest", "scoreboards", "--data", data_dirs["small"], *warehouse_args])
        main(
            [
                "ingest-files",
                "player_stats",
                "--landing",
                str(tmp_path),
                *warehouse_args,
            ]
        )
        counts.append(
            [
                spark.table(f"ingested_raw.{table}").count()
                for table in ("scores", "player_stats")
            ]
        )
    assert counts[0] == counts[1] and all(counts[0])


@pytest.mark.parametrize(
    ("command", "heading"),
    [(["follow", "standings"], "wins"), (["alerts"], "position")],
)
def test_streaming_commands_print_results(
    spark, data_dirs, tmp_path, capsys, command, heading
):
    main([*command, "--data", data_dirs["small"], "--state", str(tmp_path)])
    assert heading in capsys.readouterr().out


def test_query_writes_parquet_output(spark, data_dirs, tmp_path):
    main(
        [
            "query",
            "feed_health",
            "--data",
            data_dirs["small"],
            "--output",
            str(tmp_path),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), sql.FEED_HEALTH, data_dirs["small"]
    )
