"""Helpers for building small input tables. All people, teams, news outlets and texts are synthetic test data."""

import json
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from courtside.schemas import COUNTERS, INPUT_TABLE_SCHEMAS

CSV_HEADER = "PLAYER_ID,PLAYER,TEAM,GP,MIN,FGM,FGA,FG3M,FG3A,FTM,FTA,OREB,DREB,REB,AST,STL,BLK,TOV,PF,PTS"


def june(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 6, day, hour)


def line(player_id: int | None, season: str = "2022-23", **overrides) -> dict:
    defaults = {
        "season_type": "Regular Season",
        "player": f"Player {player_id}",
        "team": "AAA",
        "fetched_at": june(1),
    }
    return {
        "player_id": player_id,
        "season": season,
        **defaults,
        **dict.fromkeys(COUNTERS, 0),
        **overrides,
    }


def snapshot(
    game_id: str | None,
    home: str | None,
    away: str | None,
    score=(100, 90),
    **overrides,
) -> dict:
    defaults = {"game_status": 3, "game_date": date(2024, 1, 1), "fetched_at": june(1)}
    teams = {
        "home_team": home,
        "away_team": away,
        "home_score": score[0],
        "away_score": score[1],
    }
    return {"game_id": game_id, **teams, **defaults, **overrides}


def game(game_id: str | None, score=(100, 90), status: int | None = 3) -> dict:
    home, away = (
        {"teamName": name, "score": points}
        for name, points in zip(("Ash Owls", "Elm Bees"), score)
    )
    return {"gameId": game_id, "gameStatus": status, "homeTeam": home, "awayTeam": away}


def api_response(fetch_id: int, payload: str | None, day: int = 1, **overrides) -> dict:
    return {
        "fetch_id": fetch_id,
        "run_date": june(day).date(),
        "fetched_at": june(day),
        "payload": payload,
        **overrides,
    }


def scoreboard(fetch_id: int, *games: dict, **overrides) -> dict:
    return api_response(
        fetch_id, json.dumps({"scoreboard": {"games": games}}), **overrides
    )


def news(fetch_id: int, *articles: dict, **overrides) -> dict:
    return api_response(fetch_id, json.dumps({"articles": articles}), **overrides)


def article(article_id: int, title: str | None = "Hoops tonight", **overrides) -> dict:
    defaults = {"lang": "en", "published_at": june(21), "indexed_at": june(21)}
    return {
        "article_id": article_id,
        "title": title,
        "url": f"https://news.example/{article_id}",
        **defaults,
        **overrides,
    }


def upload(
    file_id: int, feed: str, body: str, desk: str = "desk", day: int = 1
) -> dict:
    return {
        "file_id": file_id,
        "feed": feed,
        "object_key": f"{desk}/{feed}",
        "landed_at": june(day),
        "body": body,
    }


def csv_line(player_id: object = 1, player: str = "Al Ames", pts: object = 0) -> str:
    return ",".join(map(str, [player_id, player, "AAA", *[1] * 16, pts]))


def csv_body(*lines: str) -> str:
    return "".join(f"{text}\n" for text in (CSV_HEADER, *lines))


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(INPUT_TABLE_SCHEMAS[table_name])
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of input table ``table_name``. Missing columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_TABLE_SCHEMAS[table_name]
    )


def append_input_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append ``rows`` as a new Parquet file to input table ``table_name`` under ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
