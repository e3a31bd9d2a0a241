"""Transform scoreboard entries and snapshots into flattened games, results and per-team rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.latest import latest_per_key
from courtside.schemas import BEST_PLAYER_STATS, SIDES

RESULT_COLUMNS = (
    "game_date",
    "game_status",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
)
FINAL_STATUS = 3

# Maps each output column to its nested field path in a scoreboard entry.
_GAME_PATHS = {
    "game_id": "gameId",
    **{f"{side}_team": f"{side}Team.teamName" for side in SIDES},
    **{f"{side}_score": f"{side}Team.score" for side in SIDES},
    **{
        f"{side}_best_player_{field}": f"gameLeaders.{side}Leaders.{field}"
        for side in SIDES
        for field in ("name", *BEST_PLAYER_STATS)
    },
    "game_status": "gameStatus",
}


def flatten_games(games: DataFrame) -> DataFrame:
    """Flatten the scoreboard ``entry`` struct into the 13 score columns and ``game_status``."""
    select_exprs = (f"entry.{path} AS {name}" for name, path in _GAME_PATHS.items())
    return games.selectExpr("*", *select_exprs).drop("entry")


def get_latest_games(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest snapshot of each game, ignoring null game IDs."""
    valid_snapshots = snapshots.filter(F.isnotnull("game_id")).select(
        "game_id", *columns, "fetched_at"
    )
    return latest_per_key(valid_snapshots, ["game_id"])


def is_decided() -> Column:
    """Return a predicate for games that are final, involve two different teams and have a winner."""
    return (
        (F.col("game_status") == FINAL_STATUS)
        & (F.col("home_team") != F.col("away_team"))
        & (F.col("home_score") != F.col("away_score"))
    )


def get_game_results(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return games that are decided in their latest snapshot, so a correction can change or void a result."""
    return get_latest_games(snapshots, *RESULT_COLUMNS, *columns).filter(is_decided())


def explode_game_sides(results: DataFrame) -> DataFrame:
    """Explode to one row per team, adding ``side``, ``team``, ``opponent``, both scores, ``margin`` and ``won``."""

    def build_side_struct(side: str, opponent_side: str) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            F.col(f"{side}_team").alias("team"),
            F.col(f"{opponent_side}_team").alias("opponent"),
            F.col(f"{side}_score").alias("points_for"),
            F.col(f"{opponent_side}_score").alias("points_against"),
        )

    sides = results.select(
        "*",
        F.inline(
            F.array(
                build_side_struct("home", "away"), build_side_struct("away", "home")
            )
        ),
    )
    margin = F.col("points_for") - F.col("points_against")
    return sides.withColumns({"margin": margin, "won": margin > 0})
