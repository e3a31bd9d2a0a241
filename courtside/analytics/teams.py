"""Team reports built from the final results in the game snapshots."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from courtside.functions.dates import season_of
from courtside.operators.games import get_game_results, explode_game_sides
from courtside.operators.ranking import rank_within_group
from courtside.operators.sequences import SEQUENCE_COLUMN, apply_lookback_window
from courtside.schemas import BEST_PLAYER_STATS, SIDES
from courtside.session import materialize

FORM_GAMES = 10
DOUBLE_FIGURES = 10


def standings(snapshots: DataFrame) -> DataFrame:
    """Return each team's win-loss record per season, ranked by wins."""
    won = F.col("won")
    records = (
        explode_game_sides(get_game_results(snapshots))
        .groupBy(season_of(F.col("game_date")).alias("season"), "team")
        .agg(
            F.count("*").alias("games"),
            F.count_if(won).alias("wins"),
            F.count_if(~won).alias("losses"),
            F.count_if(won & (F.col("side") == "home")).alias("home_wins"),
            F.sum("points_for").alias("points_for"),
            F.sum("points_against").alias("points_against"),
        )
        .withColumn("win_share", F.col("wins") / F.col("games"))
    )
    return rank_within_group(materialize(records), ["season"], {"wins_rank": "wins"})


def head_to_head(snapshots: DataFrame) -> DataFrame:
    """Return the head-to-head record and latest result per matchup. ``team_a`` is the name that sorts first."""
    matchups = explode_game_sides(get_game_results(snapshots)).filter(
        F.col("team") < F.col("opponent")
    )
    latest_game = F.max(F.struct("game_date", "game_id", "won"))
    return matchups.groupBy(
        F.col("team").alias("team_a"), F.col("opponent").alias("team_b")
    ).agg(
        F.count("*").alias("games"),
        F.count_if("won").alias("wins_a"),
        F.count_if(~F.col("won")).alias("wins_b"),
        F.sum("points_for").alias("points_a"),
        F.sum("points_against").alias("points_b"),
        F.max(F.abs("margin")).alias("widest_margin"),
        latest_game["game_date"].alias("last_game_date"),
        F.when(latest_game["won"], F.col("team"))
        .otherwise(F.col("opponent"))
        .alias("last_winner"),
    )


def form(snapshots: DataFrame) -> DataFrame:
    """Return the streak (negative for losses), rolling ten-game stats and rest days for each team and game."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - FORM_GAMES, 0)
        return {
            "streak_start": F.when(
                ~F.lag("won").over(window).eqNullSafe(F.col("won")),
                F.col(SEQUENCE_COLUMN),
            ),
            "last10_wins": F.count_if("won").over(rolling_window),
            "last10_margin": F.avg("margin").over(rolling_window),
            "rest_days": F.datediff("game_date", F.lag("game_date").over(window)),
        }

    sides = explode_game_sides(get_game_results(snapshots)).select(
        "team", "game_id", "game_date", "margin", "won"
    )
    form_df = apply_lookback_window(
        sides,
        "team",
        ["game_date", "game_id"],
        build_window_columns,
        reach=FORM_GAMES - 1,
        carry=["streak_start"],
    )
    streak_length = F.col(SEQUENCE_COLUMN) - F.col("streak_start") + 1
    streak = (
        F.when(F.col("won"), streak_length).otherwise(-streak_length).alias("streak")
    )
    return form_df.select(
        "team",
        "game_id",
        "game_date",
        "margin",
        streak,
        "last10_wins",
        "last10_margin",
        "rest_days",
    )


def best_player_tally(snapshots: DataFrame) -> DataFrame:
    """Aggregate best-player appearances by team and player name, with wins, stat totals and triple-doubles."""
    fields = ("name", *BEST_PLAYER_STATS)
    results = get_game_results(
        snapshots,
        *(f"{side}_best_player_{field}" for side in SIDES for field in fields),
    )
    side_exprs = (
        f"if(side = 'home', home_best_player_{field}, away_best_player_{field}) AS {field}"
        for field in fields
    )
    appearances = (
        explode_game_sides(results)
        .selectExpr("team", "won", *side_exprs)
        .filter(F.col("name") != "")
    )
    has_10_points, has_10_rebounds, has_10_assists = (
        F.col(stat) >= DOUBLE_FIGURES for stat in BEST_PLAYER_STATS
    )
    return appearances.groupBy("team", F.col("name").alias("player")).agg(
        F.count("*").alias("games"),
        F.count_if("won").alias("wins"),
        *(F.sum(stat).alias(stat) for stat in BEST_PLAYER_STATS),
        F.max("points").alias("best_points"),
        F.count_if(has_10_points & has_10_rebounds & has_10_assists).alias(
            "triple_doubles"
        ),
    )
