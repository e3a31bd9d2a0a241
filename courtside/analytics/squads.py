"""Squad reports. A squad is the set of players on the same team in the same season."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.text import null_if_token, null_tokens
from courtside.operators.careers import top_careers
from courtside.operators.joins import (
    apply_join_hint,
    join_group_summary,
    prefiltered_join,
    total_bytes,
)
from courtside.operators.ranking import rank_from_counts
from courtside.operators.seasons import get_latest_season_stats
from courtside.session import materialize, materialize_with_metrics

UNKNOWN_TEAM = "unknown"
ROLLUP_ALL_LABEL = "*"


def team_season_rollup(seasons: DataFrame) -> DataFrame:
    """Aggregate player counts, scoring and shooting by team and season, by team, by season and overall."""
    stats = ("pts", "reb", "ast", "fgm", "fga", "fg3m", "fg3a")
    stats_df = null_tokens(
        get_latest_season_stats(seasons, "team", *stats), ["team"]
    ).fillna(UNKNOWN_TEAM, ["team"])

    # Counting a player only in their first season, overall and per team, makes the distinct counts
    # additive. All four grains can then be rolled up from the finest grain instead of from every input row.
    def is_first_season(*extra_keys: str):
        return (
            F.row_number().over(
                Window.partitionBy("player_id", *extra_keys).orderBy("season")
            )
            == 1
        )

    sum_exprs = [F.sum(stat).alias(stat) for stat in stats]
    squads = (
        stats_df.withColumn("debut", is_first_season())
        .withColumn("club_debut", is_first_season("team"))
        .groupBy("team", "season")
        .agg(
            F.count("*").alias("lines"),
            F.count_if("debut").alias("debuts"),
            F.count_if("club_debut").alias("club_debuts"),
            *sum_exprs,
        )
    )
    by_team = F.grouping("team") == 0
    by_season = F.grouping("season") == 0
    grain = (
        F.when(by_team & by_season, "team_season")
        .when(by_team, "team")
        .when(by_season, "season")
    )
    player_count = (
        F.when(by_season, F.sum("lines"))
        .when(by_team, F.sum("club_debuts"))
        .otherwise(F.sum("debuts"))
    )
    cube = squads.cube("team", "season").agg(
        grain.otherwise("all").alias("grain"), player_count.alias("players"), *sum_exprs
    )
    return cube.fillna(ROLLUP_ALL_LABEL, ["team", "season"]).select(
        *("grain", "team", "season", "players", "pts", "reb", "ast"),
        F.try_divide("fgm", "fga").alias("fg_percent"),
        F.try_divide("fg3m", "fg3a").alias("fg3_percent"),
        F.try_divide("fg3a", "fga").alias("three_share"),
    )


def compute_scoring_shares(seasons: DataFrame) -> DataFrame:
    """Compute each player's share of their squad's points, their rank in the squad, and its top scorer.

    The windows run over one row per distinct points total, so no task has to hold every row of a large squad.
    """
    squad_keys = ["season", "team"]
    stats_df = materialize(
        null_tokens(get_latest_season_stats(seasons, "team", "pts"), ["team"]).dropna()
    )
    points_counts = stats_df.groupBy(*squad_keys, "pts").agg(
        F.count("*").alias("count"),
        F.min(F.col("player_id").cast("string")).alias("first_id"),
    )
    squad_window = (
        Window.partitionBy(*squad_keys)
        .orderBy(F.desc("pts"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranks = points_counts.select(
        *squad_keys,
        "pts",
        "count",
        F.sum(F.col("pts") * F.col("count")).over(squad_window).alias("team_pts"),
        rank_from_counts(squad_keys, "pts").alias("squad_rank"),
        F.first("first_id").over(squad_window).cast("bigint").alias("top_scorer_id"),
    )
    share = F.try_divide("pts", "team_pts").alias("pts_share")
    return join_group_summary(stats_df, ranks, [*squad_keys, "pts"]).select(
        "player_id",
        *squad_keys,
        "pts",
        "team_pts",
        share,
        "squad_rank",
        "top_scorer_id",
    )


def teammate_separation(seasons: DataFrame) -> DataFrame:
    """Compute each player's distance to the all-time top scorer in the teammate graph, or null if unreachable.

    The breadth-first search traverses the bipartite player-squad graph, so its cost scales with the number of
    player-season rows rather than teammate pairs. Visited players are excluded from later iterations.
    """
    squad_key = F.concat("season", null_if_token(F.col("team"))).alias("squad")
    players = materialize(
        get_latest_season_stats(seasons, "team", "pts")
        .groupBy("player_id")
        .agg(F.sum("pts").alias("pts"), F.collect_list(squad_key).alias("squads"))
    )
    origin = top_careers(players, 1).first()
    origin_id = F.lit(origin.player_id if origin else None).cast("bigint")

    frontier = players.filter(F.col("player_id") == origin_id)
    unvisited = players.filter(F.col("player_id") != origin_id)
    levels = [frontier.select("player_id", F.lit(0).alias("separation"))]
    for depth in count(1):
        squads = frontier.select(F.explode("squads").alias("squad")).distinct()
        memberships = unvisited.select("player_id", F.explode("squads").alias("squad"))
        teammates = (
            prefiltered_join(memberships, squads, ["squad"], "left_semi")
            .select("player_id")
            .distinct()
        )
        teammates, metrics = materialize_with_metrics(
            teammates, size=total_bytes(teammates)
        )
        if not metrics["size"]:
            break
        levels.append(teammates.withColumn("separation", F.lit(depth)))
        newly_visited = apply_join_hint(teammates, metrics["size"])
        frontier = unvisited.join(newly_visited, "player_id", "left_semi")
        unvisited = materialize(unvisited.join(newly_visited, "player_id", "left_anti"))

    levels.append(unvisited.select("player_id", F.lit(None).cast("int")))
    return reduce(DataFrame.union, levels).select(
        "player_id", origin_id.alias("origin_id"), "separation"
    )
