"""Leaderboard reports: leaders by season and statistic, membership comparison and rank changes between uploads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.dates import season_name, season_start_year
from courtside.operators.ranking import rank_from_counts, top_k, top_k_per_group
from courtside.operators.seasons import (
    filter_history,
    filter_season,
    leader_order,
    get_latest_season_stats,
)
from courtside.operators.sequences import apply_lookback_window
from courtside.schemas import COUNTERS
from courtside.session import materialize, materialize_with_metrics
from courtside.settings import DEFAULT_SCOPE, LeaderboardScope
from courtside.sources.uploads import get_accepted_records, check_uploads


def get_current_top_scorers(
    seasons: DataFrame, scope: LeaderboardScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the latest record for each of the season's top scorers, with ``player``, ``pts`` and ``position``."""
    season_stats = get_latest_season_stats(
        filter_season(seasons, scope.season), "player", "pts"
    ).drop("season")
    return top_k(season_stats, leader_order(), scope.season_list_length)


def all_time_leaders_by_season(
    seasons: DataFrame, scope: LeaderboardScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each season's top scorers who were on the career leaderboard at the start of that season."""
    seasons_in_scope = seasons.filter(F.col("season") >= season_name(scope.first_year))
    with_points = get_latest_season_stats(seasons_in_scope, "pts").filter(
        F.isnotnull("pts")
    )
    season_stats, metrics = materialize_with_metrics(
        with_points.withColumn("year", season_start_year(F.col("season"))),
        last_year=F.max("year"),
    )
    season_leaders = top_k_per_group(
        season_stats,
        ["year"],
        leader_order(),
        scope.season_list_length,
        "season_position",
    )

    # A career total is valid from the year after a season through the player's next season. Only the top k
    # totals per validity interval can reach a leaderboard, so prune to those before exploding by year.
    career_window = Window.partitionBy("player_id").orderBy("year")
    totals = season_stats.select(
        "player_id",
        F.sum("pts").over(career_window).alias("career_pts"),
        (F.col("year") + 1).alias("from_year"),
        F.lead("year", default=metrics["last_year"])
        .over(career_window)
        .alias("to_year"),
    ).filter(F.col("from_year") <= F.col("to_year"))
    order = leader_order("career_pts")
    k = scope.career_list_length
    candidates = top_k_per_group(totals, ["from_year", "to_year"], order, k).select(
        "player_id",
        "career_pts",
        F.explode(F.sequence("from_year", "to_year")).alias("year"),
    )
    career_leaders = top_k_per_group(candidates, ["year"], order, k, "career_position")

    return season_leaders.join(career_leaders, ["year", "player_id"]).select(
        "season",
        "player_id",
        F.col("season_position").cast("bigint"),
        F.col("pts").alias("season_pts"),
        F.col("career_position").cast("bigint"),
        "career_pts",
    )


def _positions(members: DataFrame, players: DataFrame, points_col: str) -> DataFrame:
    """Compute each member's position among all ``players`` by counting the players ranked ahead.

    ``members`` must be small enough to broadcast.
    """
    counts = players.filter(F.isnotnull(points_col)).groupBy(points_col).count()
    ranks = counts.select(points_col, rank_from_counts([], points_col).alias("rank"))
    ranked_members = members.select(
        F.col("player_id").alias("member"), points_col
    ).join(ranks, points_col)
    wins_tiebreak = F.col("player_id").cast("string") < F.col("member").cast("string")
    tied_players = players.join(F.broadcast(ranked_members), points_col)
    return tied_players.groupBy("member").agg(F.min("rank") + F.count_if(wins_tiebreak))


def compare_leaderboard_membership(
    seasons: DataFrame, scope: LeaderboardScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each player on the career or season leaderboard with both positions and a membership status."""
    history = filter_history(seasons, scope.first_year, scope.last_year)
    current = filter_season(seasons, scope.season)
    points = F.zeroifnull("pts")
    players = materialize(
        get_latest_season_stats(history, "pts")
        .select("player_id", points.alias("career_pts"))
        .unionByName(
            get_latest_season_stats(current, "pts").select(
                "player_id", points.alias("season_pts")
            ),
            True,
        )
        .groupBy("player_id")
        .agg(
            F.sum("career_pts").alias("career_pts"),
            F.sum("season_pts").alias("season_pts"),
        )
    )
    career_leaders, season_leaders = (
        players.filter(F.isnotnull(points_col))
        .orderBy(*leader_order(points_col))
        .limit(k)
        for points_col, k in (
            ("career_pts", scope.career_list_length),
            ("season_pts", scope.season_list_length),
        )
    )
    with_positions = members = materialize(
        career_leaders.union(season_leaders).distinct()
    )
    for name in ("career", "season"):
        positions = _positions(members, players, f"{name}_pts").toDF(
            "player_id", f"{name}_position"
        )
        with_positions = with_positions.join(
            F.broadcast(positions), "player_id", "left"
        )

    is_career_leader = F.col("career_position") <= scope.career_list_length
    is_season_leader = F.col("season_position") <= scope.season_list_length
    status = (
        F.when(is_career_leader & is_season_leader, "both")
        .when(is_season_leader & F.isnull("career_pts"), "newcomer")
        .when(is_season_leader, "season_only")
        .when(F.isnull("season_pts"), "inactive")
        .otherwise("career_only")
    )
    return with_positions.select(
        "player_id",
        "career_pts",
        "career_position",
        "season_pts",
        "season_position",
        status.alias("status"),
    )


def category_leaders(
    seasons: DataFrame, stats: Sequence[str] = COUNTERS, k: int = 10
) -> DataFrame:
    """Return the top ``k`` players per season for each statistic in ``stats``."""
    season_stats = materialize(get_latest_season_stats(seasons, "player", *stats))
    group_cols = ["season", "stat"]

    # Hash each season's players into buckets. At least k players reach the k-th largest bucket maximum,
    # so it is a lower bound for the top k and prunes most rows before the sort.
    bucket = F.pmod(F.hash("player_id"), 4 * k)
    lower_bounds = (
        season_stats.groupBy("season", bucket)
        .agg(*(F.expr(f"max({stat}) AS {stat}") for stat in stats))
        .groupBy("season")
        .agg(
            *(
                F.expr(
                    f"get(sort_array(collect_list({stat}), false), {k - 1}) AS {stat}_floor"
                )
                for stat in stats
            )
        )
    )
    # Safe to broadcast: the lower bounds have one row per season.
    candidates = (
        season_stats.join(F.broadcast(lower_bounds), "season")
        .filter(
            " OR ".join(f"{stat} >= coalesce({stat}_floor, {stat})" for stat in stats)
        )
        .unpivot(["season", "player_id", "player"], list(stats), "stat", "stat_value")
        .filter(F.isnotnull("stat_value"))
    )
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(F.desc("stat_value")))
    return top_k_per_group(
        candidates, group_cols, leader_order("stat_value"), k
    ).select(
        *group_cols,
        "position",
        "player_id",
        "player",
        "stat_value",
        rank.cast("bigint").alias("stat_rank"),
    )


def compute_rank_changes(uploads: DataFrame) -> DataFrame:
    """Classify each player's rank change between consecutive accepted top-100 uploads of the same ``object_key``."""
    accepted = get_accepted_records(
        check_uploads(uploads, ("top_100",)), "top_100", "object_key", "landed_at"
    )
    ranks = materialize(
        accepted.select(
            "object_key",
            "landed_at",
            "file_id",
            "record_no",
            "player_id",
            "season_rank",
        )
    )
    upload_pairs = apply_lookback_window(
        ranks.filter(F.col("record_no") == 1).select(
            "object_key", "landed_at", "file_id"
        ),
        "object_key",
        ["landed_at", "file_id"],
        lambda window: {"previous_file_id": F.lag("file_id").over(window)},
    ).filter(F.isnotnull("previous_file_id"))

    both_versions = upload_pairs.withColumn(
        "listed_in", F.explode(F.array("file_id", "previous_file_id"))
    )
    players = ranks.select(
        F.col("file_id").alias("listed_in"), "player_id", "season_rank"
    )
    in_new_upload = F.col("listed_in") == F.col("file_id")
    comparison = (
        both_versions.join(players.filter(F.isnotnull("player_id")), "listed_in")
        .groupBy("file_id", "player_id", "object_key", "previous_file_id")
        .agg(
            F.min(F.when(~in_new_upload, F.col("season_rank"))).alias("old_rank"),
            F.min(F.when(in_new_upload, F.col("season_rank"))).alias("new_rank"),
            F.bool_and(in_new_upload).alias("entered"),
            F.bool_and(~in_new_upload).alias("left"),
        )
    )
    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    move = (
        F.when(F.col("entered"), "entered")
        .when(F.col("left"), "left")
        .when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .when(new_rank == old_rank, "same")
        .otherwise("unknown")
    )
    return comparison.withColumn("move", move).drop("entered", "left")
