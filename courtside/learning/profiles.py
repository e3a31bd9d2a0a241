"""Career profiles for similarity search and player archetype clustering."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.learning.clustering import fit_clusters
from courtside.operators.neighbours import nearest_neighbours
from courtside.operators.seasons import get_latest_season_stats
from courtside.session import materialize_with_metrics

PROFILE_STATS = ["pts", "reb", "ast", "stl", "blk"]
FULL_SEASON_GAMES = 82


def build_career_profiles(
    seasons: DataFrame, min_games: int = FULL_SEASON_GAMES
) -> DataFrame:
    """Return ``gp`` and z-scores of five career per-game rates among players with at least ``min_games`` games."""
    season_stats = (
        get_latest_season_stats(seasons, "gp", *PROFILE_STATS)
        .dropna()
        .filter(F.col("gp") > 0)
    )
    rates = ((F.sum(stat) / F.sum("gp")).alias(stat) for stat in PROFILE_STATS)
    careers = (
        season_stats.groupBy("player_id")
        .agg(F.sum("gp").alias("gp"), *rates)
        .filter(F.col("gp") >= min_games)
    )
    moments = {
        stat: F.when(
            F.max(stat) > F.min(stat), F.array(F.avg(stat), F.stddev_pop(stat))
        )
        for stat in PROFILE_STATS
    }
    careers, metrics = materialize_with_metrics(careers, **moments)
    z_scores = {
        stat: (F.col(stat) - mean_std[0]) / mean_std[1] if mean_std else F.lit(0.0)
        for stat, mean_std in metrics.items()
    }
    return careers.withColumns(z_scores)


def similar_careers(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find each player's exact ``k`` nearest neighbours by career profile, excluding the player."""
    neighbours = nearest_neighbours(profiles, "player_id", PROFILE_STATS, k)
    return neighbours.withColumnRenamed("neighbour", "similar_id")


def cluster_archetypes(profiles: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Cluster players into ``k`` archetypes using k-means on their profiles."""
    points = profiles.select(
        "player_id", "gp", array_to_vector(F.array(*PROFILE_STATS)).alias("features")
    )
    clustered = fit_clusters(points, "player_id", k, seed).assign(points)
    return clustered.select("player_id", "gp", F.col("cluster").alias("archetype"))
