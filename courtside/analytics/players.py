"""Player-level reports across seasons.

Windows partitioned by player are safe at any scale because their input has one row per player and season.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtside.functions.dates import season_start_year
from courtside.functions.text import null_tokens
from courtside.operators.careers import (
    aggregate_player_teams,
    earliest_player_name,
    format_team_list,
    teams_in_season_order,
)
from courtside.operators.charts import ppg_histogram
from courtside.operators.ranking import rank_within_group
from courtside.operators.seasons import get_scoring_stats, get_latest_season_stats
from courtside.session import materialize
from courtside.settings import CURRENT_SEASON, PLAYOFFS, REGULAR_SEASON

MILESTONE_POINTS = 5000
PERCENTILES = (10, 25, 50, 75, 90, 99)


def _career_window() -> WindowSpec:
    return Window.partitionBy("player_id").orderBy("season")


def compare_career_variants(history: DataFrame) -> DataFrame:
    """Return players whose name or team list differs between the ELT and ETL career variants."""
    player_teams = aggregate_player_teams(
        null_tokens(history.filter(F.isnotnull("player_id")))
    )
    variants = player_teams.groupBy("player_id").agg(
        F.min("least_name").alias("elt_player"),
        earliest_player_name().alias("etl_player"),
        format_team_list(F.collect_list("team")).alias("elt_team"),
        teams_in_season_order().alias("etl_team"),
    )
    comparison = variants.withColumns(
        {
            "name_differs": ~F.col("elt_player").eqNullSafe(F.col("etl_player")),
            "team_differs": F.col("elt_team") != F.col("etl_team"),
        }
    )
    return comparison.filter(F.col("name_differs") | F.col("team_differs"))


def compute_team_stints(
    seasons: DataFrame, current_season: str = CURRENT_SEASON
) -> DataFrame:
    """Group each player's consecutive seasons with a team into stints. A gap or team change starts a new stint."""
    season_stats = null_tokens(
        get_latest_season_stats(seasons, "team", "pts"), ["team"]
    ).filter(F.isnotnull("team"))
    year = season_start_year(F.col("season"))
    is_same_stint = (F.col("previous_team") == F.col("team")) & (
        F.col("previous_year") == year - 1
    )
    with_stint_no = season_stats.withColumns(
        {
            "previous_team": F.lag("team").over(_career_window()),
            "previous_year": F.lag(year).over(_career_window()),
        }
    ).withColumn(
        "stint_no",
        F.sum(F.when(is_same_stint, 0).otherwise(1)).over(_career_window()).cast("int"),
    )
    return with_stint_no.groupBy("player_id", "stint_no", "team").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count("*").alias("seasons"),
        F.sum("pts").alias("pts"),
        F.min_by("previous_team", "season").alias("previous_team"),
        (F.max("season") == current_season).alias("is_current"),
    )


def compute_running_totals(
    seasons: DataFrame, milestone_points: int = MILESTONE_POINTS
) -> DataFrame:
    """Compute running career totals per player and season, with personal bests and newly reached milestones."""
    stats = ["gp", "pts", "reb", "ast"]
    cumulative_window = _career_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = _career_window().rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        get_latest_season_stats(seasons, *stats)
        .fillna(0, stats)
        .select(
            "player_id",
            "season",
            F.row_number().over(_career_window()).alias("season_no"),
            *(
                F.sum(stat).over(cumulative_window).alias(f"career_{stat}")
                for stat in stats
            ),
            (F.col("pts") > F.max("pts").over(preceding_window)).alias("beats_earlier"),
            F.zeroifnull(F.sum("pts").over(preceding_window)).alias("earlier_pts"),
        )
    )
    milestone = F.col("career_pts") - F.pmod("career_pts", milestone_points)
    return totals.withColumns(
        {
            "career_ppg": F.try_divide("career_pts", "career_gp"),
            "personal_best": F.coalesce("beats_earlier", F.lit(True)),
            "milestone": F.when(
                (milestone > 0) & (milestone > F.col("earlier_pts")), milestone
            ),
        }
    ).drop("beats_earlier", "earlier_pts")


def compute_scoring_changes(seasons: DataFrame) -> DataFrame:
    """Compute each player's scoring change between consecutive seasons, ranked within the season by points gained."""
    previous = F.lag(F.struct("season", "team", "pts", "ppg")).over(_career_window())
    changes = (
        get_scoring_stats(seasons, "team")
        .withColumn("previous", previous)
        .filter(
            season_start_year(F.col("previous.season")) + 1
            == season_start_year(F.col("season"))
        )
        .select(
            "player_id",
            "season",
            "ppg",
            F.col("previous.ppg").alias("previous_ppg"),
            (F.col("ppg") - F.col("previous.ppg")).alias("ppg_change"),
            (F.col("pts") - F.col("previous.pts")).alias("pts_change"),
            (F.col("team") != F.col("previous.team")).alias("changed_team"),
        )
    )
    return rank_within_group(
        materialize(changes), ["season"], {"improvement_rank": "pts_change"}
    )


def compute_era_adjusted_points(history: DataFrame) -> DataFrame:
    """Compute career points with each season normalized to the overall average points per game."""
    season_stats = get_scoring_stats(history).filter(F.col("pts") >= 0)
    season_totals = season_stats.groupBy("season").agg(
        F.sum("pts").alias("pts"), F.sum("gp").alias("gp")
    )
    global_window = Window.partitionBy()
    baseline_ppg = F.sum("pts").over(global_window) / F.sum("gp").over(global_window)
    factor = F.zeroifnull(F.try_divide(baseline_ppg, F.col("pts") / F.col("gp")))
    # Safe to broadcast: one row per season.
    factors = F.broadcast(season_totals.select("season", factor.alias("factor")))

    adjusted_pts = F.sum(F.col("pts") * F.col("factor"))
    return (
        season_stats.join(factors, "season")
        .groupBy("player_id")
        .agg(
            F.count("*").alias("seasons"),
            F.sum("pts").alias("pts"),
            adjusted_pts.alias("adjusted_pts"),
            (adjusted_pts / F.sum("gp")).alias("adjusted_ppg"),
        )
    )


def compare_playoff_scoring(seasons: DataFrame) -> DataFrame:
    """Compare each player's playoff and regular-season scoring over the seasons in which they played both."""
    phases = {"regular": REGULAR_SEASON, "playoff": PLAYOFFS}
    latest_stat_exprs = {
        f"{phase}_{stat}": F.max_by(
            stat, F.when(F.col("season_type") == season_type, F.col("fetched_at"))
        )
        for phase, season_type in phases.items()
        for stat in ("gp", "pts")
    }
    pivoted = (
        seasons.filter(
            F.isnotnull("player_id") & F.col("season_type").isin(*phases.values())
        )
        .groupBy("player_id", "season")
        .agg(*(expr.alias(name) for name, expr in latest_stat_exprs.items()))
        .dropna()
        .filter((F.col("regular_gp") > 0) & (F.col("playoff_gp") > 0))
    )
    return (
        pivoted.groupBy("player_id")
        .agg(
            F.count("*").alias("seasons"),
            *(F.sum(name).alias(name) for name in latest_stat_exprs),
        )
        .withColumns(
            {
                f"{phase}_ppg": F.try_divide(f"{phase}_pts", f"{phase}_gp")
                for phase in phases
            }
        )
        .withColumn("playoff_lift", F.try_divide("playoff_ppg", "regular_ppg"))
    )


def compute_ppg_histograms(seasons: DataFrame, bins: int = 10) -> DataFrame:
    """Compute a points-per-game histogram over all players for each season."""
    season_stats = get_latest_season_stats(seasons, "gp", "pts").withColumn(
        "ppg", F.try_divide("pts", "gp")
    )
    return ppg_histogram(season_stats, bins=bins, per_season=True)


def compute_ppg_quantiles(
    seasons: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Compute approximate points-per-game percentiles per season and overall (labeled ``all``).

    The relative rank error is about 1/``accuracy``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        get_scoring_stats(seasons)
        .rollup("season")
        .agg(
            F.count("*").alias("line_count"),
            F.percentile_approx("ppg", probabilities, accuracy).alias("ppg"),
        )
        .withColumn("pct", F.lit(list(percentiles)))
    )
    exploded = quantiles.select(
        "season", "line_count", F.inline(F.arrays_zip("pct", "ppg"))
    )
    return exploded.select("season", "pct", "line_count", "ppg").fillna(
        "all", ["season"]
    )
