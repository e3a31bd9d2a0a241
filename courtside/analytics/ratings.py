"""Opponent-adjusted team ratings. Both algorithms iterate over games aggregated by team and opponent."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.dates import season_of
from courtside.operators.games import get_game_results, explode_game_sides
from courtside.operators.joins import apply_join_hint, total_bytes
from courtside.session import (
    reset_plan_statistics,
    materialize,
    materialize_with_metrics,
    new_work_dir,
)

# Regularization prior: each team gets this many zero-margin games against an opponent with this rating.
PRIOR_GAMES = 10
PRIOR_RATING = 100.0

ELO_INITIAL_RATING = 1500.0
ELO_SCALE = 400.0
ELO_MONTHLY_K_FACTOR = 100.0


def compute_strength_ratings(
    snapshots: DataFrame, tolerance: float = 0.0009
) -> DataFrame:
    """Rate each team per season as its mean margin plus its opponents' mean rating, including the prior.

    These equations form a symmetric, diagonally dominant linear system. The conjugate gradient method solves it
    in a few iterations, where fixed-point iteration needs dozens. Each iteration costs one join and one
    aggregation. The loop stops once the residuals bound every rating's relative error by ``tolerance``.
    """
    team_keys = ["season", "team"]
    matchups = materialize(
        explode_game_sides(get_game_results(snapshots))
        .groupBy(season_of(F.col("game_date")).alias("season"), "team", "opponent")
        .agg(F.count("*").alias("meetings"), F.sum("margin").alias("margin"))
    )
    # "offset" is the current rating minus the prior, "heading" is the search direction, and "effect" is
    # the system matrix multiplied by that direction.
    state = matchups.groupBy(*team_keys).agg(
        F.sum("meetings").alias("games"),
        F.sum("margin").alias("margin"),
        F.sum("margin").cast("double").alias("residual"),
        *(F.lit(0.0).alias(name) for name in ("offset", "heading", "effect")),
    )
    state, size_metrics = materialize_with_metrics(state, size=total_bytes(state))
    size_bytes = size_metrics["size"]
    state_columns = state.columns[len(team_keys) :]

    preconditioned_residual = F.col("residual") / (F.col("games") + PRIOR_GAMES)
    residual_matvec = F.col("residual") - F.col("from_opponents")
    sum_exprs = [F.sum(name).alias(name) for name in (*state_columns, "from_opponents")]
    metric_exprs = {
        "energy": F.sum(F.col("residual") * preconditioned_residual),
        "curvature": F.sum(residual_matvec * preconditioned_residual),
        "error": F.zeroifnull(F.max(F.abs("residual"))) / PRIOR_GAMES,
        "smallest": F.zeroifnull(F.min(F.abs(F.col("offset") + PRIOR_RATING))),
    }
    previous_rho = alpha = None
    while True:
        residuals = apply_join_hint(
            state.select(*team_keys, preconditioned_residual.alias("nudge")), size_bytes
        )
        contributions = matchups.join(residuals, team_keys).selectExpr(
            "season", "opponent AS team", "meetings * nudge AS from_opponents"
        )
        aggregated = (
            state.unionByName(contributions, allowMissingColumns=True)
            .groupBy(*team_keys)
            .agg(*sum_exprs)
        )
        state, metrics = materialize_with_metrics(aggregated, **metric_exprs)
        if metrics["error"] <= max(tolerance * metrics["smallest"], 1e-9):
            break

        # The Chronopoulos-Gear variant computes both coefficients from a single aggregation pass.
        beta = metrics["energy"] / previous_rho if previous_rho else 0.0
        alpha = metrics["energy"] / (
            metrics["curvature"] - (beta * metrics["energy"] / alpha if alpha else 0.0)
        )
        previous_rho = metrics["energy"]
        direction = preconditioned_residual + beta * F.col("heading")
        matvec = residual_matvec + beta * F.col("effect")
        state = state.withColumns(
            {
                "offset": F.col("offset") + alpha * direction,
                "residual": F.col("residual") - alpha * matvec,
                "heading": direction,
                "effect": matvec,
            }
        ).drop("from_opponents")

    mean_margin = (F.col("margin") / F.col("games")).alias("mean_margin")
    return state.select(
        *team_keys,
        "games",
        mean_margin,
        (F.col("offset") + PRIOR_RATING).alias("rating"),
    )


def compute_elo_ratings(snapshots: DataFrame) -> DataFrame:
    """Compute each team's Elo rating at the end of every month in which it played.

    All games in a month use the ratings from the start of that month, so each month is one distributed step
    that reads only its own partition.
    """
    spark = snapshots.sparkSession
    matchups = (
        explode_game_sides(get_game_results(snapshots))
        .groupBy(F.trunc("game_date", "month").alias("month_start"), "team", "opponent")
        .agg(F.count("*").alias("games"), F.count_if("won").alias("wins"))
    )
    work_dir = new_work_dir(spark, "elo")
    matchups.write.partitionBy("month_start").parquet(work_dir)
    matchups = spark.read.schema(matchups.schema).parquet(work_dir)

    team_elo, opponent_elo = (
        F.coalesce(name, F.lit(ELO_INITIAL_RATING))
        for name in ("rating", "opponent_rating")
    )
    expected_wins = F.col("games") / (
        1 + F.pow(10.0, (opponent_elo - team_elo) / ELO_SCALE)
    )
    wins_above_expected = (F.col("wins") - expected_wins).alias("surplus")
    rating_delta = F.zeroifnull(
        ELO_MONTHLY_K_FACTOR * F.sum("surplus") / F.sum("games")
    )
    month_end_aggs = [
        F.max("month_start").alias("month_start"),
        F.sum("games").alias("games"),
        (F.coalesce(F.max("rating"), F.lit(ELO_INITIAL_RATING)) + rating_delta).alias(
            "rating"
        ),
    ]

    monthly_dfs = [
        matchups.select(
            "team", "month_start", "games", F.lit(ELO_INITIAL_RATING).alias("rating")
        ).limit(0)
    ]
    size_bytes = 0
    for (month,) in sorted(matchups.select("month_start").distinct().collect()):
        ratings = reset_plan_statistics(monthly_dfs[-1].select("team", "rating"))
        lookup = apply_join_hint(ratings, size_bytes)
        outcomes = (
            matchups.filter(F.col("month_start") == month)
            .join(lookup, "team", "left")
            .join(lookup.toDF("opponent", "opponent_rating"), "opponent", "left")
            .select("team", "month_start", "games", wins_above_expected)
        )
        # The union carries forward the ratings of teams that did not play, with a null game count.
        updated = (
            ratings.unionByName(outcomes, allowMissingColumns=True)
            .groupBy("team")
            .agg(*month_end_aggs)
        )
        updated, metrics = materialize_with_metrics(updated, size=total_bytes(ratings))
        monthly_dfs.append(updated)
        size_bytes = metrics["size"]
    return reduce(DataFrame.union, monthly_dfs).filter(F.isnotnull("games"))
