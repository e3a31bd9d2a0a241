"""Incremental aggregation of standings and career points, with support for corrections.

A correction retracts the previous row's contribution and adds its own, so the cost of a batch scales
with the rows it changes instead of requiring a full recomputation.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.dates import season_of
from courtside.operators.games import RESULT_COLUMNS, explode_game_sides, is_decided
from courtside.operators.latest import latest_per_key
from courtside.operators.ranking import top_k
from courtside.operators.seasons import filter_history, leader_order
from courtside.settings import DEFAULT_SCOPE, LeaderboardScope
from courtside.sources.folders import VersionedFolder
from courtside.sources.keyed import CHANGED_IN, KeyedTable, is_newer, stored, merge_sum
from courtside.streaming.runner import drain


@dataclass(frozen=True)
class RunningTotals:
    """Maintains running sums in ``totals`` over the most recently fetched row per key, stored in ``latest``.

    ``contributions`` maps rows to the key columns of ``totals`` and non-null measures, preserving ``sign``.
    """

    latest: KeyedTable
    totals: KeyedTable
    contributions: Callable[[DataFrame], DataFrame]

    def apply(self, rows: DataFrame, batch: str) -> DataFrame:
        """Upsert a micro-batch and return the affected totals.

        Replaying the last batch is idempotent and returns the same result, even after a partial failure.
        """
        row_struct = F.struct(*rows.columns)
        latest_df = latest_per_key(rows, self.latest.keys).withColumn(
            "replaced", F.when(F.lit(False), row_struct)
        )
        # Store each row's previous version so the batch's delta can be derived from the table, even on replay.
        old_row = F.struct(*(stored(name).alias(name) for name in rows.columns))
        merged_df = self.latest.merge(
            latest_df, batch, when=is_newer("fetched_at"), update={"replaced": old_row}
        )

        changed_df = merged_df.filter(F.col(CHANGED_IN) == batch)
        changelog_df = changed_df.select(
            F.stack(F.lit(2), F.lit(1), row_struct, F.lit(-1), "replaced").alias(
                "sign", "row"
            )
        )
        contributions_df = self.contributions(
            changelog_df.filter(F.isnotnull("row")).select("sign", "row.*")
        )
        measure_cols = [
            name
            for name in contributions_df.columns
            if name not in (*self.totals.keys, "sign")
        ]
        delta_df = contributions_df.groupBy(*self.totals.keys).agg(
            F.sum("sign").alias("rows"),
            *(F.sum(F.col("sign") * F.col(name)).alias(name) for name in measure_cols),
        )
        return self.totals.merge(
            delta_df,
            batch,
            when=stored(CHANGED_IN) != batch,
            update={name: merge_sum(name) for name in ("rows", *measure_cols)},
            keep=F.col("rows") > 0,
        )


def _game_contributions(games: DataFrame) -> DataFrame:
    won = F.col("won").cast("int")
    return explode_game_sides(games.filter(is_decided())).select(
        "sign",
        season_of(F.col("game_date")).alias("season"),
        "team",
        won.alias("wins"),
        (1 - won).alias("losses"),
        "points_for",
        "points_against",
    )


def live_standings(snapshots: DataFrame, state_dir: str) -> DataFrame:
    """Apply streamed game snapshots to the standings stored in ``state_dir``, and return the standings."""
    spark = snapshots.sparkSession
    running_totals = RunningTotals(
        latest=KeyedTable(spark, f"{state_dir}/games", ["game_id"]),
        totals=KeyedTable(spark, f"{state_dir}/standings", ["season", "team"]),
        contributions=_game_contributions,
    )
    games_df = snapshots.filter(F.isnotnull("game_id")).select(
        "game_id", *RESULT_COLUMNS, "fetched_at"
    )
    drain(games_df, f"{state_dir}/checkpoint", running_totals.apply)
    return running_totals.totals.read().select(
        "season", "team", "wins", "losses", "points_for", "points_against"
    )


def _line_contributions(lines: DataFrame) -> DataFrame:
    # Track non-null counts to distinguish a sum of 0 from a sum over only nulls.
    return lines.select(
        "sign",
        "player_id",
        *(F.zeroifnull(stat).alias(stat) for stat in ("gp", "pts")),
        *(
            F.isnotnull(stat).cast("int").alias(f"{stat}_lines")
            for stat in ("gp", "pts")
        ),
    )


def _select_career_totals(totals: DataFrame) -> DataFrame:
    sums = (
        F.when(F.col(f"{stat}_lines") > 0, F.col(stat)).alias(stat)
        for stat in ("gp", "pts")
    )
    return totals.select("player_id", F.col("rows").alias("seasons"), *sums)


def _get_top_n_candidates(
    listed: DataFrame, changed_df: DataFrame, length: int
) -> DataFrame | None:
    """Return the careers in ``listed`` or ``changed_df`` at or above the previous cutoff, or None if too few.

    All other careers remain below the cutoff (the last leaderboard entry), so they can't be in the top ``length``.
    """
    cutoff = listed.filter(F.col("position") == length).first()
    if cutoff is None:
        return None
    has_more_points = (
        F.isnotnull("pts") if cutoff.pts is None else F.col("pts") > cutoff.pts
    )
    wins_tiebreak = F.col("pts").eqNullSafe(cutoff.pts) & (
        F.col("player_id").cast("string") <= str(cutoff.player_id)
    )
    unchanged_df = listed.join(changed_df, "player_id", "left_anti").select(
        *changed_df.columns
    )
    candidates_df = changed_df.union(unchanged_df).filter(
        has_more_points | wins_tiebreak
    )
    return candidates_df if candidates_df.count() >= length else None


def live_career_leaders(
    seasons: DataFrame, state_dir: str, scope: LeaderboardScope = DEFAULT_SCOPE
) -> DataFrame:
    """Apply streamed season stats to the career totals in ``state_dir``, publishing a leaderboard after each batch.

    Each leaderboard is built from the previous one and the careers changed by the batch. A full scan is needed only
    if those yield too few candidates, e.g. when a correction demotes a player. Returns the latest leaderboard.
    """
    spark = seasons.sparkSession
    running_totals = RunningTotals(
        latest=KeyedTable(spark, f"{state_dir}/lines", ["season", "player_id"]),
        totals=KeyedTable(spark, f"{state_dir}/careers", ["player_id"]),
        contributions=_line_contributions,
    )
    published = VersionedFolder(spark, f"{state_dir}/published")

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        changed_df = _select_career_totals(running_totals.apply(batch_df, batch))
        candidates_df = None
        if previous_version := published.current():
            candidates_df = _get_top_n_candidates(
                spark.read.parquet(previous_version.parts["leaders"]),
                changed_df,
                scope.career_list_length,
            )
        if candidates_df is None:
            candidates_df = _select_career_totals(running_totals.totals.read())
        leaders_df = top_k(
            candidates_df, leader_order(), scope.career_list_length
        ).select(
            "player_id",
            "position",
            "seasons",
            "gp",
            "pts",
            F.try_divide("pts", "gp").alias("ppg"),
        )
        version = published.begin()
        leaders_df.write.parquet(published.path(f"{version}/leaders"))
        published.commit(version)

    history_df = filter_history(
        seasons, scope.first_year, scope.last_year, scope.season_type
    )
    season_stats_df = history_df.filter(F.isnotnull("player_id")).select(
        "player_id", "season", "gp", "pts", "fetched_at"
    )
    drain(season_stats_df, f"{state_dir}/checkpoint", process_batch)
    return spark.read.parquet(published.current().parts["leaders"])
