"""Streaming job that maintains the live scoreboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.games import FINAL_STATUS, flatten_games
from courtside.session import materialize, run_concurrently
from courtside.sources.inputs import repartition_small_scan
from courtside.sources.keyed import (
    CHANGED_IN,
    KeyedTable,
    merge_greatest,
    merge_least,
    stored,
    merge_sum,
)
from courtside.sources.payloads import ENTRY_ORDER, SCOREBOARD_SERVICE, entries
from courtside.streaming.runner import drain, fetch_log


def summarise_polls(responses_df: DataFrame) -> DataFrame:
    """Aggregate parsed responses per game: latest state, poll count, largest leads and time first seen as final."""
    home_lead = F.col("home_score") - F.col("away_score")
    return (
        flatten_games(entries(responses_df))
        .filter(F.isnotnull("game_id"))
        .groupBy("game_id")
        .agg(
            F.max(
                F.struct(*ENTRY_ORDER, "game_status", "home_score", "away_score")
            ).alias("latest"),
            F.count_distinct("fetch_id").alias("polls"),
            F.greatest(F.max(home_lead), F.lit(0)).alias("home_best_lead"),
            F.greatest(F.max(-home_lead), F.lit(0)).alias("away_best_lead"),
            F.min(
                F.when(F.col("game_status") == FINAL_STATUS, F.col("fetched_at"))
            ).alias("first_final_at"),
        )
    )


def live_scoreboard(payloads: DataFrame, output_dir: str) -> DataFrame:
    """Upsert streamed responses into the scoreboard table under ``output_dir`` and return the scoreboard.

    Out-of-order and duplicate polls are safe: every aggregate is a maximum, a minimum or a count
    of deduplicated fetches. Each micro-batch looks up and writes only the games it contains.
    """
    spark = payloads.sparkSession
    processed_fetches = fetch_log(spark, f"{output_dir}/fetch_log")
    table = KeyedTable(spark, f"{output_dir}/board", ["game_id"])
    update_exprs = {
        **{
            name: merge_greatest(name)
            for name in ("latest", "home_best_lead", "away_best_lead")
        },
        "first_final_at": merge_least("first_final_at"),
        "polls": merge_sum("polls"),
    }

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        responses_df = materialize(
            processed_fetches.unseen(
                SCOREBOARD_SERVICE.parse(repartition_small_scan(batch_df)), batch_id
            )
        )
        run_concurrently(
            spark,
            lambda: table.merge(
                summarise_polls(responses_df),
                batch_id,
                when=stored(CHANGED_IN) != batch_id,
                update=update_exprs,
            ),
            lambda: processed_fetches.store(responses_df.select("fetch_id"), batch_id),
        )

    drain(payloads, f"{output_dir}/checkpoint", process_batch)
    return table.read().select(
        *("game_id", "latest.game_status", "latest.home_score", "latest.away_score"),
        F.col("latest.fetched_at").alias("last_seen"),
        *("polls", "home_best_lead", "away_best_lead", "first_final_at"),
    )
