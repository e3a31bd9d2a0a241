"""Exports for use outside the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.ratios import recompute_ratios
from courtside.operators.ranking import with_position
from courtside.operators.seasons import season_stats_order
from courtside.schemas import RATIOS
from courtside.sources.files import write_json_records


def export_season_ratios(seasons: DataFrame, path: str) -> DataFrame:
    """Export season rows and their ratios as JSON records, sorted by points descending, and return the rows.

    Each file holds one range of positions, so reading the files in name order preserves the global sort order.
    """
    stats_df = recompute_ratios(seasons).select(
        F.col("player_id").cast("string"),
        "season",
        "season_type",
        "player",
        "pts",
        *RATIOS,
        "fetched_at"
    )
    ranked_df = with_position(stats_df, season_stats_order(stats_df)).select(
        "position", *stats_df.drop("fetched_at").columns
    )
    write_json_records(ranked_df, path)
    return ranked_df
