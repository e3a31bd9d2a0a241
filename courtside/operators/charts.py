"""Build the datasets for the dashboard charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.ranking import SortOrder, top_k, top_k_per_group
from courtside.operators.seasons import season_stats_order, sort_by_points
from courtside.schemas import PLAYER_STATS_SCHEMA, RATIOS

# The columns that each dashboard shows.
DASHBOARD_COLUMNS = {
    "season": (
        "player_id",
        "player",
        "team",
        "pts",
        "ppg",
        "fg_percent",
        "fg3_percent",
        "reb",
        "ast",
        "mins",
    ),
    "career": (*PLAYER_STATS_SCHEMA.names, *RATIOS),
}

# Radar chart axes as (label, column) pairs. The first axis is repeated at the end to close the polygon.
RADAR_AXES = (
    ("PTS", "pts"),
    ("PPG", "ppg"),
    ("REB", "reb"),
    ("AST", "ast"),
    ("MIN", "mins"),
    ("PTS", "pts"),
)


def dashboard_dataset(leaderboard: DataFrame, dashboard: str) -> DataFrame:
    """Select the leaderboard columns shown on the ``season`` or ``career`` dashboard."""
    return leaderboard.select(*DASHBOARD_COLUMNS[dashboard])


def preview_rows(df: DataFrame, order_by: SortOrder, n: int = 5) -> DataFrame:
    """Return a deterministic preview: the first ``n`` rows sorted by ``order_by``, with their positions."""
    return top_k(df, order_by, n)


def top_scorers(df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` rows by points."""
    return sort_by_points(df).limit(n)


def top_scorer_bars(df: DataFrame, n: int = 10) -> DataFrame:
    """Sum the points of :func:`top_scorers` by player name and number the bars in ascending order."""
    bars = top_scorers(df, n).groupBy("player").agg(F.sum("pts").alias("pts"))
    window = Window.orderBy(F.asc_nulls_last("pts"), F.asc_nulls_last("player"))
    return bars.withColumn("position", F.row_number().over(window))


def ppg_histogram(
    df: DataFrame, column: str = "ppg", bins: int = 10, per_season: bool = False
) -> DataFrame:
    """Count the non-null values of ``column`` in equal-width bins between its minimum and maximum.

    The last bin includes its upper bound. If all values are equal, they fall in the first. Empty bins are omitted.
    """
    group_cols = ["season"] if per_season else []
    values = df.select(*group_cols, F.col(column).cast("double").alias("value")).dropna(
        subset="value"
    )
    extent = F.struct(F.min("value").alias("low"), F.max("value").alias("high")).alias(
        "extent"
    )
    if per_season:
        # Safe to broadcast: the aggregate has one row per season.
        with_extent = values.join(
            F.broadcast(values.groupBy("season").agg(extent)), "season"
        )
    else:
        with_extent = values.withColumn("extent", values.agg(extent).scalar())

    min_value = F.col("extent.low")
    value_range = F.col("extent.high") - F.col("extent.low")
    bin_index = F.zeroifnull(
        F.floor(F.try_divide(bins * (F.col("value") - min_value), value_range))
    )
    binned = with_extent.withColumn(
        "bin", F.least(bin_index + 1, F.lit(bins)).cast("int")
    )
    return binned.groupBy(*group_cols, "bin").agg(
        F.min(min_value + (F.col("bin") - 1) * value_range / bins).alias("bin_start"),
        F.min(min_value + F.col("bin") * value_range / bins).alias("bin_end"),
        F.count("*").alias("players"),
    )


def scatter_points(df: DataFrame) -> DataFrame:
    """Select rebounds and assists for the scatter plot, one point per row."""
    return df.select("reb", "ast")


def bubble_points(df: DataFrame, series_col: str) -> DataFrame:
    """Select bubble chart data: points vs. assists, sized by rebounds and coloured by ``series_col``."""
    return df.select("player", F.col(series_col).alias("series"), "pts", "ast", "reb")


def filter_players(df: DataFrame, names: Sequence[str] | DataFrame) -> DataFrame:
    """Filter to rows whose ``player`` is in ``names``, a sequence or a DataFrame with a ``player`` column."""
    if isinstance(names, DataFrame):
        return df.join(names.select("player"), "player", "left_semi").select(
            *df.columns
        )
    return df.filter(F.col("player").isin(*names))


def first_row_per_player(df: DataFrame) -> DataFrame:
    """Return the highest-scoring row for each non-null player name."""
    named_players = df.filter(F.isnotnull("player"))
    return top_k_per_group(
        named_players, ["player"], season_stats_order(df), 1, "_place"
    ).drop("_place")


def radar_points(df: DataFrame) -> DataFrame:
    """Unpivot each row into six radar chart points, one per ``RADAR_AXES`` entry. Values are not normalised."""
    axis_structs = (
        F.struct(
            F.lit(pos).alias("pos"),
            F.lit(metric).alias("metric"),
            F.col(name).cast("double").alias("value"),
        )
        for pos, (metric, name) in enumerate(RADAR_AXES)
    )
    points = df.select("player", "player_id", F.inline(F.array(*axis_structs)))
    return points.select(
        "player",
        "pos",
        F.col("player_id").cast("string"),
        "metric",
        F.col("value").alias("metric_value"),
    )


def player_radar(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Build a radar series from each player name's highest-scoring row, optionally filtered to ``names``."""
    return radar_points(
        first_row_per_player(df if names is None else filter_players(df, names))
    )
