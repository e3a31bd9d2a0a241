"""Publish a dashboard's leaderboard and one small dataset per chart."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from courtside.operators import charts
from courtside.session import materialize, run_concurrently
from courtside.sources.files import save_parquet

_BUBBLE_SERIES = {"season": "team", "career": "player"}

_POINT_TYPES = {
    "position": "int",
    "label": "string",
    "series": "string",
    "x": "double",
    "y": "double",
    "size": "double",
}
# Maps each chart's encoding channels to columns of its dataset.
_CHART_ENCODINGS = {
    "histogram": {"position": "bin", "y": "players"},
    "bars": {"position": "position", "label": "player", "x": "pts"},
    "scatter": {"x": "reb", "y": "ast"},
    "bubble": {
        "label": "player",
        "series": "series",
        "x": "pts",
        "y": "ast",
        "size": "reb",
    },
    "radar": {
        "position": "pos",
        "label": "player",
        "series": "metric",
        "y": "metric_value",
    },
}


def publish_dashboard(
    leaders: DataFrame,
    dashboard_type: str,
    output_dir: str,
    radar_players: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Write the ``season`` or ``career`` dashboard for a leaderboard, and return the stored datasets by name.

    The radar chart shows the players named in ``radar_players``, defaulting to the top scorer.
    """
    materialized_df = materialize(leaders)
    if radar_players is None:
        radar_df = charts.radar_points(charts.top_scorers(materialized_df, 1))
    else:
        radar_df = charts.player_radar(materialized_df, radar_players)
    datasets = {
        "board": charts.dashboard_dataset(materialized_df, dashboard_type),
        "histogram": charts.ppg_histogram(materialized_df),
        "bars": charts.top_scorer_bars(materialized_df),
        "scatter": charts.scatter_points(materialized_df),
        "bubble": charts.bubble_points(materialized_df, _BUBBLE_SERIES[dashboard_type]),
        "radar": radar_df,
    }
    write_tasks = (
        partial(save_parquet, dataset, f"{output_dir}/{name}")
        for name, dataset in datasets.items()
    )
    return dict(zip(datasets, run_concurrently(leaders.sparkSession, *write_tasks)))


def build_chart_points(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five chart datasets into a long-format table with a domain-agnostic schema for plotting."""

    def project_channels(chart: str) -> DataFrame:
        channel_exprs = (
            f"CAST({_CHART_ENCODINGS[chart].get(channel, 'NULL')} AS {data_type}) AS {channel}"
            for channel, data_type in _POINT_TYPES.items()
        )
        return datasets[chart].selectExpr(f"'{chart}' AS chart", *channel_exprs)

    return reduce(DataFrame.union, map(project_channels, _CHART_ENCODINGS))
