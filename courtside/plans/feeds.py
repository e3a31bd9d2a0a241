"""Extract the four feeds from their sources, land them as files and load them into raw tables.

Scores and news arrive in daily batches that are appended. The two stats feeds are snapshots: each load
overwrites the previous one, since appending would duplicate every season each day.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside.functions.dates import season_name
from courtside.functions.text import NULL_TOKENS
from courtside.operators.games import flatten_games
from courtside.operators.news import clean_news
from courtside.operators.seasons import (
    filter_history,
    filter_season,
    in_history,
    in_season,
    project_stats,
    top_season_players,
)
from courtside.plans.deliveries import BatchFeed
from courtside.plans.models import career_leaders_etl, season_leaders_etl
from courtside.schemas import COUNTERS, INPUT_TABLE_SCHEMAS, get_raw_schema
from courtside.settings import DEFAULT_SCOPE, LeaderboardScope, PipelineVariant
from courtside.sources.batches import BATCH_COLUMN
from courtside.sources.inputs import repartition_small_scan
from courtside.sources.landing import land, read_landed
from courtside.sources.payloads import NEWS_SERVICE, SCOREBOARD_SERVICE
from courtside.sources.warehouse import SNAPSHOT, SOURCE_ID, Warehouse, sql_text

log = logging.getLogger(__name__)


def load_scores(
    payloads: DataFrame,
    warehouse: Warehouse,
    landing: str,
    run_dates: Collection[date] | None = None,
) -> list[date]:
    """Flatten pending scoreboard responses, land them as JSON, load them and return their run dates.

    All dates are processed in one pass, optionally restricted to ``run_dates``.
    """
    return BatchFeed("scores", SCOREBOARD_SERVICE, flatten_games).load(
        payloads, warehouse, landing, run_dates
    )


def load_news(
    payloads: DataFrame,
    warehouse: Warehouse,
    landing: str,
    run_dates: Collection[date] | None = None,
) -> list[date]:
    """Clean, land as Parquet and load news responses like :func:`load_scores`, deduplicating articles per run date."""
    feed = BatchFeed("news", NEWS_SERVICE, clean_news, distinct_per_day=True)
    return feed.load(payloads, warehouse, landing, run_dates)


def load_archive_files(path: str, warehouse: Warehouse, batch: str) -> None:
    """Append archived articles to the raw news table from Parquet files whose schemas may differ.

    Columns are matched by name, case-insensitively. ``article_id``, if present, is kept as the row's source ID.
    """
    schema = StructType(
        [INPUT_TABLE_SCHEMAS["article_index"]["article_id"], *get_raw_schema("news")]
    )
    articles_df = read_landed(warehouse.spark.read, "news", path, schema)
    warehouse.load_append(
        articles_df.withColumnRenamed("article_id", SOURCE_ID), "news", batch
    )


def _filter_source_rows(
    feed: str, seasons: DataFrame, scope: LeaderboardScope
) -> DataFrame:
    if feed == "player_stats":
        return filter_history(
            seasons, scope.first_year, scope.last_year, scope.season_type
        )
    return filter_season(seasons, scope.season, scope.season_type)


def extract_snapshot(
    feed: str,
    seasons: DataFrame,
    variant: PipelineVariant,
    scope: LeaderboardScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Extract the snapshot rows for a stats feed.

    ``player_stats`` contains all historical season rows and ``top_100`` the current season's top scorers.
    The ETL variant aggregates the former into the top career totals and adds ratios to both.
    """
    source_df = _filter_source_rows(feed, seasons, scope)
    if feed == "player_stats":
        if variant == PipelineVariant.ETL:
            return career_leaders_etl(source_df, scope.career_list_length)
        return repartition_small_scan(project_stats(source_df))
    if variant == PipelineVariant.ETL:
        return season_leaders_etl(source_df, scope.season_list_length)
    return project_stats(top_season_players(source_df, scope.season_list_length), feed)


def load_landed_snapshot(feed: str, warehouse: Warehouse, landing: str) -> None:
    """Replace the stored stats snapshot if the landed one is non-empty and all its rows are valid.

    Widths and numeric values are validated while the rows are staged, so any invalid row leaves the old one intact.
    """
    snapshot_df = read_landed(
        warehouse.spark.read,
        feed,
        f"{landing}/{feed}",
        get_raw_schema(feed, warehouse.variant),
    )
    if warehouse.has_snapshot(feed) and snapshot_df.isEmpty():
        log.warning("The landed %s snapshot is empty, so the stored one is kept.", feed)
    else:
        warehouse.replace_snapshot(snapshot_df, feed)


def load_snapshot(
    feed: str,
    seasons: DataFrame,
    warehouse: Warehouse,
    landing: str,
    scope: LeaderboardScope = DEFAULT_SCOPE,
) -> None:
    """Extract a stats feed, land it (``player_stats`` as CSV, ``top_100`` as JSON) and load it."""
    land(
        extract_snapshot(feed, seasons, warehouse.variant, scope),
        feed,
        f"{landing}/{feed}",
    )
    load_landed_snapshot(feed, warehouse, landing)


def source_digests(
    seasons: DataFrame, scope: LeaderboardScope = DEFAULT_SCOPE
) -> dict[str, str | None]:
    """Compute a digest of each stats feed's source rows in a single scan. Feeds with no rows map to None."""
    is_historical = in_history(scope.first_year, scope.last_year, scope.season_type)
    is_current = in_season(scope.season, scope.season_type)
    # xxhash64 skips nulls, so include a null flag per column. Summing the hashes makes the digest order-independent.
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in seasons.columns)
    hashed_df = seasons.filter(is_historical | is_current).withColumn(
        "_hash", F.expr(f"xxhash64({hash_args})::decimal(20)")
    )
    digests_df = hashed_df.agg(
        F.sum(F.when(is_historical, F.col("_hash")))
        .cast("string")
        .alias("player_stats"),
        F.sum(F.when(is_current, F.col("_hash"))).cast("string").alias("top_100"),
    )
    return digests_df.first().asDict()


def refresh_snapshot(
    feed: str,
    seasons: DataFrame,
    warehouse: Warehouse,
    landing: str,
    scope: LeaderboardScope = DEFAULT_SCOPE,
    digests: Mapping[str, str | None] | None = None,
) -> None:
    """Run :func:`load_snapshot` unless the scope and the feed's source rows are unchanged since the last load.

    When refreshing both feeds, compute :func:`source_digests` once and pass the result as ``digests``.
    """
    source_state = {
        "digest": (digests or source_digests(seasons, scope))[feed],
        **asdict(scope),
    }
    if warehouse.loaded_batches(feed).get(SNAPSHOT) != source_state:
        load_snapshot(feed, seasons, warehouse, landing, scope)
        warehouse.record_batches(feed, {SNAPSHOT: source_state})


def create_history_view(
    seasons_path: str, warehouse: Warehouse, scope: LeaderboardScope = DEFAULT_SCOPE
) -> None:
    """Create an ELT warehouse's raw ``player_stats`` as a view over a Parquet table of leaderboards.

    The view returns the rows that :func:`load_snapshot` would store. This avoids writing all historical seasons
    twice when the leaderboards are already in Spark's storage and the CSV files are not needed.
    """
    null_tokens = ", ".join(map(sql_text, NULL_TOKENS))
    first_season = season_name(scope.first_year)
    last_season = season_name(scope.last_year)
    source_table = warehouse.link_table(
        "player_seasons", INPUT_TABLE_SCHEMAS["player_seasons"].toDDL(), seasons_path
    )
    warehouse.spark.sql(
        f"""CREATE OR REPLACE VIEW {warehouse.raw_namespace}.player_stats AS
            SELECT string(player_id) AS player_id,
                if(player IN ({null_tokens}), NULL, player) AS player, if(team IN ({null_tokens}), NULL, team) AS team,
                {", ".join(COUNTERS)}, '{SNAPSHOT}' AS {BATCH_COLUMN}
            FROM {source_table}
            WHERE season_type = {sql_text(scope.season_type)} AND season BETWEEN '{first_season}' AND '{last_season}'"""
    )
