"""Upsert tables that hold one current row per game, article, season stat line or career.

Each table has its own directory. Merges are idempotent: replaying input, even batched differently, changes no value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.text import null_tokens, truncate_content
from courtside.operators.careers import counter_sums, format_team_list
from courtside.operators.games import flatten_games
from courtside.operators.latest import latest_per_key
from courtside.operators.news import project_articles
from courtside.schemas import COUNTERS, SCORES_SCHEMA
from courtside.session import (
    cached,
    materialize,
    materialize_with_metrics,
    run_concurrently,
)
from courtside.sources.batches import write_batch
from courtside.sources.inputs import repartition_small_scan
from courtside.sources.keyed import (
    KeyedTable,
    ColumnRanges,
    build_pushdown_filter,
    merge_greatest,
    incoming,
    is_newer,
    merge_least,
    stored,
    merge_sum,
    value_ranges,
)
from courtside.sources.payloads import (
    ENTRY_ORDER,
    NEWS_SERVICE,
    SCOREBOARD_SERVICE,
    entries,
    unreadable,
)

_FETCH_LOG_PART = "sightings"


def _flag_new_fetches(
    df: DataFrame,
    table: KeyedTable,
    fetch_column: str,
    fetch_range: ColumnRanges | None = None,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return ``df`` with ``is_new`` flagging the (key, fetch) pairs new to ``table``, plus the pairs to log.

    ``df`` must have one row per key and ``fetch_column``. A key can be fetched any number of times, so its fetches
    are tracked in a log instead of in its row. Each is logged once, in the same commit that increments the count,
    and a batch reads only the log entries within its own fetch range.
    """
    join_keys = [*table.keys, fetch_column]
    fetch_log_df = table.log(_FETCH_LOG_PART, df.select(*join_keys).schema).withColumn(
        "is_new", F.lit(False)
    )
    if table.exists():
        fetch_log_df = fetch_log_df.filter(
            build_pushdown_filter(df.select(fetch_column), ranges=fetch_range)
        )
    flagged_df = materialize(
        df.join(fetch_log_df, join_keys, "left").fillna(True, ["is_new"])
    )
    return flagged_df, {
        _FETCH_LOG_PART: flagged_df.filter("is_new")
        .select(*join_keys)
        .sortWithinPartitions(fetch_column)
    }


def _halve_scan_partitions(df: DataFrame, *hash_columns: str) -> DataFrame:
    """Split each scan partition in two without a shuffle, halving the memory that a sort needs per task."""
    is_first_half = F.hash(*hash_columns) < 0
    return df.filter(is_first_half).union(df.filter(~is_first_half))


class CurrentGamesTable:
    """The most recently fetched record for each game."""

    _COLUMNS = (*SCORES_SCHEMA.names, "game_status", "fetched_at")

    def __init__(self, spark: SparkSession, table_dir: str):
        self.folder = table_dir
        self.table = KeyedTable(spark, f"{table_dir}/rows", ["game_id"])

    def merge_snapshots(self, snapshots_df: DataFrame, batch: str) -> None:
        """Upsert flat game snapshots."""
        games_df = snapshots_df.filter(F.isnotnull("game_id")).select(*self._COLUMNS)
        self.table.merge(
            latest_per_key(games_df, ["game_id"]), batch, when=is_newer("fetched_at")
        )

    def merge_answers(self, payloads_df: DataFrame, batch: str) -> None:
        """Upsert games from scoreboard responses. Malformed payloads and games without an ID are quarantined."""
        with cached(
            SCOREBOARD_SERVICE.parse(repartition_small_scan(payloads_df))
        ) as responses_df:
            games_df = flatten_games(entries(responses_df))
            latest_df = latest_per_key(
                games_df.filter(F.isnotnull("game_id")), ["game_id"], ENTRY_ORDER
            )
            write_batch(
                unreadable(responses_df), f"{self.folder}/quarantine/payloads", batch
            )
            run_concurrently(
                self.table.spark,
                lambda: write_batch(
                    games_df.filter(F.isnull("game_id")),
                    f"{self.folder}/quarantine/games",
                    batch,
                ),
                lambda: self.table.merge(
                    latest_df.select(*self._COLUMNS), batch, when=is_newer("fetched_at")
                ),
            )


class CurrentArticlesTable:
    """One row per URL, with the article's latest text, first and last run dates, and fetch count."""

    _TEXTS = ("title", "news_source", "content")

    def __init__(self, spark: SparkSession, table_dir: str):
        self.folder = table_dir
        self.table = KeyedTable(spark, f"{table_dir}/rows", ["url"])

    def merge_answers(self, payloads_df: DataFrame, batch: str) -> None:
        """Upsert articles from news responses, which may arrive out of order. Malformed payloads are quarantined."""
        with cached(
            NEWS_SERVICE.parse(repartition_small_scan(payloads_df))
        ) as responses_df:
            write_batch(
                unreadable(responses_df), f"{self.folder}/quarantine/payloads", batch
            )
            articles_df = truncate_content(
                project_articles(entries(responses_df))
            ).filter(F.isnotnull("url"))
            projected_df = articles_df.select(
                "url", "run_date", *ENTRY_ORDER, *self._TEXTS
            )
            deduplicated_df = latest_per_key(
                projected_df, ["url", "fetch_id"], ["entry_no"]
            )
            flagged_df, logs = _flag_new_fetches(
                deduplicated_df, self.table, "fetch_id"
            )
        aggregated_df = flagged_df.groupBy("url").agg(
            F.max(F.struct(*ENTRY_ORDER, *self._TEXTS)).alias("newest"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
            F.count_if("is_new").alias("fetches"),
        )
        merge_exprs = {
            "first_run_date": merge_least("first_run_date"),
            "last_run_date": merge_greatest("last_run_date"),
            "fetches": merge_sum("fetches"),
        }
        updates_df = aggregated_df.select("url", "newest.*", *merge_exprs)
        self.table.merge(
            updates_df,
            batch,
            when=is_newer(*ENTRY_ORDER),
            combine=merge_exprs,
            logs=logs,
        )

    def read(self) -> DataFrame:
        """Return the current articles."""
        return self.table.read().select(
            "url", *self._TEXTS, "first_run_date", "last_run_date", "fetches"
        )


class CurrentSeasonStatsTable:
    """The most recently fetched stats per player, season and season type, with the net change from corrections."""

    _KEYS = ["player_id", "season", "season_type"]
    _VALUES = ("player", "team", *COUNTERS, "fetched_at")

    def __init__(self, spark: SparkSession, table_dir: str):
        self.folder = table_dir
        self.table = KeyedTable(
            spark, f"{table_dir}/rows", ["season", "season_type", "player_id"]
        )

    def merge_lines(self, seasons_df: DataFrame, batch: str) -> None:
        """Upsert season stats, which may arrive out of order. Rows without a player ID are quarantined."""
        keys = self.table.keys
        # Spark can't skip Parquet pages by a TIMESTAMP_NTZ column, so the log stores the interval since the epoch.
        time_since_epoch = F.expr("fetched_at - TIMESTAMP_NTZ '1970-01-01'")
        seasons_df, metrics = materialize_with_metrics(
            seasons_df, fetch_range=value_ranges(time_since_epoch)
        )
        valid_df = seasons_df.filter(F.isnotnull("player_id"))
        fetches_df = valid_df.select(
            *keys, time_since_epoch.alias("fetched_at")
        ).distinct()
        _, (flagged_df, logs) = run_concurrently(
            self.table.spark,
            lambda: write_batch(
                seasons_df.filter(F.isnull("player_id")),
                f"{self.folder}/quarantine",
                batch,
            ),
            lambda: _flag_new_fetches(
                fetches_df, self.table, "fetched_at", metrics["fetch_range"]
            ),
        )
        # Rows with the same key and fetch are duplicates and affect neither the latest nor the earliest record.
        # Full rows are therefore shuffled only for this aggregation; versions are counted from the unioned flags.
        stats_df = _halve_scan_partitions(valid_df, *keys, "fetched_at").select(
            *keys, F.struct(*self._VALUES).alias("line")
        )
        combined_df = stats_df.unionByName(
            flagged_df.select(*keys, "is_new"), allowMissingColumns=True
        )
        aggregated_df = combined_df.groupBy(*keys).agg(
            F.max_by("line", "line.fetched_at").alias("newest"),
            F.min(
                F.when(F.isnotnull("line"), F.struct("line.fetched_at", "line.pts"))
            ).alias("first_fetch"),
            F.count_if("is_new").alias("versions"),
        )
        merge_exprs = {
            "first_fetch": merge_least("first_fetch"),
            "versions": merge_sum("versions"),
        }
        updates_df = aggregated_df.select(*self._KEYS, "newest.*", *merge_exprs)
        update_keys_df = flagged_df.select(*keys).distinct()
        self.table.merge(
            updates_df,
            batch,
            when=is_newer("fetched_at"),
            combine=merge_exprs,
            logs=logs,
            offered_keys=update_keys_df,
        )

    def read(self) -> DataFrame:
        """Return the current stats, with their number of ``versions`` and the ``pts_change`` since the first fetch."""
        pts_change = (F.col("pts") - F.col("first_fetch.pts")).alias("pts_change")
        return self.table.read().select(
            *self._KEYS, *self._VALUES, "versions", pts_change
        )


class CareerTotalsTable:
    """Career totals, updated incrementally from completed seasons without rereading earlier ones."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.table = KeyedTable(spark, table_dir, ["player_id"])

    def fold_in(self, seasons_df: DataFrame, batch: str) -> None:
        """Add complete seasons to the career totals, skipping seasons that were already merged.

        Fails if a player's input mixes new and already merged seasons, since their totals can't be separated.
        """
        totals_df = (
            null_tokens(seasons_df.filter(F.isnotnull("player_id")))
            .groupBy("player_id")
            .agg(
                F.min("player").alias("player"),
                F.collect_set("team").alias("teams"),
                F.collect_set("season").alias("seasons"),
                *counter_sums(),
            )
        )
        new_season_count = F.size(
            F.array_except(incoming("seasons"), stored("seasons"))
        )
        is_new = (
            F.when(new_season_count == 0, False)
            .when(new_season_count == F.size(incoming("seasons")), True)
            .otherwise(
                F.raise_error(
                    "Some of these seasons are folded in already; offer only the new ones."
                )
            )
        )
        update_exprs = {
            "player": merge_least("player"),
            **{
                name: F.array_union(stored(name), incoming(name))
                for name in ("teams", "seasons")
            },
            **{name: merge_sum(name) for name in COUNTERS},
        }
        self.table.merge(totals_df, batch, when=is_new, update=update_exprs)

    def read(self) -> DataFrame:
        """Return the career totals, adding ``ppg`` and a ``team`` string of the sorted teams."""
        return self.table.read().withColumns(
            {"team": format_team_list(F.col("teams")), "ppg": F.try_divide("pts", "gp")}
        )
