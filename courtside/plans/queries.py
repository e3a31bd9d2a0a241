"""Batch job entry points. Each reads a data directory, runs in a new work directory and returns the stored result."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.ratios import recompute_ratios
from courtside.functions.text import null_tokens
from courtside.operators.seasons import (
    filter_history,
    filter_season,
    project_stats,
    top_season_players,
)
from courtside.plans import audits, feeds, models, uploads
from courtside.plans.dashboards import build_chart_points, publish_dashboard
from courtside.plans.deliveries import batch_run_date
from courtside.plans.exports import export_season_ratios
from courtside.plans.inspection import (
    preview_latest_rows,
    describe_raw_tables,
    compute_control_totals,
)
from courtside.plans.refresh import Feeds, backfill, daily_refresh
from courtside.plans.upserts import (
    CurrentArticlesTable,
    CurrentGamesTable,
    CurrentSeasonStatsTable,
    CareerTotalsTable,
)
from courtside.schemas import COUNTERS, RATIOS, RAW_TABLE_SCHEMAS, STATS_TABLES
from courtside.session import run_concurrently, new_work_dir
from courtside.settings import (
    CURRENT_SEASON,
    DEFAULT_SCOPE,
    LeaderboardScope,
    PipelineVariant,
)
from courtside.sources.batches import BATCH_COLUMN
from courtside.sources.inputs import input_path, read_input
from courtside.sources.keyed import merge_action
from courtside.sources.landing import PARTIAL_FILE_PATTERN, list_landing_files
from courtside.sources.warehouse import RECORD_NO, SOURCE_ID, Warehouse

_CONTROL_TOTAL_COLUMNS = ("table_name", "kind", "row_count", "distinct_keys", "total")


def _landing_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/landing"


def _is_before(column: str, cutoff_date: date) -> Column:
    return F.col(column) < F.lit(cutoff_date).cast("timestamp_ntz")


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up both variants, load the game snapshots, rerun the setup and describe the stored raw tables."""

    def set_up_warehouse(variant: PipelineVariant) -> DataFrame:
        warehouse = Warehouse.fresh(spark, variant)
        warehouse.create_raw_tables()
        warehouse.load_append(
            read_input(spark, data_dir, "game_snapshots"), "scores", "snapshots"
        )
        warehouse.create_raw_tables()
        return describe_raw_tables(warehouse)

    elt_df, etl_df = run_concurrently(
        spark,
        lambda: set_up_warehouse(PipelineVariant.ELT),
        lambda: set_up_warehouse(PipelineVariant.ETL),
    )
    return elt_df.union(etl_df)


def _build_batch_feed_model(
    spark: SparkSession, payloads: DataFrame, feed: str
) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    warehouse.create_raw_tables([feed])
    load_feed = feeds.load_scores if feed == "scores" else feeds.load_news
    load_feed(payloads, warehouse, _landing_path(warehouse))
    models.build_models(warehouse, [feed])
    model_df = warehouse.scan_table(f"transformed_{feed}")
    return model_df.select(
        batch_run_date().alias("run_date"), *RAW_TABLE_SCHEMAS[feed].names
    )


def scores_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, load and model the scoreboard payloads, and return every game in each one with its run date."""
    return _build_batch_feed_model(
        spark, read_input(spark, data_dir, "scoreboard_payloads"), "scores"
    )


def news_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, load and model the news payloads, and return the truncated articles, deduplicated per run date."""
    return _build_batch_feed_model(
        spark, read_input(spark, data_dir, "news_payloads"), "news"
    )


def _load_stats_warehouse(
    spark: SparkSession,
    data_dir: str,
    variant: PipelineVariant,
    feed: str,
    scope: LeaderboardScope,
) -> Warehouse:
    warehouse = Warehouse.fresh(spark, variant)
    warehouse.create_raw_tables([feed])
    feeds.load_snapshot(
        feed,
        read_input(spark, data_dir, "player_seasons"),
        warehouse,
        _landing_path(warehouse),
        scope,
    )
    return warehouse


def _build_stats_models(
    spark: SparkSession, data_dir: str, tables: Sequence[str], scope: LeaderboardScope
) -> Warehouse:
    """Build the models for the stats ``tables`` without landing any files, and return the warehouse."""
    warehouse = Warehouse.fresh(spark)
    warehouse.create_raw_tables(["top_100"])
    feeds.create_history_view(input_path(data_dir, "player_seasons"), warehouse, scope)
    if "top_100" in tables:
        seasons = read_input(spark, data_dir, "player_seasons")
        warehouse.replace_snapshot(
            feeds.extract_snapshot("top_100", seasons, PipelineVariant.ELT, scope),
            "top_100",
        )
    models.build_models(warehouse, tables, career_list_length=scope.career_list_length)
    return warehouse


def season_history_load(
    spark: SparkSession, data_dir: str, scope: LeaderboardScope = DEFAULT_SCOPE
) -> DataFrame:
    """Land the historical seasons as CSV, load them and return the raw ``player_stats`` table."""
    warehouse = _load_stats_warehouse(
        spark, data_dir, PipelineVariant.ELT, "player_stats", scope
    )
    return project_stats(warehouse.scan_table("player_stats"))


def season_leaders(
    spark: SparkSession, data_dir: str, scope: LeaderboardScope = DEFAULT_SCOPE
) -> DataFrame:
    """Land, load and model the current season's top 100 scorers, and return them with their ratios."""
    warehouse = _load_stats_warehouse(
        spark, data_dir, PipelineVariant.ELT, "top_100", scope
    )
    models.build_models(warehouse, ["top_100"])
    return warehouse.scan_table("transformed_top_100")


def career_leaders(
    spark: SparkSession, data_dir: str, scope: LeaderboardScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the all-time top 500 scorers with career totals and ratios from the materialized model."""
    return _build_stats_models(spark, data_dir, ["player_stats"], scope).scan_table(
        "transformed_player_stats"
    )


def current_all_time_leaders(
    spark: SparkSession, data_dir: str, scope: LeaderboardScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return career stats for players in both the current season's top 100 and the all-time top 500."""
    return _build_stats_models(spark, data_dir, STATS_TABLES, scope).scan_table(
        models.ANALYSIS_MODEL
    )


def rank_report(
    spark: SparkSession, data_dir: str, scope: LeaderboardScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return career games, career minutes and current rank for players on both leaderboards."""
    return models.rank_report(current_all_time_leaders(spark, data_dir, scope))


def _build_model_with_stored_ratios(
    warehouse: Warehouse, table: str, ratios: Sequence[str]
) -> DataFrame:
    """Build an ETL stats model and join the raw table's rounded ``ratios`` on the counters that determine them."""
    models.build_models(warehouse, [table])
    ratio_exprs = (f"{ratio} AS stored_{ratio}" for ratio in ratios)
    stored_ratios_df = warehouse.scan_table(table).selectExpr(
        f"array({', '.join(COUNTERS)}) AS counters", *ratio_exprs
    )
    model_df = warehouse.scan_table(f"transformed_{table}").withColumn(
        "counters", F.array(*COUNTERS)
    )
    return model_df.join(stored_ratios_df.distinct(), "counters").drop("counters")


def career_leaders_etl(
    spark: SparkSession, data_dir: str, scope: LeaderboardScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the ETL career model with the raw table's rounded ``ppg`` and ``fg_percent``."""
    warehouse = _load_stats_warehouse(
        spark, data_dir, PipelineVariant.ETL, "player_stats", scope
    )
    return _build_model_with_stored_ratios(
        warehouse, "player_stats", ("ppg", "fg_percent")
    )


def season_leaders_etl(
    spark: SparkSession, data_dir: str, scope: LeaderboardScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the ETL season model with the raw table's rounded ratios."""
    return _build_model_with_stored_ratios(
        _load_stats_warehouse(spark, data_dir, PipelineVariant.ETL, "top_100", scope),
        "top_100",
        RATIOS,
    )


def _refresh_and_compute_totals(
    spark: SparkSession, data_dir: str, variant: PipelineVariant, **options: bool
) -> DataFrame:
    warehouse = Warehouse.fresh(spark, variant)
    result = daily_refresh(
        Feeds.read(spark, data_dir), warehouse, _landing_path(warehouse), **options
    )
    return compute_control_totals(warehouse, result.tables).withColumn(
        "run_date", F.lit(result.run_date).cast("date")
    )


def daily_refresh_elt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ELT job and return control totals for its four raw tables, four views and five models."""
    return _refresh_and_compute_totals(spark, data_dir, PipelineVariant.ELT).select(
        *_CONTROL_TOTAL_COLUMNS
    )


def daily_refresh_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ETL job and return control totals for its twelve tables and views."""
    return _refresh_and_compute_totals(spark, data_dir, PipelineVariant.ETL).select(
        *_CONTROL_TOTAL_COLUMNS, "ppg_sum"
    )


def daily_load_without_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the latest run date, skip the models and return control totals for the four raw tables."""
    totals_df = _refresh_and_compute_totals(
        spark, data_dir, PipelineVariant.ETL, catch_up=False, models=False
    )
    return totals_df.select(
        "table_name", "run_date", "row_count", "distinct_keys", "total", "named_rows"
    )


def refreshed_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job and return the resulting analysis model."""
    warehouse = Warehouse.fresh(spark)
    daily_refresh(Feeds.read(spark, data_dir), warehouse, _landing_path(warehouse))
    return warehouse.scan_table(models.ANALYSIS_MODEL)


def model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine models from all snapshots, articles and desk stats uploads, and return their control totals."""
    warehouse = Warehouse.fresh(spark)
    warehouse.create_raw_tables()
    run_concurrently(
        spark,
        lambda: warehouse.load_append(
            read_input(spark, data_dir, "game_snapshots"), "scores", "snapshots"
        ),
        lambda: warehouse.load_append(
            read_input(spark, data_dir, "article_index"), "news", "archive"
        ),
        lambda: uploads.load_uploads(
            read_input(spark, data_dir, "landed_files"),
            warehouse,
            "uploads",
            STATS_TABLES,
        ),
    )
    return compute_control_totals(warehouse, models.build_models(warehouse)).select(
        *_CONTROL_TOTAL_COLUMNS
    )


def catch_up_backfill(
    spark: SparkSession,
    data_dir: str,
    loaded_until: date = date(2024, 6, 18),
    failed_on: date = date(2024, 6, 10),
) -> DataFrame:
    """Backfill a warehouse that is missing ``failed_on`` and all dates after ``loaded_until``, and list every batch."""
    source_feeds = Feeds.read(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    initial_dates = [
        day
        for day in source_feeds.run_dates()
        if day <= loaded_until and day != failed_on
    ]
    backfill(
        source_feeds, warehouse, _landing_path(warehouse), initial_dates, models=False
    )
    backfilled_dates = backfill(source_feeds, warehouse, _landing_path(warehouse))

    def summarize_batches(feed: str) -> DataFrame:
        batch_ids = F.lit(list(warehouse.loaded_batches(feed))).cast("array<string>")
        run_date = batch_run_date()
        return (
            spark.range(1)
            .select(F.explode(batch_ids).alias(BATCH_COLUMN))
            .join(
                warehouse.scan_table(feed).groupBy(BATCH_COLUMN).count(),
                BATCH_COLUMN,
                "left",
            )
            .select(
                F.lit(feed).alias("feed"),
                run_date.alias("run_date"),
                F.when(run_date.isin(*backfilled_dates[feed]), "loaded")
                .otherwise("kept")
                .alias("action"),
                F.zeroifnull("count").alias("row_count"),
            )
        )

    return summarize_batches("scores").union(summarize_batches("news"))


def game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scores model from all game snapshots."""
    return models.game_scores(read_input(spark, data_dir, "game_snapshots"))


def news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the news model from the full article archive."""
    return models.news_articles(read_input(spark, data_dir, "article_index"))


def season_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current season's top-100 dashboard and return the data points for its five charts."""
    leaderboard = recompute_ratios(
        top_season_players(filter_season(read_input(spark, data_dir, "player_seasons")))
    )
    with_string_ids = leaderboard.withColumn(
        "player_id", F.col("player_id").cast("string")
    )
    return build_chart_points(
        publish_dashboard(with_string_ids, "season", new_work_dir(spark, "dashboard"))
    )


def career_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the all-time top-500 dashboard and return the data points for its five charts."""
    leaderboard = models.career_leaders(
        null_tokens(filter_history(read_input(spark, data_dir, "player_seasons")))
    )
    return build_chart_points(
        publish_dashboard(leaderboard, "career", new_work_dir(spark, "dashboard"))
    )


def table_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest rows from each of the player season, game snapshot and article tables."""

    def preview(table: str, *columns: str) -> DataFrame:
        return preview_latest_rows(read_input(spark, data_dir, table), table, *columns)

    return (
        preview("player_seasons", "player_id", "player", "fetched_at")
        .union(preview("game_snapshots", "game_id", "home_team", "fetched_at"))
        .union(preview("article_index", "article_id", "title", "indexed_at"))
    )


def _loaded_uploads(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    warehouse.create_raw_tables([feed])
    uploads.load_uploads(
        read_input(spark, data_dir, "landed_files"), warehouse, "uploads", (feed,)
    )
    lineage_columns = (
        F.col(SOURCE_ID).alias("file_id"),
        F.col(RECORD_NO).alias("record_no"),
    )
    return warehouse.scan_table(feed).select(
        *lineage_columns, *RAW_TABLE_SCHEMAS[feed].names
    )


def stats_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records of every fully valid season CSV upload, mapping columns by position."""
    return _loaded_uploads(spark, data_dir, "player_stats").drop("record_no")


def scores_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records of every fully valid scores upload, mapping fields by name."""
    return _loaded_uploads(spark, data_dir, "scores")


def top_100_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records of every fully valid top-100 upload, preserving the ranks assigned by the desk."""
    return _loaded_uploads(spark, data_dir, "top_100")


def landed_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every upload, reporting the reason and first invalid record for any that would fail to load."""
    return uploads.validate_uploads(
        read_input(spark, data_dir, "landed_files"), new_work_dir(spark, "validation")
    )


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest upload of each object to a landing directory and list its files."""
    landing_dir = new_work_dir(spark, "landing")
    uploads.publish_latest_uploads(
        read_input(spark, data_dir, "landed_files"), landing_dir
    )
    return list_landing_files(spark, landing_dir, hidden=PARTIAL_FILE_PATTERN)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's version and whether it was loaded or skipped as unchanged."""
    landed_files = read_input(spark, data_dir, "landed_files")
    return uploads.update_load_history(
        landed_files, new_work_dir(spark, "history"), "all"
    )


def stats_snapshot_replace(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 6, 12)
) -> DataFrame:
    """Apply the season uploads landed before ``cutoff_date``, then the rest, and return each desk's snapshot status."""
    landed_files = read_input(spark, data_dir, "landed_files")
    snapshot_store = uploads.DeskSnapshotStore(Warehouse.fresh(spark))
    snapshot_store.apply(
        landed_files.filter(_is_before("landed_at", cutoff_date)), "earlier"
    )
    snapshot_store.apply(
        landed_files.filter(~_is_before("landed_at", cutoff_date)), "later"
    )
    return snapshot_store.status()


def stats_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid records of the season CSV uploads, mapping columns by header name."""
    return uploads.combine_stats_uploads(
        read_input(spark, data_dir, "landed_files"), new_work_dir(spark, "union")
    )


def scores_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one snapshot row per game, upsert the scoreboard payloads and return each game with its merge action."""
    games_table = CurrentGamesTable(spark, new_work_dir(spark, "games"))
    games_table.merge_snapshots(
        read_input(spark, data_dir, "game_snapshots"), "snapshots"
    )
    games_table.merge_answers(
        read_input(spark, data_dir, "scoreboard_payloads"), "answers"
    )
    return games_table.table.read().select(
        *(
            "game_id",
            "home_team",
            "away_team",
            "home_score",
            "away_score",
            "game_status",
            "fetched_at",
        ),
        merge_action("answers").alias("action"),
    )


def news_upsert(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 6, 15)
) -> DataFrame:
    """Load the articles with run dates before ``cutoff_date``, upsert the rest and return one row per URL."""
    payloads = read_input(spark, data_dir, "news_payloads")
    articles_table = CurrentArticlesTable(spark, new_work_dir(spark, "articles"))
    articles_table.merge_answers(
        payloads.filter(F.col("run_date") < cutoff_date), "earlier"
    )
    articles_table.merge_answers(
        payloads.filter(F.col("run_date") >= cutoff_date), "later"
    )
    return articles_table.read()


def season_stats_upsert(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 6, 10)
) -> DataFrame:
    """Load the season rows fetched before ``cutoff_date``, upsert the rest and return the latest version of each."""
    seasons = read_input(spark, data_dir, "player_seasons")
    stats_table = CurrentSeasonStatsTable(spark, new_work_dir(spark, "lines"))
    stats_table.merge_lines(
        seasons.filter(_is_before("fetched_at", cutoff_date)), "earlier"
    )
    stats_table.merge_lines(
        seasons.filter(~_is_before("fetched_at", cutoff_date)), "later"
    )
    return stats_table.read()


def career_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical career totals, add the current season and return each career with its merge action."""
    seasons = read_input(spark, data_dir, "player_seasons")
    careers_table = CareerTotalsTable(spark, new_work_dir(spark, "careers"))
    careers_table.fold_in(filter_history(seasons), "history")
    careers_table.fold_in(filter_season(seasons), CURRENT_SEASON)
    action = merge_action(CURRENT_SEASON).alias("action")
    return careers_table.read().select(
        "player_id", "player", "team", *COUNTERS, "ppg", action
    )


def season_ratios_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every season row with its ratios, sorted by points descending, and return the exported rows."""
    return export_season_ratios(
        read_input(spark, data_dir, "player_seasons"), new_work_dir(spark, "export")
    )


def season_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leaderboard rows that fail each data quality rule, per season."""
    return audits.audit_seasons(
        read_input(spark, data_dir, "player_seasons"), new_work_dir(spark, "audit")
    )


def career_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the careers that are inflated, or moved across the top-500 cutoff, by duplicate and refetched rows."""
    return audits.audit_career_inflation(
        filter_history(read_input(spark, data_dir, "player_seasons"))
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily response health metrics for the scores and news feeds."""
    source_feeds = Feeds.read(spark, data_dir)
    return audits.feed_health(source_feeds.scoreboards, source_feeds.news)
