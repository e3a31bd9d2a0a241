"""Round-trip queries for each storage method: write an input table to a new work directory and read it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.dates import season_labels, season_of
from courtside.operators.careers import career_totals
from courtside.operators.seasons import filter_history, project_stats
from courtside.schemas import NEWS_SCHEMA, PLAYER_STATS_SCHEMA, SCORES_SCHEMA
from courtside.session import new_work_dir
from courtside.settings import FIRST_YEAR, LAST_YEAR, REGULAR_SEASON
from courtside.sources import files
from courtside.sources.batches import BATCH_COLUMN
from courtside.sources.inputs import read_input
from courtside.sources.warehouse import Warehouse


def write_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scores of all game snapshots as JSON records and read them back."""
    path = new_work_dir(spark, "json")
    files.write_json_records(
        read_input(spark, data_dir, "game_snapshots").select(*SCORES_SCHEMA.names), path
    )
    return files.load_json_typed(spark.read, path, SCORES_SCHEMA)


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all player season stats as CSV and read them back."""
    path = new_work_dir(spark, "csv")
    files.write_csv(project_stats(read_input(spark, data_dir, "player_seasons")), path)
    return files.load_csv_positional(spark.read, path, PLAYER_STATS_SCHEMA)


def write_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the news columns of all archived articles as Parquet and read them back."""
    articles_df = read_input(spark, data_dir, "article_index").select(
        *NEWS_SCHEMA.names
    )
    return files.save_parquet(articles_df, new_work_dir(spark, "parquet"))


def scan_season_leaders(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Write the leaderboards partitioned by season and read back seasons ``first_year`` to ``last_year``."""
    path = new_work_dir(spark, "seasons")
    files.write_season_partitions(read_input(spark, data_dir, "player_seasons"), path)
    return files.scan_season_leaders(spark, path, first_year, last_year)


def season_partition_scan(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return regular-season row, player and point totals per season partition, with zeros for missing seasons."""
    totals_df = (
        scan_season_leaders(spark, data_dir, first_year, last_year)
        .filter(F.col("season_type") == REGULAR_SEASON)
        .groupBy("season")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("player_id").alias("players"),
            F.sum("pts").alias("pts"),
        )
    )
    seasons_df = season_labels(spark, first_year, last_year).join(
        totals_df, "season", "left"
    )
    return seasons_df.select("start_year", *totals_df.columns).fillna(0)


def _create_loaded_warehouse(
    df: DataFrame, table: str, batch: str | None = "all"
) -> Warehouse:
    warehouse = Warehouse.fresh(df.sparkSession)
    warehouse.create_raw_tables([table])
    warehouse.load_append(df, table, batch)
    return warehouse


def create_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all game snapshots, rerun raw table creation and return the raw scores table."""
    warehouse = _create_loaded_warehouse(
        read_input(spark, data_dir, "game_snapshots"), "scores"
    )
    warehouse.create_raw_tables()
    return warehouse.scan_table("scores").select(*SCORES_SCHEMA.names)


def load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the game snapshots in one batch per season and return the raw scores table."""
    snapshots_df = read_input(spark, data_dir, "game_snapshots").withColumn(
        BATCH_COLUMN, season_of(F.col("game_date"))
    )
    scores_df = _create_loaded_warehouse(snapshots_df, "scores", batch=None).scan_table(
        "scores"
    )
    return scores_df.select(F.col(BATCH_COLUMN).alias("batch"), *SCORES_SCHEMA.names)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived articles and return the raw news table."""
    return (
        _create_loaded_warehouse(read_input(spark, data_dir, "article_index"), "news")
        .scan_table("news")
        .select(*NEWS_SCHEMA.names)
    )


def staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all player season stats into the raw ``player_stats`` table and return its staging view."""
    warehouse = _create_loaded_warehouse(
        project_stats(read_input(spark, data_dir, "player_seasons")), "player_stats"
    )
    warehouse.staging_views(["player_stats"])
    return warehouse.scan_table("staging_player_stats").drop(BATCH_COLUMN)


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all career totals as a model table and read it back."""
    warehouse = Warehouse.fresh(spark)
    warehouse.create_raw_tables([])
    with warehouse.model_build() as build:
        history_df = filter_history(read_input(spark, data_dir, "player_seasons"))
        build.materialize_table(career_totals(history_df), "careers")
    return warehouse.scan_table("careers")
