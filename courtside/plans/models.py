"""Warehouse model transformations and the job that rebuilds the models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from courtside.functions.ratios import recompute_ratios
from courtside.operators.careers import (
    aggregate_careers_elt,
    aggregate_careers_etl,
    join_career_current,
    filter_to_top_careers,
    top_careers,
)
from courtside.operators.seasons import project_stats, top_season_players
from courtside.schemas import (
    NEWS_SCHEMA,
    RAW_TABLE_SCHEMAS,
    SCORES_SCHEMA,
    STATS_TABLES,
)
from courtside.session import run_concurrently
from courtside.settings import CAREER_LIST_LENGTH, SEASON_LIST_LENGTH, PipelineVariant
from courtside.sources.batches import BATCH_COLUMN
from courtside.sources.warehouse import Warehouse

ANALYSIS_MODEL = "current_all_time_leaders"


def _select_with_batch(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns, *([BATCH_COLUMN] if BATCH_COLUMN in df.columns else []))


def game_scores(scores: DataFrame) -> DataFrame:
    """Build the scores model by selecting the 13 score columns and the batch column, if present."""
    return _select_with_batch(scores, SCORES_SCHEMA.names)


def news_articles(news: DataFrame) -> DataFrame:
    """Build the news model by selecting the seven news columns and the batch column, if present."""
    return _select_with_batch(news, NEWS_SCHEMA.names)


def career_leaders(player_stats: DataFrame, k: int = CAREER_LIST_LENGTH) -> DataFrame:
    """Build the ELT career model: the top ``k`` careers aggregated from the loaded season rows, with ratios."""
    careers = aggregate_careers_elt(filter_to_top_careers(player_stats, k))
    return project_stats(recompute_ratios(top_careers(careers, k)), ratios=True)


def season_leaders(top_100: DataFrame) -> DataFrame:
    """Build the season model: every loaded row of the season leaderboard, with ratios."""
    return project_stats(recompute_ratios(top_100), "top_100", ratios=True)


def current_all_time_leaders(careers: DataFrame, season_stats: DataFrame) -> DataFrame:
    """Build the analysis model: career stats for players in both the career and season models."""
    return join_career_current(careers, season_stats)


def rank_report(leaders: DataFrame) -> DataFrame:
    """Select each player's career games, career minutes and current rank from the analysis model."""
    return leaders.select("player", "gp", "mins", "top_100_rank")


def career_leaders_etl(history: DataFrame, k: int = CAREER_LIST_LENGTH) -> DataFrame:
    """Return the top ``k`` careers with ratios, which the ETL variant lands as ``player_stats``."""
    cleaned_df = history.dropna(subset="player_id").fillna(0, ["pts"])
    careers = aggregate_careers_etl(filter_to_top_careers(cleaned_df, k))
    return project_stats(recompute_ratios(top_careers(careers, k)), ratios=True)


def season_leaders_etl(
    season_stats: DataFrame, k: int = SEASON_LIST_LENGTH
) -> DataFrame:
    """Return a season's top ``k`` rows with rank and ratios, which the ETL variant lands as ``top_100``."""
    return season_leaders(top_season_players(season_stats, k))


def _transform_staged_table(
    table: str, staged_df: DataFrame, variant: PipelineVariant, career_list_length: int
) -> DataFrame:
    if table == "scores":
        return game_scores(staged_df)
    if table == "news":
        return news_articles(staged_df)
    if table == "top_100":
        return season_leaders(staged_df)
    if variant == PipelineVariant.ELT:
        return career_leaders(staged_df, career_list_length)
    return project_stats(recompute_ratios(staged_df), ratios=True)


def build_models(
    warehouse: Warehouse,
    tables: Sequence[str] = tuple(RAW_TABLE_SCHEMAS),
    *,
    career_list_length: int = CAREER_LIST_LENGTH,
    only_stale: bool = False,
) -> list[str]:
    """Rebuild the views and model tables over the raw ``tables``, and return their names.

    Each raw table gets ``staging_<table>`` and ``transformed_<table>``. If both stats tables are included, the ELT
    variant also builds the analysis model. The tables are published together once all writes have finished.
    With ``only_stale``, a stats model is skipped if its raw tables have had no loads since it was built,
    and the scores and news models are written incrementally, for new or reloaded batches only.
    """
    warehouse.staging_views(tables)
    model_names = [
        f"{layer}_{table}" for layer in ("staging", "transformed") for table in tables
    ]
    revisions = {table: warehouse.revision(table) for table in tables}

    with warehouse.model_build() as build:

        def materialize_model(name: str, df: DataFrame, *raw_tables: str) -> DataFrame:
            source_version = f"{' '.join(revisions[table] for table in raw_tables)}, top {career_list_length}"
            if only_stale and build.is_current(name, source_version):
                return warehouse.scan_table(name)
            return build.materialize_table(df, name, source_version)

        def build_transformed_table(table: str) -> DataFrame | None:
            staged_df = warehouse.scan_table(f"staging_{table}")
            transformed_df = _transform_staged_table(
                table, staged_df, warehouse.variant, career_list_length
            )
            name = f"transformed_{table}"
            if table in STATS_TABLES:
                return materialize_model(name, transformed_df, table)
            batch_versions = warehouse.batch_marks(table)
            if not (only_stale and build.is_current(name, batch_versions)):
                build.materialize_batches(
                    transformed_df, name, batch_versions, only_stale
                )
            return None

        model_dfs = dict(
            zip(
                tables,
                run_concurrently(
                    warehouse.spark,
                    *(partial(build_transformed_table, t) for t in tables),
                ),
            )
        )
        if warehouse.variant == PipelineVariant.ELT and set(STATS_TABLES) <= set(
            tables
        ):
            leaders = current_all_time_leaders(
                model_dfs["player_stats"], model_dfs["top_100"]
            )
            materialize_model(ANALYSIS_MODEL, leaders, *STATS_TABLES)
            model_names.append(ANALYSIS_MODEL)
    return model_names
