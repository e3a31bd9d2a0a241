"""Daily refresh job: load the four feeds concurrently, then rebuild the models."""

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.plans.feeds import (
    load_news,
    load_scores,
    refresh_snapshot,
    source_digests,
)
from courtside.plans.models import build_models
from courtside.schemas import RAW_TABLE_SCHEMAS, STATS_TABLES
from courtside.session import run_concurrently
from courtside.settings import DEFAULT_SCOPE, LeaderboardScope
from courtside.sources.inputs import read_input
from courtside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feeds:
    """Inputs to the daily job: scoreboard payloads, news payloads and season leaderboards."""

    scoreboards: DataFrame
    news: DataFrame
    seasons: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Feeds":
        """Read the feeds from ``data_dir``."""
        tables = ("scoreboard_payloads", "news_payloads", "player_seasons")
        return cls(*(read_input(spark, data_dir, table) for table in tables))

    def run_dates(self) -> list[date]:
        """Return the sorted, distinct run dates that have scoreboard or news payloads."""
        dates_df = self.scoreboards.select("run_date").union(
            self.news.select("run_date")
        )
        return sorted(dates_df.agg(F.collect_set("run_date")).first()[0])


@dataclass(frozen=True)
class RefreshResult:
    """Result of a completed refresh: its latest run date and the tables and views it maintains."""

    run_date: date | None
    tables: list[str]


def daily_refresh(
    feeds: Feeds,
    warehouse: Warehouse,
    landing: str,
    run_dates: Collection[date] | None = None,
    *,
    scope: LeaderboardScope = DEFAULT_SCOPE,
    catch_up: bool = True,
    models: bool = True,
    retries: int = 1,
    retry_delay: float = 0.0,
) -> RefreshResult:
    """Refresh ``warehouse`` for ``run_dates``, which defaults to every run date in the feeds.

    The warehouse's variant selects ELT or ETL. With ``catch_up=False`` only the latest date is processed,
    and with ``models=False`` the job stops after loading. A failed step is retried up to ``retries`` times;
    if a load still fails, the other loads finish, no model is rebuilt and the error is raised. Rerunning the job
    resumes it, because it processes only what the warehouse metadata shows to be missing or stale.
    """
    sorted_dates = sorted(feeds.run_dates() if run_dates is None else run_dates)
    dates_to_load = sorted_dates if catch_up else sorted_dates[-1:]
    warehouse.attach()

    run_step = partial(_run_with_retries, retries=retries, delay=retry_delay)

    def load_stats() -> None:
        digests = run_step("digests", partial(source_digests, feeds.seasons, scope))
        loaders = {
            feed: partial(
                refresh_snapshot,
                feed,
                feeds.seasons,
                warehouse,
                landing,
                scope,
                digests,
            )
            for feed in STATS_TABLES
        }
        run_concurrently(
            warehouse.spark,
            *(partial(run_step, name, loader) for name, loader in loaders.items()),
        )

    run_concurrently(
        warehouse.spark,
        partial(
            run_step,
            "scores",
            partial(load_scores, feeds.scoreboards, warehouse, landing, dates_to_load),
        ),
        partial(
            run_step,
            "news",
            partial(load_news, feeds.news, warehouse, landing, dates_to_load),
        ),
        load_stats,
    )

    tables = list(RAW_TABLE_SCHEMAS)
    if models:
        build_stale_models = partial(
            build_models,
            warehouse,
            career_list_length=scope.career_list_length,
            only_stale=True,
        )
        tables += run_step("models", build_stale_models)
    return RefreshResult(sorted_dates[-1] if sorted_dates else None, tables)


def backfill(
    feeds: Feeds,
    warehouse: Warehouse,
    landing: str,
    run_dates: Collection[date] | None = None,
    *,
    models: bool = True,
) -> dict[str, list[date]]:
    """Load the scores and news payloads missing from the warehouse, and refresh those two models.

    Returns the dates loaded for each feed. Existing batches are unchanged; late-arriving payloads go into a new batch.
    """
    tables = ("scores", "news")
    warehouse.create_raw_tables(tables)
    loaded_dates = run_concurrently(
        warehouse.spark,
        partial(load_scores, feeds.scoreboards, warehouse, landing, run_dates),
        partial(load_news, feeds.news, warehouse, landing, run_dates),
    )
    if models:
        build_models(warehouse, tables, only_stale=True)
    return dict(zip(tables, loaded_dates))


def _run_with_retries(name: str, step: Callable, retries: int, delay: float):
    for _ in range(retries):
        try:
            return step()
        except Exception as error:
            log.warning(
                "Step %s failed and is tried again in %g s: %s", name, delay, error
            )
            time.sleep(delay)
    return step()
