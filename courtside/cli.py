"""Command-line interface with one subcommand per job, for use with cron or any other scheduler."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtside.analytics.leaders import get_current_top_scorers
from courtside.catalog import all_queries
from courtside.plans.changed_files import load_changed_files, build_run_report
from courtside.plans.dashboards import publish_dashboard
from courtside.plans.inspection import compute_control_totals
from courtside.plans.models import build_models
from courtside.plans.refresh import Feeds, backfill, daily_refresh
from courtside.schemas import RAW_TABLE_SCHEMAS
from courtside.session import build_session
from courtside.settings import LeaderboardScope, PipelineVariant
from courtside.sources.files import write_parquet
from courtside.sources.inputs import read_input, stream_input
from courtside.sources.warehouse import Warehouse
from courtside.streaming import ingest, news, scoreboard, totals

# Streaming jobs that maintain their own output table, each paired with its source table.
_STREAMING_JOBS = {
    "scoreboard": ("scoreboard_payloads", scoreboard.live_scoreboard),
    "standings": ("game_snapshots", totals.live_standings),
    "career-leaders": ("player_seasons", totals.live_career_leaders),
    "articles": ("news_payloads", news.distinct_articles),
    "news-windows": ("article_index", news.window_counts),
}
# Streaming jobs that ingest into the warehouse's raw tables.
_INGEST_JOBS = {
    "uploads": ("landed_files", ingest.ingest_uploads),
    "scoreboards": ("scoreboard_payloads", ingest.ingest_scores),
}


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.namespace, args.warehouse, args.variant)
    warehouse.attach()
    return warehouse


def _scope_from_args(args: argparse.Namespace) -> LeaderboardScope:
    return LeaderboardScope(
        **{field.name: getattr(args, field.name) for field in fields(LeaderboardScope)}
    )


def _read_stream(
    spark: SparkSession, args: argparse.Namespace, table: str
) -> DataFrame:
    return stream_input(spark, args.data, table, args.files_per_batch)


def _setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the namespaces and raw tables if they do not exist."""
    _warehouse(spark, args)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily job: load the four feeds, then rebuild the models."""
    warehouse = _warehouse(spark, args)
    run = daily_refresh(
        Feeds.read(spark, args.data),
        warehouse,
        args.landing,
        args.run_date,
        scope=_scope_from_args(args),
        catch_up=args.catch_up,
        models=args.models,
        retries=args.retries,
        retry_delay=args.retry_delay,
    )
    print(f"Up to date as of {run.run_date}: {', '.join(run.tables)}")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the scores and news batches missing from the warehouse."""
    for feed, days in backfill(
        Feeds.read(spark, args.data), _warehouse(spark, args), args.landing
    ).items():
        print(f"{feed}: loaded {', '.join(map(str, days)) or 'nothing'}")


def _build_models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the models from the current raw tables."""
    print(f"Rebuilt {', '.join(build_models(_warehouse(spark, args)))}")


def _figures(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show control totals of warehouse tables."""
    compute_control_totals(_warehouse(spark, args), args.table).show(
        len(args.table), truncate=False
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query on the warehouse's two namespaces."""
    _warehouse(spark, args)
    spark.sql(args.statement).show(args.rows, truncate=False)


def _dashboards(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the season and career dashboard datasets from the models."""
    warehouse = _warehouse(spark, args)
    for dashboard, model in (
        ("season", "transformed_top_100"),
        ("career", "transformed_player_stats"),
    ):
        publish_dashboard(
            warehouse.scan_table(model),
            dashboard,
            f"{args.output}/{dashboard}",
            args.player,
        )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the uploads or scoreboard responses received since the last run to the raw tables."""
    warehouse, (table, run_job) = _warehouse(spark, args), _INGEST_JOBS[args.source]
    run_job(
        _read_stream(spark, args, table),
        warehouse,
        f"{warehouse.root}/checkpoints/{args.source}",
    )


def _ingest_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the files of a feed that landed since the last run to its raw table."""
    warehouse = _warehouse(spark, args)
    ingest.incremental_ingest(
        args.landing, args.feed, warehouse, f"{warehouse.root}/checkpoints/{args.feed}"
    )


def _load_changed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the landed files that were overwritten with new content since the last run."""
    warehouse = _warehouse(spark, args)
    run_no = load_changed_files(args.landing, warehouse)
    build_run_report(warehouse).filter(f"run_no = {run_no}").groupBy(
        "feed", "action"
    ).count().show()


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a streaming table with the data received since the last run."""
    table, run_job = _STREAMING_JOBS[args.table]
    run_job(_read_stream(spark, args, table), args.state).show(args.rows)


def _alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Raise alerts for new headlines that mention a top scorer."""
    watch_list = get_current_top_scorers(read_input(spark, args.data, "player_seasons"))
    news.leader_alerts(
        _read_stream(spark, args, "article_index"), watch_list, args.state
    ).show(args.rows)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query, and show its result or write it as Parquet."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(args.rows)


def _parser() -> argparse.ArgumentParser:
    data, landing, warehouse, state, display = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    data.add_argument("--data", required=True, help="folder of the input tables")
    streaming = argparse.ArgumentParser(add_help=False, parents=[data])
    streaming.add_argument(
        "--files-per-batch", type=int, help="save progress after this many input files"
    )
    landing.add_argument(
        "--landing", required=True, help="folder where the feeds' files land"
    )
    warehouse.add_argument("--warehouse", required=True, help="folder of the warehouse")
    warehouse.add_argument(
        "--namespace", default="courtside", help="prefix of its two namespaces"
    )
    warehouse.add_argument(
        "--variant",
        type=PipelineVariant,
        choices=list(PipelineVariant),
        default=PipelineVariant.ELT,
    )
    state.add_argument(
        "--state", required=True, help="folder of the job's tables and progress"
    )
    display.add_argument("--rows", type=int, default=20, help="how many rows to show")

    parser = argparse.ArgumentParser(
        prog="courtside", description="Basketball feeds and analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("setup", _setup, warehouse)
    refresh = add_command("refresh", _refresh, data, landing, warehouse)
    refresh.add_argument(
        "--run-date",
        type=date.fromisoformat,
        action="append",
        help="default: every day",
    )
    refresh.add_argument(
        "--catch-up", action=argparse.BooleanOptionalAction, default=True
    )
    refresh.add_argument(
        "--models", action=argparse.BooleanOptionalAction, default=True
    )
    refresh.add_argument("--retries", type=int, default=1)
    refresh.add_argument("--retry-delay", type=float, default=120, help="in seconds")
    for field in fields(LeaderboardScope):
        refresh.add_argument(
            f"--{field.name.replace('_', '-')}", type=field.type, default=field.default
        )
    add_command("backfill", _backfill, data, landing, warehouse)
    add_command("build-models", _build_models, warehouse)
    add_command("figures", _figures, warehouse).add_argument("table", nargs="+")
    add_command("sql", _sql, warehouse, display).add_argument("statement")
    dashboards = add_command("dashboards", _dashboards, warehouse)
    dashboards.add_argument("--output", required=True)
    dashboards.add_argument(
        "--player",
        action="append",
        help="a name for the radar; default: the top scorer",
    )
    add_command("ingest", _ingest, streaming, warehouse).add_argument(
        "source", choices=_INGEST_JOBS
    )
    add_command("ingest-files", _ingest_files, landing, warehouse).add_argument(
        "feed", choices=RAW_TABLE_SCHEMAS
    )
    add_command("load-changed", _load_changed, landing, warehouse)
    add_command("follow", _follow, streaming, state, display).add_argument(
        "table", choices=_STREAMING_JOBS
    )
    add_command("alerts", _alerts, streaming, state, display)
    query = add_command("query", _query, data, display)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("--output")
    commands.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(SparkSession.getActiveSession() or build_session(), args)
