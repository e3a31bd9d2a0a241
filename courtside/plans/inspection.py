"""Warehouse inspection reports: control totals, raw table schemas and row previews."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.charts import preview_rows
from courtside.schemas import RAW_TABLE_SCHEMAS
from courtside.sources.warehouse import Warehouse

_VIEW_PREFIX = "staging_"


def _get_metric_columns(columns: list[str]) -> tuple[str, str, str]:
    """Return a table's key column, the expression to sum, and the name column to check for completeness."""
    if "game_id" in columns:
        return "game_id", "home_score", "home_team"
    if "url" in columns:
        return "url", "length(content)", "news_source"
    return "player_id", "pts", "player"


def _get_table_kind(table: str) -> str:
    if table in RAW_TABLE_SCHEMAS:
        return "raw"
    return "view" if table.startswith(_VIEW_PREFIX) else "model"


def compute_control_totals(warehouse: Warehouse, tables: Iterable[str]) -> DataFrame:
    """Compute control totals of stored tables for reconciliation between pipeline stages.

    Return each table's ``kind``, ``row_count``, ``distinct_keys`` (games, URLs or players), ``total`` (home
    points, content length or points), ``named_rows`` and, if it has a ``ppg`` column, ``ppg_sum``.
    """

    def select_metric_inputs(table: str) -> DataFrame:
        df = warehouse.scan_table(table)
        key_column, amount_expr, name_column = _get_metric_columns(df.columns)
        ppg_expr = "ppg" if "ppg" in df.columns else "NULL"
        return df.selectExpr(
            f"'{table.removeprefix(_VIEW_PREFIX)}' AS table_name",
            f"{key_column} AS key",
            f"bigint({amount_expr}) AS amount",
            f"{name_column} IS NOT NULL AS named",
            f"double({ppg_expr}) AS ppg",
        )

    def aggregate_metrics(kind: str) -> DataFrame:
        df = reduce(
            DataFrame.union,
            (
                select_metric_inputs(table)
                for table in tables
                if _get_table_kind(table) == kind
            ),
        )
        totals_df = df.groupBy("table_name").agg(
            F.count("*").alias("row_count"),
            F.count_distinct("key").alias("distinct_keys"),
            F.sum("amount").alias("total"),
            F.count_if("named").alias("named_rows"),
            F.sum("ppg").alias("ppg_sum"),
        )
        prefix = _VIEW_PREFIX if kind == "view" else ""
        return totals_df.withColumn("table_name", F.concat(F.lit(prefix), "table_name"))

    # Aggregate views separately and under their raw table names. A pass-through view then has the same query plan
    # as its raw table, so Spark executes it once for both.
    tables = list(tables)
    metrics_df = reduce(
        DataFrame.union,
        map(aggregate_metrics, sorted(set(map(_get_table_kind, tables)))),
    )
    values_sql = ", ".join(
        f"('{table}', '{_get_table_kind(table)}')" for table in tables
    )
    tables_df = warehouse.spark.sql(f"VALUES {values_sql} AS listed(table_name, kind)")
    zero_fill_columns = ["row_count", "distinct_keys", "total", "named_rows"]
    return tables_df.join(F.broadcast(metrics_df), "table_name", "left").fillna(
        0, zero_fill_columns
    )


def describe_raw_tables(warehouse: Warehouse) -> DataFrame:
    """Return each raw table's catalog schema and row count, excluding metadata columns."""

    def describe_table(table: str) -> DataFrame:
        df = warehouse.scan_table(table)
        columns_sql = ", ".join(
            f"('{name}', {position}, '{data_type}')"
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
            if not name.startswith("_")
        )
        return df.agg(F.count("*").alias("row_count")).selectExpr(
            f"'{warehouse.variant}' AS variant",
            f"'{table}' AS table_name",
            f"inline(array({columns_sql})) AS (column_name, position, data_type)",
            "row_count",
        )

    return reduce(DataFrame.union, map(describe_table, RAW_TABLE_SCHEMAS))


def preview_latest_rows(
    table: DataFrame,
    table_name: str,
    id_column: str,
    label_column: str,
    timestamp_column: str,
    n: int = 5,
) -> DataFrame:
    """Return the ``n`` most recent rows of a table in a preview schema common to all tables."""
    projected_df = table.select(
        F.col(id_column).cast("string").alias("row_id"),
        F.col(label_column).alias("label"),
        F.col(timestamp_column).alias("seen_at"),
    )
    latest_df = preview_rows(
        projected_df,
        [F.desc("seen_at"), F.asc_nulls_last("row_id"), F.asc_nulls_last("label")],
        n,
    )
    return latest_df.select(
        F.lit(table_name).alias("table_name"), "position", *projected_df.columns
    )
