"""A Parquet table with one row per key, updated through upserts."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside.operators.joins import (
    apply_join_hint,
    fits_broadcast,
    bloom_prefilter,
    total_bytes,
)
from courtside.operators.latest import latest_per_key
from courtside.session import materialize_with_metrics
from courtside.sources.files import empty_table
from courtside.sources.folders import Folder, VersionedFolder

CREATED_IN = "_created_in"
CHANGED_IN = "_changed_in"

_VERSION, _LIVE = "_version", "_live"
_MOST_RUNS = 8
_MAX_IN_FILTER_KEYS = 1000

ColumnRanges = list[list[str | None]]


def stored(name: str) -> Column:
    """Reference a column of the stored (target) row in a merge expression."""
    return F.col(f"stored.{name}")


def incoming(name: str) -> Column:
    """Reference a column of the incoming (source) row in a merge expression."""
    return F.col(f"incoming.{name}")


def is_newer(*order_cols: str) -> Column:
    """Return a merge condition that is true if the incoming row sorts strictly after the stored row."""
    return F.struct(*map(incoming, order_cols)) > F.struct(*map(stored, order_cols))


def merge_greatest(name: str) -> Column:
    """Return the greater of the stored and incoming values in a merge, ignoring nulls."""
    return F.greatest(stored(name), incoming(name))


def merge_least(name: str) -> Column:
    """Return the lesser of the stored and incoming values in a merge, ignoring nulls."""
    return F.least(stored(name), incoming(name))


def merge_sum(name: str) -> Column:
    """Return the sum of the stored and incoming values in a merge, ignoring nulls."""
    return F.expr(
        f"coalesce(stored.{name} + incoming.{name}, stored.{name}, incoming.{name})"
    )


def merge_action(batch: str) -> Column:
    """Return the action that merging ``batch`` applied to a row: ``inserted``, ``updated`` or ``kept``."""
    is_inserted = F.col(CREATED_IN) == batch
    is_changed = F.col(CHANGED_IN) == batch
    return F.when(is_inserted, "inserted").when(is_changed, "updated").otherwise("kept")


class KeyedTable:
    """A merge-on-read table with one row per non-null key, stored as sorted runs where the latest takes precedence.

    A merge looks up only the incoming keys, using predicate pushdown to skip unrelated Parquet pages, and
    writes only those keys' rows as a new run. For effective pruning, start ``keys`` with a column that has a
    narrow range per batch, such as season. As runs accumulate, the latest runs of similar size are compacted.

    Each merge is committed atomically as one version, so a failed merge leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.keys = list(keys)
        self.versions = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.current() is not None

    def _parts(self, prefix: str) -> list[str]:
        current = self.versions.current()
        return (
            sorted(
                path
                for part, path in current.parts.items()
                if part.startswith(f"{prefix}-")
            )
            if current
            else []
        )

    def _scan(self, run_paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(
            StructType.fromJson(self.versions.current().note)
        ).parquet(*run_paths)

    def read(self) -> DataFrame:
        """Return the current rows, including the batches that created and last updated each row."""
        if not self.exists():
            raise FileNotFoundError(
                f"Nothing has been merged into {self.versions.folder.path} yet."
            )
        return _live(self._newest(self._parts("rows")))

    def _newest(self, run_paths: Sequence[str]) -> DataFrame:
        base_df = self._scan(run_paths[:1])
        if len(run_paths) == 1:
            return base_df
        updates_df = self._scan(run_paths[1:])
        unchanged_df = base_df.join(
            updates_df.select(*self.keys), self.keys, "left_anti"
        ).select(*base_df.columns)
        return unchanged_df.union(
            updates_df
            if len(run_paths) == 2
            else latest_per_key(updates_df, self.keys, [_VERSION])
        )

    def log(self, name: str, schema: StructType) -> DataFrame:
        """Return all rows appended to the log ``name`` by committed merges."""
        paths = self._parts(name)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def merge(
        self,
        rows: DataFrame,
        batch: str,
        *,
        when: Column | bool = True,
        update: Mapping[str, Column] | None = None,
        combine: Mapping[str, Column] | None = None,
        keep: Column | bool = True,
        logs: Mapping[str, DataFrame] | None = None,
        offered_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``rows`` under the batch ID ``batch`` and return the resulting rows for their keys.

        ``rows`` must be unique by key. New keys are inserted. Existing keys are handled by the following
        arguments, written as expressions over :func:`stored` and :func:`incoming`:

        - ``when``: the condition under which the incoming row replaces the stored row;
        - ``update``: column values that override the incoming ones when the row is replaced;
        - ``combine``: column values that apply whether or not the row is replaced.

        Merged rows for which ``keep`` is false or null are deleted. Each DataFrame in ``logs`` is appended to the
        log of that name in the same commit.

        If the keys of all ``rows`` are already available, pass them as ``offered_keys``. This avoids materializing
        the rows for the lookup and shuffling them again.
        """
        merged_df = rows.withColumns(
            {CREATED_IN: F.lit(batch), CHANGED_IN: F.lit(batch)}
        )
        if self.exists():
            lookup_df, metrics = materialize_with_metrics(
                merged_df if offered_keys is None else offered_keys,
                rows=F.count("*"),
                size=total_bytes(merged_df.select(*self.keys)),
                ranges=value_ranges(*self.keys),
            )
            incoming_df = lookup_df if offered_keys is None else merged_df
            if not metrics["rows"]:
                return incoming_df
            self._compact()
            stored_df = self._look_up(lookup_df.select(*self.keys), **metrics).select(
                *incoming_df.columns
            )
            merged_row = _resolve_merged_row(F.lit(when), update or {}, combine or {})
            # Select the join keys directly so Spark knows the output of a sort-merge join is already sorted.
            columns = (
                name if name in self.keys else f"row.{name}"
                for name in incoming_df.columns
            )
            merged_df = (
                self._paired(stored_df, incoming_df)
                .withColumn("row", merged_row)
                .select(*columns)
            )

        version = self.versions.begin()
        run_df = merged_df.withColumns(
            {_VERSION: F.lit(version), _LIVE: F.lit(keep).eqNullSafe(True)}
        )
        for name, part_df in {
            "rows": run_df.sortWithinPartitions(*self.keys),
            **(logs or {}),
        }.items():
            part_df.write.parquet(self.versions.path(f"{version}/{name}-{version}"))
        self.versions.commit(version, run_df.schema.toNullable().jsonValue())
        return _live(self._scan(self._parts("rows")[-1:]))

    def _look_up(
        self, keys_df: DataFrame, rows: int, size: int, ranges: ColumnRanges
    ) -> DataFrame:
        """Return the stored rows matching ``keys_df``, given its row count, size in bytes and value ranges."""
        candidates_df = self._scan(self._parts("rows")).filter(
            build_pushdown_filter(
                keys_df, listed=rows <= _MAX_IN_FILTER_KEYS, ranges=ranges
            )
        )
        if not fits_broadcast(self.spark, size):
            candidates_df = bloom_prefilter(candidates_df, keys_df)
        matched_df = candidates_df.join(
            apply_join_hint(keys_df, size), self.keys, "left_semi"
        )
        return _live(latest_per_key(matched_df, self.keys, [_VERSION]))

    def _paired(self, stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        row_struct = F.struct(*stored_df.columns)
        stored_structs_df = stored_df.select(*self.keys, row_struct.alias("stored"))
        return incoming_df.select(*self.keys, row_struct.alias("incoming")).join(
            stored_structs_df, self.keys, "left"
        )

    def _compact(self) -> None:
        runs = self._parts("rows")
        if len(runs) < _MOST_RUNS:
            return
        sizes, start = [Folder(self.spark, run).size() for run in runs], len(runs) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        compacted_df = self._newest(runs[start:])
        version = self.versions.begin()
        # Retain tombstones as long as an older run may still contain the deleted key.
        compacted_df = compacted_df if start else compacted_df.filter(_LIVE)
        path = self.versions.path(f"{version}/rows-{version}")
        compacted_df.repartitionByRange(*self.keys).sortWithinPartitions(
            *self.keys
        ).write.parquet(path)
        self.versions.commit(
            version,
            self.versions.current().note,
            [run.rpartition("/")[2] for run in runs[start:]],
        )


def value_ranges(*columns: Column | str) -> Column:
    """Return an aggregate expression for the min and max of each of ``columns``, cast to strings."""
    return F.array(
        *(
            F.array(F.min(column), F.max(column)).cast("array<string>")
            for column in columns
        )
    )


def build_pushdown_filter(
    df: DataFrame, listed: bool = False, ranges: ColumnRanges | None = None
) -> Column:
    """Build a Parquet pushdown filter covering all rows of ``df``: IN lists if ``listed``, otherwise min/max ranges.

    Pass ``ranges`` precomputed with :func:`value_ranges` to avoid computing them again.
    """
    if listed:
        values_by_column = df.agg(
            *(F.collect_set(name).cast("array<string>") for name in df.columns)
        ).first()
    else:
        values_by_column = ranges or df.agg(value_ranges(*df.columns)).first()[0]
    predicates = []
    for (name, data_type), values in zip(df.dtypes, values_by_column):
        # Hex literals need no escaping and protect keys from Spark's ${...} variable substitution.
        literals = [
            (
                "NULL"
                if value is None
                else f"string(X'{value.encode().hex()}')::{data_type}"
            )
            for value in values
        ]
        range_predicate = f"`{name}` >= {literals[0]} AND `{name}` <= {literals[-1]}"
        predicates.append(
            f"`{name}` IN ({', '.join(literals)})" if listed else range_predicate
        )
    return F.expr(" AND ".join(predicates))


def _live(rows: DataFrame) -> DataFrame:
    return rows.filter(_LIVE).drop(_VERSION, _LIVE)


def _resolve_merged_row(
    when: Column, update: Mapping[str, Column], combine: Mapping[str, Column]
) -> Column:
    """Build the merged row from the incoming row and the matching stored row, if any."""

    def with_overrides(struct_name: str, overrides: Mapping[str, Column]) -> Column:
        return reduce(
            lambda row, item: row.withField(*item),
            overrides.items(),
            F.col(struct_name),
        )

    return (
        F.when(F.isnull("stored"), F.col("incoming"))
        .when(
            when,
            with_overrides(
                "incoming", {**update, **combine, CREATED_IN: stored(CREATED_IN)}
            ),
        )
        .otherwise(with_overrides("stored", combine))
    )
