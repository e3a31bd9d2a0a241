"""Warehouse with a raw table namespace and a model namespace, both registered in the Spark catalog."""

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.schemas import RAW_TABLE_SCHEMAS, get_raw_schema
from courtside.session import new_work_dir
from courtside.settings import PipelineVariant
from courtside.sources.batches import BATCH_COLUMN
from courtside.sources.folders import Folder, VersionedFolder

# Lineage columns of the raw tables, in addition to the batch column: the ID of the source upload or fetch,
# and the row's position within it.
SOURCE_ID = "_source_id"
RECORD_NO = "_record_no"

SNAPSHOT = "snapshot"

_VARIANT_FILE = "variant"


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _parse_batch_from_path(partition_path: str) -> str:
    return unquote(partition_path.rpartition(f"{BATCH_COLUMN}=")[2])


class ModelBuild:
    """An in-progress build of model tables that have not been published yet."""

    def __init__(self, output_dir: str, published_models: Mapping[str, dict]):
        self.folder = output_dir
        self.written: dict[str, dict] = {}
        self.kept: set[str] = set()
        self._published = published_models

    def is_current(self, name: str, source_revision: str) -> bool:
        """Return whether the published model ``name`` was built from ``source_revision``."""
        return (
            name in self._published
            and self._published[name]["source"] == source_revision
        )

    def materialize_table(
        self, df: DataFrame, name: str, source_revision: str | None = None
    ) -> DataFrame:
        """Write the model ``name``, record its ``source_revision`` and read it back for downstream models."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
        self.written[name] = {
            "columns": materialized_df.schema.toDDL(),
            "source": source_revision,
        }
        return materialized_df

    def materialize_batches(
        self, df: DataFrame, name: str, fingerprints: dict[str, str], only_stale: bool
    ) -> None:
        """Write a model with one partition per raw batch. ``fingerprints`` is keyed by partition directory.

        With ``only_stale``, published partitions with an unchanged fingerprint are neither read nor rewritten.
        """
        previous = (
            self._published[name]["source"]
            if only_stale and name in self._published
            else {}
        )
        unchanged = {
            partition
            for partition, fingerprint in fingerprints.items()
            if previous.get(partition) == fingerprint
        }
        self.kept |= {f"{name}/{partition}" for partition in unchanged}
        if unchanged:
            df = df.filter(
                F.col(BATCH_COLUMN).isin(
                    *map(_parse_batch_from_path, fingerprints.keys() - unchanged)
                )
            )
        df.write.partitionBy(BATCH_COLUMN).parquet(f"{self.folder}/{name}")
        self.written[name] = {
            "columns": df.schema.toNullable().toDDL(),
            "source": fingerprints,
        }


class Warehouse:
    """Manages the ``<namespace>_raw`` and ``<namespace>_models`` namespaces and their files under ``root``.

    All state is persisted under ``root``, so a session with an empty catalog can resume from a previous one.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        root: str,
        variant: PipelineVariant = PipelineVariant.ELT,
    ):
        if not re.fullmatch(r"[A-Za-z_]\w*", namespace, re.ASCII):
            raise ValueError(f"Not a valid namespace: {namespace!r}")
        self.spark = spark
        self.variant = PipelineVariant(variant)
        self.namespace = namespace
        self.raw_namespace = f"{namespace}_raw"
        self.model_namespace = f"{namespace}_models"
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self.model_versions = VersionedFolder(spark, f"{self.root}/models")

    @classmethod
    def fresh(
        cls, spark: SparkSession, variant: PipelineVariant = PipelineVariant.ELT
    ) -> Self:
        """Create an empty, isolated warehouse in the shared work directory."""
        root = new_work_dir(spark, str(variant))
        return cls(spark, root.rsplit("/", 1)[1].replace("-", "_"), root, variant)

    def quarantine_path(self, input_type: str) -> str:
        """Return the quarantine path for ``input_type`` data that cannot be loaded."""
        return f"{self.root}/quarantine/{input_type}"

    def new_log_path(self, input_type: str) -> str:
        """Return a unique directory path for one run's ``input_type`` log."""
        return f"{self.root}/logs/{input_type}/{uuid.uuid4().hex[:12]}"

    def create_raw_tables(
        self, tables: Iterable[str] = tuple(RAW_TABLE_SCHEMAS)
    ) -> None:
        """Create the namespaces and raw tables if they do not exist. Existing data is preserved."""
        if not self._folder.exists(_VARIANT_FILE):
            self._folder.write_text(_VARIANT_FILE, self.variant)
        elif (stored_variant := self._folder.read_text(_VARIANT_FILE)) != self.variant:
            raise ValueError(
                f"{self.root} is an {stored_variant} warehouse, and can't be used as {self.variant}."
            )
        for namespace, subdir in (
            (self.raw_namespace, "raw"),
            (self.model_namespace, "models"),
        ):
            location = sql_text(f"{self.root}/{subdir}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {location}"
            )
        for table in tables:
            qualified_name = f"{self.raw_namespace}.{table}"
            needs_recovery = self._folder.exists(
                f"raw/{table}"
            ) and not self.spark.catalog.tableExists(qualified_name)
            self.spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {qualified_name} (
                        {get_raw_schema(table, self.variant).toDDL()},
                        {SOURCE_ID} bigint, {RECORD_NO} int, {BATCH_COLUMN} string)
                    USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
                    PARTITIONED BY ({BATCH_COLUMN}) LOCATION {sql_text(f"{self.root}/raw/{table}")}"""
            )
            if needs_recovery:
                self.spark.catalog.recoverPartitions(qualified_name)

    def link_table(self, table: str, schema_ddl: str, path: str) -> str:
        """Register an external Parquet table in the raw namespace and return its qualified name."""
        qualified_name = f"{self.raw_namespace}.{table}"
        self._point_at(qualified_name, schema_ddl, Folder(self.spark, path).path)
        return qualified_name

    def attach(self) -> None:
        """Create missing raw tables and register everything stored under ``root`` in this session's catalog."""
        self.create_raw_tables()
        current_version = self.model_versions.current()
        if current_version:
            self.staging_views()
            self._register_models(current_version.note)

    def scan_table(self, name: str) -> DataFrame:
        """Read a raw table, staging view or model."""
        namespace = (
            self.raw_namespace if name in RAW_TABLE_SCHEMAS else self.model_namespace
        )
        return self.spark.table(f"{namespace}.{name}")

    def load_append(
        self, df: DataFrame, table: str, batch_id: str | None = None
    ) -> None:
        """Load ``df`` into a raw table's ``batch_id`` partition, or into the partitions in its ``_batch`` column.

        An existing partition is overwritten only after all its new rows are written. Reloading a batch is
        idempotent, and a failed or empty load leaves the partition unchanged.
        """
        missing_cols = {
            name: F.lit(None)
            for name in (SOURCE_ID, RECORD_NO)
            if name not in df.columns
        }
        lineage_df = df.withColumns(
            missing_cols
            if batch_id is None
            else {**missing_cols, BATCH_COLUMN: F.lit(batch_id)}
        )
        aligned_df = lineage_df.select(
            *get_raw_schema(table, self.variant).names,
            SOURCE_ID,
            RECORD_NO,
            BATCH_COLUMN,
        )
        aligned_df.write.insertInto(f"{self.raw_namespace}.{table}", overwrite=True)
        # A streaming micro-batch writes through a separate session, which leaves this session's file listing stale.
        self.spark.catalog.refreshTable(f"{self.raw_namespace}.{table}")
        self.record_batches(table, {})

    def has_snapshot(self, table: str) -> bool:
        """Return whether a raw table has a snapshot partition."""
        return self._folder.exists(f"raw/{table}/{BATCH_COLUMN}={SNAPSHOT}")

    def replace_snapshot(self, df: DataFrame, table: str) -> None:
        """Overwrite the table's snapshot partition with ``df``, unless the load fails or ``df`` is empty."""
        self.load_append(df, table, SNAPSHOT)

    def loaded_batches(self, table: str) -> dict[str, Any]:
        """Return the batches in a raw table's load log, each with its source metadata."""
        log_entry = self._load_log(table).current()
        return log_entry.note if log_entry else {}

    def record_batches(self, table: str, batches: Mapping[str, Any]) -> None:
        """Commit a new version of a raw table's load log, adding the completed ``batches``."""
        log = self._load_log(table)
        log.commit(log.begin(), {**self.loaded_batches(table), **batches})

    def revision(self, table: str) -> str:
        """Return a revision ID that changes with every load into a raw table."""
        return self._load_log(table).begin()

    def batch_marks(self, table: str) -> dict[str, str]:
        """Map each partition directory of a raw table to a fingerprint: a file name that changes on every write."""
        partition_dirs = self._folder.find(f"raw/{table}/{BATCH_COLUMN}=*")
        part_files = {
            path.rpartition("/")[2]: next(self._folder.find(f"{path}/part-*"), "")
            for path in partition_dirs
        }
        return {
            partition: file_path.rpartition("/")[2]
            for partition, file_path in part_files.items()
        }

    def _load_log(self, table: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/load_log/{table}")

    def staging_views(self, tables: Iterable[str] = tuple(RAW_TABLE_SCHEMAS)) -> None:
        """Create a pass-through ``staging_<table>`` view of each raw table's data and batch columns."""
        for table in tables:
            columns = ", ".join(
                [*get_raw_schema(table, self.variant).names, BATCH_COLUMN]
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.model_namespace}.staging_{table} AS "
                f"SELECT {columns} FROM {self.raw_namespace}.{table}"
            )

    @contextmanager
    def model_build(self) -> Iterator[ModelBuild]:
        """Yield a model build and publish its tables only if the whole block succeeds."""
        new_version = self.model_versions.begin()
        current_version = self.model_versions.current()
        published_models = current_version.note if current_version else {}
        build = ModelBuild(self.model_versions.path(new_version), published_models)
        yield build
        if build.written:
            rebuilt_parts = {
                part
                for part in (current_version.parts if current_version else ())
                if part.partition("/")[0] in build.written
            }
            self.model_versions.commit(
                new_version,
                {**published_models, **build.written},
                rebuilt_parts - build.kept,
            )
            self._register_models(build.written)

    def _register_models(self, names: Iterable[str]) -> None:
        current_version = self.model_versions.current()
        for name in names:
            table = f"{self.model_namespace}.{name}"
            schema_ddl = current_version.note[name]["columns"]
            if name in current_version.parts:
                self._point_at(table, schema_ddl, current_version.parts[name])
            else:
                partition_dirs = [
                    path
                    for part, path in current_version.parts.items()
                    if part.startswith(f"{name}/")
                ]
                self._point_at_batches(table, schema_ddl, partition_dirs)

    def _point_at(self, name: str, schema_ddl: str, path: str) -> None:
        catalog = self.spark.catalog
        if (
            catalog.tableExists(name)
            and BATCH_COLUMN not in schema_ddl
            and self.spark.table(name).schema.toDDL() == schema_ddl
        ):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_text(path)}")
        else:
            self._redefine(
                name, f"({schema_ddl}) USING parquet LOCATION {sql_text(path)}"
            )

    def _point_at_batches(
        self, name: str, schema_ddl: str, partition_dirs: list[str]
    ) -> None:
        location = sql_text(partition_dirs[-1].rpartition("/")[0])
        self._redefine(
            name,
            f"({schema_ddl}) USING parquet PARTITIONED BY ({BATCH_COLUMN}) LOCATION {location}",
        )
        partition_specs = (
            f"PARTITION ({BATCH_COLUMN} = {sql_text(_parse_batch_from_path(path))}) LOCATION {sql_text(path)}"
            for path in partition_dirs
        )
        self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(partition_specs)}")

    def _redefine(self, name: str, definition: str) -> None:
        # Dropping an external table removes its schema and partition metadata but keeps its data files.
        if (
            self.spark.catalog.tableExists(name)
            and self.spark.catalog.getTable(name).tableType == "EXTERNAL"
        ):
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(f"CREATE TABLE {name} {definition}")
