"""Landing zone I/O: per-feed file formats, and publishing and listing of individual files."""

import os
import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from courtside.schemas import STATS_TABLES
from courtside.session import materialize, materialize_with_metrics
from courtside.sources import files
from courtside.sources.folders import to_arrow_path

_FORMATS = {
    "scores": (files.write_json_records, files.load_json_typed),
    "news": (files.write_parquet, files.load_parquet_by_name),
    "player_stats": (files.write_csv, files.load_csv_positional),
    "top_100": (files.write_json_records, files.load_json_typed),
}

# Stats files use the uppercased column names as field names, except for these two columns.
_STATS_FIELDS = {"mins": "MIN", "season_rank": "RANK"}

PARTIAL_FILE_PATTERN = r"(\A|/)\.[0-9a-f]{32}\.partial\z"
"""Matches the temporary files that :func:`publish_files` is still writing."""

METADATA_FILE_PATTERN = (
    r"(\A|/)(_SUCCESS|\.[^/]*\.(crc|partial|courtside))\z|(\A|/)_temporary/"
)
"""Matches partial files, plus the markers, checksums and uncommitted output left by Spark's writers."""

_FILE_BATCH_SIZE = 64


def field_name(feed: str, column: str) -> str:
    """Map a table column to its field name in the files of ``feed``."""
    return _STATS_FIELDS.get(column, column.upper()) if feed in STATS_TABLES else column


def land(rows: DataFrame, feed: str, path: str, by: str | None = None) -> None:
    """Write ``rows`` to ``path`` in the format of ``feed``, partitioned on the column ``by`` if given."""
    write, _ = _FORMATS[feed]
    write(rows.toDF(*(field_name(feed, name) for name in rows.columns)), path, by)


def read_landed(
    reader: files.Reader, feed: str, path: str, schema: StructType
) -> DataFrame:
    """Read the files of ``feed`` at ``path``, strictly enforcing ``schema``."""
    _, load = _FORMATS[feed]
    file_schema = StructType(
        [StructField(field_name(feed, field.name), field.dataType) for field in schema]
    )
    return (
        load(reader, path, file_schema).select(*file_schema.names).toDF(*schema.names)
    )


def publish_files(objects_df: DataFrame, landing_dir: str) -> None:
    """Write each row's ``body`` to the relative path ``object_key`` under ``landing_dir``, from the executors.

    Each file is written to a temporary path in the same folder and then renamed, so task retries are idempotent
    and readers never see a partial file. A key that would escape the landing folder fails the job.
    """
    location = to_arrow_path(objects_df.sparkSession, landing_dir)

    def write_files(batches):
        filesystem, root = fs.FileSystem.from_uri(location)
        for batch in batches:
            for key, body in zip(
                batch["object_key"].to_pylist(), batch["body"], strict=True
            ):
                *parents, name = segments = key.split("/")
                if {"", ".", ".."} & set(segments):
                    raise ValueError(
                        f"Not a relative path inside the landing folder: {key!r}"
                    )
                folder = "/".join([root, *parents])
                temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
                filesystem.create_dir(folder)
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as output:
                    output.write(body.as_buffer())
                filesystem.move(temp_path, f"{folder}/{name}")
            yield batch.select(["object_key"])

    objects_df.select("object_key", "body").mapInArrow(
        write_files, "object_key string"
    ).count()


def _repartition_paths(paths_df: DataFrame) -> DataFrame:
    """Repartition with an explicit partition count, since adaptive execution can't estimate the work per path."""
    return paths_df.repartition(
        paths_df.sparkSession.sparkContext.defaultParallelism, "path"
    )


def _iter_dir_entries(root: str, folder: str) -> Iterator[tuple]:
    """Lazily yield the entries of a mounted folder, without sizes or modification times."""
    try:
        entries = os.scandir(f"{root}/{folder}")
    except FileNotFoundError:
        return
    with entries:
        yield from (
            (entry.path.removeprefix(f"{root}/"), entry.is_dir(), None, None)
            for entry in entries
        )


def _file_infos_to_rows(root: str, infos: list[fs.FileInfo]) -> Iterator[tuple]:
    existing = (info for info in infos if info.type != fs.FileType.NotFound)
    return (
        (info.path.removeprefix(f"{root}/"), not info.is_file, info.size, info.mtime)
        for info in existing
    )


def list_landing_files(
    spark: SparkSession, landing_dir: str, hidden: str = METADATA_FILE_PATTERN
) -> DataFrame:
    """List the ``path``, ``size_bytes`` and ``modified_at`` (UTC) of each file under ``landing_dir``.

    Paths matching the ``hidden`` regex are excluded. Unlike Spark's file sources, this includes empty files.
    The tree is traversed breadth-first, with each level's folders distributed across tasks. On a mounted file
    system, entry names are streamed in batches and file metadata is then fetched in parallel across all tasks.
    On other file systems, a single task receives all of a folder's entries at once.
    """
    location = to_arrow_path(spark, landing_dir)
    is_mounted = location.startswith("/")
    entry_type = pa.struct(
        {
            "path": pa.string(),
            "is_folder": pa.bool_(),
            "size_bytes": pa.int64(),
            "modified_at": pa.timestamp("us"),
        }
    )

    def to_record_batches(entries):
        return (
            pa.RecordBatch.from_struct_array(pa.array(chunk, entry_type))
            for chunk in batched(entries, 10_000)
        )

    def list_entries(batches):
        filesystem, root = fs.FileSystem.from_uri(location)
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            selector = fs.FileSelector(f"{root}/{folder}", allow_not_found=True)
            entries = (
                _iter_dir_entries(root, folder)
                if is_mounted
                else _file_infos_to_rows(root, filesystem.get_file_info(selector))
            )
            yield from to_record_batches(entries)

    def fetch_metadata(batches):
        filesystem, root = fs.FileSystem.from_uri(location)
        for batch in batches:
            infos = filesystem.get_file_info(
                [f"{root}/{path}" for path in batch["path"].to_pylist()]
            )
            yield from to_record_batches(_file_infos_to_rows(root, infos))

    level_dfs = []
    folders_df = spark.sql("SELECT '' AS path")
    pending_count = 1
    while pending_count:
        entries_df = folders_df.mapInArrow(
            list_entries,
            "path string, is_folder boolean, size_bytes long, modified_at timestamp_ntz",
        )
        level_df, metrics = materialize_with_metrics(
            entries_df, folders=F.count_if("is_folder")
        )
        folders_df = _repartition_paths(level_df.filter("is_folder").select("path"))
        pending_count = metrics["folders"]
        level_dfs.append(level_df)
    listing_df = reduce(DataFrame.union, level_dfs).filter(
        ~F.col("is_folder") & ~F.col("path").rlike(hidden)
    )
    if is_mounted:
        listing_df = materialize(
            _repartition_paths(listing_df).mapInArrow(fetch_metadata, listing_df.schema)
        )
    return listing_df.drop("is_folder")


def with_contents(listing_df: DataFrame, landing_dir: str) -> DataFrame:
    """Add a binary ``content`` column, read from each file's ``path`` under ``landing_dir``."""
    location = to_arrow_path(listing_df.sparkSession, landing_dir)

    def read_files(batches):
        filesystem, root = fs.FileSystem.from_uri(location)

        def read_bytes(path: str) -> bytes:
            with filesystem.open_input_stream(
                f"{root}/{path}", compression=None
            ) as stream:
                return stream.read()

        for batch in batches:
            for start in range(0, len(batch), _FILE_BATCH_SIZE):
                chunk = batch.slice(start, _FILE_BATCH_SIZE)
                yield chunk.append_column(
                    "content",
                    pa.array(map(read_bytes, chunk["path"].to_pylist()), pa.binary()),
                )

    return _repartition_paths(listing_df).mapInArrow(
        read_files, f"{listing_df.schema.toNullable().toDDL()}, content binary"
    )
