"""Write pages to dictionary-compressed WARC files and read them back."""

import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm import warc_format
from courtside.llm.tables import map_rows, clean_text
from courtside.operators.joins import join_group_summary
from courtside.session import materialize
from courtside.sources.folders import to_arrow_path

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
    }
)


@dataclass(frozen=True)
class CompressionConfig:
    """Each file has a dictionary trained on its first ``sample_bytes`` of records and rolls over at ``file_bytes``."""

    level: int = 6
    dictionary_bytes: int = 112_640
    sample_bytes: int = 2**22
    file_bytes: int = 2**28


def _take_records_by_size(records: Iterator[tuple], size: int) -> list[tuple]:
    batch = []
    while size > 0 and (item := next(records, None)):
        batch.append(item)
        size -= len(item[1])
    return batch


def _write_files(
    records: Iterator[tuple], location: str, compression: CompressionConfig
) -> Iterator[tuple]:
    """Write a partition's (page id, record) pairs, yielding an index row for each once its file is committed.

    Each file is written to a hidden temporary path, then renamed to include its content hash. Readers therefore
    never see a partial file, and two attempts of a task can't overwrite each other's file with different bytes.
    """
    filesystem, folder = fs.FileSystem.from_uri(location)
    file_idx = 0
    while sample := _take_records_by_size(records, compression.sample_bytes):
        dictionary = warc_format.train_dictionary(
            [record for _, record in sample], compression.dictionary_bytes
        )
        compressor = zstandard.ZstdCompressor(
            level=compression.level, dict_data=dictionary, write_checksum=True
        )
        temp_path, hasher, index_entries = (
            f"{folder}/.{uuid.uuid4().hex}.partial",
            hashlib.sha256(),
            [],
        )
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as output:
            offset = output.write(warc_format.build_dictionary_frame(dictionary))
            for page_id, record in chain(sample, records):
                frame = compressor.compress(record)
                index_entries.append((page_id, offset, len(frame)))
                hasher.update(frame)
                offset += output.write(frame)
                if offset >= compression.file_bytes and len(index_entries) >= len(
                    sample
                ):
                    break
        name = f"pages-{TaskContext.get().partitionId():05d}-{file_idx:03d}-{hasher.hexdigest()[:16]}.warc.zst"
        filesystem.move(temp_path, f"{folder}/{name}")
        file_idx += 1
        yield from (
            (page_id, name, offset, length) for page_id, offset, length in index_entries
        )


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's id, url and payload, plus the ``original`` page for revisits (null otherwise)."""
    df = pages.select(
        F.col("page_id").cast("long"),
        clean_text("url").alias("url"),
        clean_text("html").cast("binary").alias("payload"),
    )
    df = df.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    can_be_original = F.isnotnull("page_id") & (
        F.octet_length("payload") >= min_revisit_bytes
    )
    original = F.min(F.when(can_be_original, F.struct("page_id", "url"))).alias(
        "original"
    )
    duplicates = (
        df.groupBy("digest")
        .agg(original, F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    joined = join_group_summary(df, duplicates, ["digest"], "left")
    return joined.select(
        "page_id",
        "url",
        "payload",
        F.when(is_revisit, F.col("original")).alias("original"),
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 100,
    compression: CompressionConfig = CompressionConfig(),
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to ``.warc.zst`` files in a shared ``folder``.

    Returns an index with each record's ``page_id``, ``file`` name, and the ``offset`` and ``length`` of its
    frame, which can be decompressed independently. The index is the source of truth for which files are valid,
    since a rerun task may leave orphan files. Nothing in the folder is deleted.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: all rows with the lowest id are written
    as responses and the rest as revisits. A null id is never a revisit target. Null html becomes an empty payload,
    a null or empty url becomes ``about:blank``, and characters not allowed in URIs are percent-encoded.
    Payloads are never truncated, other columns are ignored, and empty input writes no files.
    """
    location = to_arrow_path(pages.sparkSession, folder)
    date = f"{captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return _write_files(
            ((row[0], warc_format.format_record(*row, date)) for row in rows),
            location,
            compression,
        )

    return materialize(
        map_rows(
            _mark_duplicate_payloads(pages, min_revisit_bytes),
            write_partition,
            _INDEX_SCHEMA,
        )
    )


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Read every :class:`warc_format.Record` from the archives in ``folder`` listed in the ``file`` column.

    Each file is streamed once by a single task, and every payload is verified against its digest.
    """
    spark = files.sparkSession
    location = to_arrow_path(spark, folder)

    def read_partition(file_names: Iterator[tuple]) -> Iterator[tuple]:
        filesystem, root = fs.FileSystem.from_uri(location)
        for (name,) in file_names:
            with filesystem.open_input_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                reader = warc_format.open_archive(stream).stream_reader(
                    stream, read_across_frames=True
                )
                yield from map(
                    tuple, warc_format.parse_records(io.BufferedReader(reader))
                )

    # Set the partition count explicitly, or AQE would coalesce these small rows into a single partition.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return map_rows(
        files.select("file").distinct().repartition(n_partitions),
        read_partition,
        _RECORD_SCHEMA,
    )
