import hashlib
import io
import re
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from courtside.llm import queries, sql, warc, warc_format
from courtside.llm.tables import SCHEMAS, read_table
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import random_text, table, with_conflicting_columns

CAPTURED_AT = datetime(2024, 6, 21, tzinfo=UTC)


def test_writes_dictionary_then_one_zstd_frame_per_record(spark, data_dirs, tmp_path):
    pages_df = read_table(spark, data_dirs["medium"], "pages")
    small_file_config = warc.CompressionConfig(sample_bytes=200_000, file_bytes=150_000)
    index = warc.write_archives(
        pages_df, str(tmp_path), CAPTURED_AT, compression=small_file_config
    ).collect()
    html_by_id = dict(pages_df.select("page_id", "html").collect())
    size_without_dictionary = 0
    assert len(index) == len(html_by_id) and {row.file for row in index} == {
        file.name for file in tmp_path.iterdir()
    }
    assert len({row.file for row in index}) > 1

    for page_id, file, offset, length in index:
        content = (tmp_path / file).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = content[offset : offset + length]
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        record = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            f"\r\n\r\n{html_by_id[page_id]}\r\n\r\n".encode()
        )
        size_without_dictionary += len(
            zstandard.compress(record, small_file_config.level)
        )
    assert sum(row.length for row in index) < 0.85 * size_without_dictionary


def test_round_trips_edge_case_rows_and_revisit_records(spark, as_if_large, tmp_path):
    duplicate = "é" * 50
    short = "x" * 99
    long = "\r\n\r\nWARC/1.1\r\n" + random_text(1, 100_000)
    cases = [
        (1, None, None),
        (2, "", None),
        (3, short, None),
        (4, short, None),
        (5, duplicate, None),
        (5, duplicate, None),
        (None, duplicate, 5),
        (None, long, None),
        *((key, duplicate, 5) for key in range(6, 200)),
    ]
    rows = [
        (key, "http://example.org/é\r\nWARC-Type: x" if key else None, html)
        for key, html, _ in cases
    ]
    pages_df = with_conflicting_columns(
        table(spark, SCHEMAS["pages"], rows), "payload", "original"
    )
    records_df = warc.read_archives(
        warc.write_archives(pages_df, str(tmp_path), CAPTURED_AT), str(tmp_path)
    )

    def build_expected_row(key, html, original_id):
        payload = (html or "").encode()
        url = "http://example.org/%C3%A9%0D%0AWARC-Type:%20x" if key else "about:blank"
        type_and_payload = ("revisit", None) if original_id else ("response", payload)
        return (
            key,
            url,
            *type_and_payload,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            original_id,
        )

    assert_rows(records_df, [build_expected_row(*case) for case in cases])


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_write_archives_is_idempotent(spark, tmp_path, rows):
    for _ in range(2):
        index_df = warc.write_archives(
            table(spark, SCHEMAS["pages"], rows).coalesce(1), str(tmp_path), CAPTURED_AT
        )
    assert (
        warc.read_archives(index_df, str(tmp_path)).count()
        == len(list(tmp_path.iterdir()))
        == len(rows)
    )


def test_revisit_refers_to_original_response_record_id():
    response = warc_format.format_record(1, "http://example.org/a", b"same", None, "")
    revisit = warc_format.format_record(
        2, None, b"same", {"page_id": 1, "url": "http://example.org/a"}, ""
    )
    assert (
        re.search(rb"WARC-Record-ID: (\S+)", response)[1]
        == re.search(rb"WARC-Refers-To: (\S+)", revisit)[1]
    )
    assert b"same" not in revisit


def test_rejects_corrupt_records():
    record = warc_format.format_record(1, None, b"payload", None, "")
    # Deliberately corrupted for the test.
    for corrupt_record in (
        record[:-6],
        record.replace(b"payload\r\n", b"paylord\r\n"),
        b"junk" + record,
    ):
        with pytest.raises(ValueError):
            list(warc_format.parse_records(io.BytesIO(corrupt_record)))


def test_round_trip_matches_sql_on_sample_pages(spark, data_dirs):
    result_df = queries.archive_round_trip(spark, data_dirs["medium"])
    assert_matches_sql(result_df, sql.ARCHIVE_ROUND_TRIP, data_dirs["medium"])
