"""WARC 1.1 records and their Zstandard container: a dictionary in a skippable frame, then one frame per record."""

import hashlib
import io
import math
import string
import struct
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

# Magic number of the skippable dictionary frame, and the WARC-Profile URI for revisit records.
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_FRAME_HEADER_FORMAT = "<II"
_MIN_TRAINING_SAMPLES = 32


class Record(NamedTuple):
    """A parsed WARC record. Revisits have no ``payload`` but keep the original payload's size and digest."""

    page_id: int | None
    url: str
    record_type: str
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _make_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {_encode_uri(url)} {digest}')}>"


def _format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit record if an ``original`` page (``page_id``, ``url``) is given."""
    digest = hashlib.sha256(payload).hexdigest()
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return b"".join([_format_headers("WARC/1.1", headers), block, b"\r\n\r\n"])


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        headers[name.lower()] = value.strip()
    return headers


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Parse records from an uncompressed stream. Raises ``ValueError`` on a truncated record or digest mismatch."""
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise ValueError(f"Not the start of a WARC record: {version[:40]!r}")
        headers = _read_headers(stream)
        block = io.BytesIO(stream.read(int(headers.get("content-length", 0))))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"Record {headers.get('warc-record-id')} is cut off.")
        size = int(_read_headers(block)["content-length"])
        digest = headers["warc-payload-digest"].removeprefix("sha256:")
        payload = block.read() if headers["warc-type"] == "response" else None
        if payload is not None and (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        ) != (size, digest):
            raise ValueError(
                f"Record {headers['warc-record-id']} doesn't match its digest."
            )
        page_id, refers_to = (
            int(headers[key]) if key in headers else None
            for key in ("page-id", "refers-to-page-id")
        )
        yield Record(
            page_id,
            headers["warc-target-uri"],
            headers["warc-type"],
            payload,
            size,
            digest,
            refers_to,
        )


def train_dictionary(
    records: Sequence[bytes], dict_size: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary of up to ``dict_size`` bytes, or smaller if there is too little data to justify that size."""
    dict_size = min(dict_size, max(1024, sum(map(len, records)) // 16))
    # Repeat and truncate the records: the trainer fails on too few samples and gains little from long ones.
    samples = [record[: 2**16] for record in records] * math.ceil(
        _MIN_TRAINING_SAMPLES / len(records)
    )
    return zstandard.train_dictionary(dict_size, samples, k=256, d=8)


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build an archive's first frame, which contains the compressed dictionary."""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return (
        struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_FRAME_MAGIC, len(content))
        + content
    )


def open_archive(stream: BinaryIO) -> zstandard.ZstdDecompressor:
    """Read the dictionary frame at the start of ``stream`` and return a decompressor for the remaining frames."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, stream.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != _DICTIONARY_FRAME_MAGIC:
        raise ValueError("The archive doesn't start with a dictionary frame.")
    content = stream.read(size)
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.decompress(content)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
