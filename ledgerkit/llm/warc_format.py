"""Encoding and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

# A blank line ends a header, and the same four bytes end a record.
BLANK_LINE = b"\r\n\r\n"
HTTP_RESPONSE = "application/http;msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# A gzip member ends in its little-endian uncompressed size. Up to this size, the last byte is zero.
_MAX_GZIP_MEMBER_BYTES = (1 << 24) - 1
_VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HTTP_HEAD = re.compile(rb"HTTP/[\d.]+ +(\d{3})(.*?)\r?\n\r?\n", re.DOTALL)
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\s*$")


class Record(NamedTuple):
    """A parsed record: header fields keyed by lower-cased name, content block, and any error."""

    fields: dict[str, str]
    block: bytes
    problem: str | None = None

    def number(self, field: str) -> int | None:
        value = self.fields.get(field, "")
        return int(value) if value.isdecimal() and len(value) < 19 else None


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Format a record as bytes, without its terminating blank line."""
    all_fields = {**fields, "Content-Length": len(block)}.items()
    header = "".join(
        f"{name}: {value}\r\n" for name, value in all_fields if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b" % (header.encode(), block)


def compress_record(record: bytes) -> bytes:
    """Compress a formatted record and its terminator as one gzip member, or several from 16 MiB.

    Indexes and replay tools rely on this to read a record by its offset. The last byte is zero.
    """
    data = record + BLANK_LINE
    parts = (
        data[start : start + _MAX_GZIP_MEMBER_BYTES]
        for start in range(0, len(data), _MAX_GZIP_MEMBER_BYTES)
    )
    return b"".join(gzip.compress(part, compresslevel=6, mtime=0) for part in parts)


def parse_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Parse records from an arbitrarily chunked byte stream, buffering one record at a time.

    Unparseable bytes are yielded as a record marked ``malformed``, and parsing resumes at the next
    header. If the stream ends inside a block, its record is marked ``truncated``.
    """
    chunks, buffer = iter(chunks), bytearray()

    def read_more() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    def read_bytes(count: int) -> bytes:
        while len(buffer) < count and read_more():
            pass
        data = bytes(buffer[:count])
        del buffer[:count]
        return data

    while buffer or read_more():
        while (end := buffer.find(BLANK_LINE)) < 0 and read_more():
            pass
        header = read_bytes(end + len(BLANK_LINE) if end >= 0 else len(buffer))
        if not header.strip():
            continue
        version = _VERSION.search(header)
        record = Record(
            _parse_fields(header[version.end() :]) if version else {}, header
        )
        if (length := record.number("content-length")) is None:
            yield record._replace(problem="malformed")
            continue
        if invalid_prefix := header[: version.start()].strip():
            yield Record({}, invalid_prefix, "malformed")
        block = read_bytes(length)
        terminator = read_bytes(len(BLANK_LINE))
        if terminator != BLANK_LINE:
            buffer[:0] = terminator
        problem = (
            "truncated" if len(terminator) < len(BLANK_LINE) else "length_mismatch"
        )
        yield Record(
            record.fields, block, None if terminator == BLANK_LINE else problem
        )


def join_segments(segments: Iterable[Record]) -> Record:
    """Reassemble a logical record from its segments, which must be sorted by segment number.

    Duplicate segments are dropped. The result has the fields of the first segment.
    """
    deduped: list[Record] = []
    problem = None
    for segment in segments:
        number = segment.number("warc-segment-number")
        if deduped and number == deduped[-1].number("warc-segment-number"):
            problem = (
                problem
                if segment.block == deduped[-1].block
                else "conflicting_segments"
            )
            continue
        deduped.append(segment)
        problem = (
            problem
            or segment.problem
            or (None if number == len(deduped) else "missing_segment")
        )

    block = b"".join(segment.block for segment in deduped)
    if (total_length := deduped[-1].number("warc-segment-total-length")) != len(block):
        problem = problem or (
            "missing_segment" if total_length is None else "length_mismatch"
        )
    return Record(deduped[0].fields, block, problem)


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked body, dropping extensions and trailers; return ``None`` if malformed."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        end = min(size_line.end() + size, len(body))
        if not (line_end := _LINE_END.match(body, end)):
            break
        chunks.append(body[size_line.end() : end])
        offset = line_end.end()
    return None


def parse_http_response(record: Record) -> tuple[int | None, bytes | None]:
    """Return a record's HTTP status and payload, or ``(None, block)`` if it has no response."""
    is_http = (
        record.fields.get("content-type", "").lower().startswith("application/http")
    )
    if not is_http or not (head := _HTTP_HEAD.match(record.block)):
        return None, record.block
    body = record.block[head.end() :]
    return int(head[1]), (
        decode_chunked(body) if body and _CHUNKED.search(head[2]) else body
    )


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n"))
    return {name.lower(): value.strip() for name, colon, value in lines if colon}
