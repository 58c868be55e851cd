"""Write pages to WARC archives, and read archives with their segmented records reassembled.

Reads and writes use Spark's built-in file sources, so they work on any file system that Spark
supports and a lost executor leaves no partial file.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerkit.llm.columns import quoted_col
from ledgerkit.llm.warc_format import (
    BLANK_LINE,
    HTTP_RESPONSE,
    REVISIT_PROFILE,
    Record,
    compress_record,
    format_record,
    encode_chunked,
    join_segments,
    parse_records,
    sha1_base32,
    parse_http_response,
)
from ledgerkit.operators.dedupe import deduplicate
from ledgerkit.operators.grouping import summarize
from ledgerkit.operators.joins import join_dimension
from ledgerkit.operators.stages import StagingArea
from ledgerkit.shipping import ship_library
from ledgerkit.warehouse.files import HadoopFileSystem

Batches = Iterator[pa.RecordBatch]

PAGE_ID_FIELD = "Page-ID"
_BATCH_BYTES = 4 << 20
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_FORMATTED_SCHEMA = pa.schema({"record": pa.binary()})
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "fields": _FIELDS_TYPE,
        "problem": pa.string(),
        "block": pa.binary(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "fields": _FIELDS_TYPE,
        "n_segments": pa.int64(),
        "problem": pa.string(),
        "http_status": pa.int32(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16_384,
    chunk_bytes: int = 4_096,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write every page as an HTTP response to ``*.warc.gz`` files in the new directory ``path``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the lowest
    id is a ``response`` and the others are ``revisit`` records that refer to it. Payloads are
    encoded in chunks of ``chunk_bytes``, and a response larger than ``segment_bytes`` is split
    using ``continuation`` records. The id is stored in the ``Page-ID`` field. Each record is
    compressed separately, so that other tools can index the files and seek to it.

    A null payload is written as empty, a null or empty URL becomes ``about:blank``, and control
    characters in a URL are percent-encoded. Duplicate rows are written once. Null ids sort last.
    Payloads are never truncated, other columns are ignored, and empty input gives an empty archive.
    """
    spark = pages.sparkSession
    ship_library(spark)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    keyed_pages = (
        pages.select(
            quoted_col(id_column).alias("id"),
            quoted_col(url_column).cast("string").alias("url"),
            F.coalesce(quoted_col(payload_column).cast("binary"), F.lit(b"")).alias(
                "payload"
            ),
        )
        .withColumn("content", F.sha2("payload", 256))
        .withColumn("key", F.md5(F.to_json(F.struct("id", "url", "content"))))
    )
    with StagingArea(spark) as staging:
        revisit_candidates = keyed_pages.where(F.length("payload") >= min_revisit_bytes)
        revisits = _find_revisits(staging.write(revisit_candidates.drop("payload")))
        # Shuffle payloads once, on a per-row key, so that duplicate payloads do not cause skew.
        joined = deduplicate(keyed_pages, ["key"]).join(revisits, "key", "left")
        records = joined.select(
            "key", "id", "url", "payload", "original.key", "original.url"
        )
        formatted = records.toDF(
            *"key id url payload first_key first_url".split()
        ).mapInArrow(
            _RecordFormatter(date, segment_bytes, chunk_bytes).format,
            from_arrow_schema(_FORMATTED_SCHEMA),
        )
        # Drop each record's trailing zero byte; the text writer adds it back as the line separator.
        lines = formatted.selectExpr("string(substr(record, 1, length(record) - 1))")
        lines.write.text(path, compression="none", lineSep="\0")
    fs = HadoopFileSystem(spark, path)
    for name in fs.entries(fs.root):
        fs.rename(f"{fs.root}/{name}", f"{fs.root}/{name.replace('.txt', '.warc.gz')}")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.warc.gz`` and ``*.warc`` files under ``path``, one row per logical record.

    The columns are ``record_id``, ``record_type``, ``target_uri``, all header ``fields`` keyed by
    lower-cased name, ``n_segments``, ``problem``, ``http_status``, ``payload_digest`` (base32
    SHA-1) and ``payload``, without HTTP headers and transfer framing. A revisit has its declared
    digest and no payload.

    A record's segments may be spread across files, out of order or duplicated; only segments are
    shuffled. A corrupt record is returned without a payload, and ``problem`` gives the reason:
    ``malformed``, ``truncated``, ``missing_segment``, ``conflicting_segments``,
    ``length_mismatch``, ``bad_chunking`` or ``digest_mismatch``.

    Compressed files of any size are streamed; an uncompressed file must fit in memory.
    """
    ship_library(spark)
    chunks = _read_file_chunks(spark, path)
    segments = chunks.mapInArrow(_extract_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    reassembled = (
        segments.repartition("origin")
        .sortWithinPartitions("origin", "number")
        .mapInArrow(_reassemble_records, from_arrow_schema(_RECORD_SCHEMA))
    )
    unsegmented = chunks.mapInArrow(
        _decode_unsegmented_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    return unsegmented.union(reassembled).selectExpr(
        "coalesce(fields['warc-segment-origin-id'], fields['warc-record-id']) AS record_id",
        "fields['warc-type'] AS record_type",
        "fields['warc-target-uri'] AS target_uri",
        "*",
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Map each duplicate page's ``key`` to its ``original``, the first page with that content."""
    originals = summarize(
        pages, ["content"], "min(struct(id IS NULL, id, key, url)) AS original"
    )
    duplicates = join_dimension(
        pages.select("content", "key"), originals, ["content"]
    ).where("key != original.key")
    return deduplicate(duplicates.select("key", "original"), ["key"])


@dataclass(frozen=True)
class _RecordFormatter:
    date: str
    segment_bytes: int
    chunk_bytes: int

    def format(self, batches: Batches) -> Batches:
        records = chain.from_iterable(
            self._records_of(*page) for page in _rows(batches)
        )
        return _batch_rows(
            ((compress_record(record),) for record in records), _FORMATTED_SCHEMA
        )

    def _records_of(
        self,
        key: str,
        page_id: object,
        url: str,
        payload: bytes,
        first_key: str,
        first_url: str,
    ) -> Iterator[bytes]:
        origin_id = uuid.UUID(key, version=3)
        common_fields = {
            "WARC-Date": self.date,
            "WARC-Target-URI": _escape_header_value(url or "about:blank"),
        }
        fields = {
            "WARC-Type": "revisit" if first_key else "response",
            "WARC-Record-ID": f"<{origin_id.urn}>",
            **common_fields,
            PAGE_ID_FIELD: (
                None if page_id is None else _escape_header_value(str(page_id))
            ),
            "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
            "Content-Type": HTTP_RESPONSE,
        }
        if first_key:
            revisit_fields = {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": f"<{uuid.UUID(first_key, version=3).urn}>",
                "WARC-Refers-To-Target-URI": _escape_header_value(
                    first_url or "about:blank"
                ),
                "WARC-Refers-To-Date": self.date,
            }
            yield format_record(fields | revisit_fields, _HTTP_HEAD)
            return

        block = _HTTP_HEAD + encode_chunked(payload, self.chunk_bytes)
        starts = range(0, len(block), self.segment_bytes)
        for number, start in enumerate(starts, 1):
            if number > 1:
                fields = {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": f"<{uuid.uuid3(origin_id, str(number)).urn}>",
                    **common_fields,
                    "WARC-Segment-Origin-ID": f"<{origin_id.urn}>",
                    "WARC-Segment-Total-Length": (
                        len(block) if number == len(starts) else None
                    ),
                }
            fields["WARC-Segment-Number"] = number if len(starts) > 1 else None
            yield format_record(fields, block[start : start + self.segment_bytes])


def _escape_header_value(value: str) -> str:
    return quote(value, safe=string.punctuation)


def _read_file_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``file`` as consecutive byte chunks in one task, since gzip is not splittable."""
    compressed = spark.read.text(
        path,
        lineSep=BLANK_LINE.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    uncompressed = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc", recursiveFileLookup=True
    )
    file_col = F.col("_metadata.file_path").alias("file")
    chunk_col = F.concat(F.col("value").cast("binary"), F.lit(BLANK_LINE)).alias(
        "piece"
    )
    return compressed.select(file_col, chunk_col).union(
        uncompressed.select(file_col, "content")
    )


def _parse_file_chunks(batches: Batches) -> Iterator[Record]:
    for _, file_rows in groupby(_rows(batches), itemgetter(0)):
        yield from parse_records(chunk for _, chunk in file_rows)


def _segment_origin_id(record: Record) -> str | None:
    """Return the id of a segment's logical record, or ``None`` for an unsegmented record."""
    default_id = (
        record.fields.get("warc-record-id")
        if "warc-segment-number" in record.fields
        else None
    )
    return record.fields.get("warc-segment-origin-id", default_id)


def _decode_unsegmented_records(batches: Batches) -> Batches:
    unsegmented = (
        record
        for record in _parse_file_chunks(batches)
        if not _segment_origin_id(record)
    )
    return _batch_rows(
        (_decode_record(record, 1) for record in unsegmented), _RECORD_SCHEMA
    )


def _extract_segments(batches: Batches) -> Batches:
    rows = (
        (
            origin_id,
            record.number("warc-segment-number"),
            record.fields,
            record.problem,
            record.block,
        )
        for record in _parse_file_chunks(batches)
        if (origin_id := _segment_origin_id(record))
    )
    return _batch_rows(rows, _SEGMENT_SCHEMA)


def _reassemble_records(batches: Batches) -> Batches:
    def reassemble(rows: Iterable[tuple]) -> tuple:
        segment_numbers = set()

        def iter_segments() -> Iterator[Record]:
            for _, number, fields, problem, block in rows:
                segment_numbers.add(number)
                yield Record(dict(fields), block, problem)

        return _decode_record(join_segments(iter_segments()), len(segment_numbers))

    rows_by_origin = groupby(_rows(batches), itemgetter(0))
    return _batch_rows((reassemble(rows) for _, rows in rows_by_origin), _RECORD_SCHEMA)


def _decode_record(record: Record, n_segments: int) -> tuple:
    """Decode and validate a logical record, returning a ``_RECORD_SCHEMA`` row."""
    status, payload = parse_http_response(record)
    algorithm, _, declared = record.fields.get("warc-payload-digest", "").partition(":")
    declared = (
        declared.upper()
        if algorithm.lower() == "sha1" and len(declared) == 32
        else None
    )
    if record.fields.get("warc-type") == "revisit":
        return record.fields, n_segments, record.problem, status, declared, None

    problem = record.problem or ("bad_chunking" if payload is None else None)
    if problem:
        return record.fields, n_segments, problem, status, None, None
    if (digest := sha1_base32(payload)) != (declared or digest):
        return record.fields, n_segments, "digest_mismatch", status, None, None
    return record.fields, n_segments, None, status, digest, payload


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def _batch_rows(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Group rows into batches of bounded size, estimating each row's size from its last value."""

    def build_batch() -> pa.RecordBatch:
        columns = [
            pa.array(values, dtype) for values, dtype in zip(zip(*buffer), schema.types)
        ]
        return pa.record_batch(columns, schema=schema)

    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[-1] or b"") + 1_024
        if buffered_bytes >= _BATCH_BYTES:
            yield build_batch()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield build_batch()
