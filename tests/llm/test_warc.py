"""Tests for lossless WARC round trips and parsing of handcrafted valid and corrupt records."""

import gzip
import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerkit.llm import warc_format
from ledgerkit.llm.warc import read_archives, write_archives
from ledgerkit.session import local_frame
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
RESPONSE = (
    b"HTTP/1.1 404 Not Found\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"4;name=value\r\nWiki\r\nA\r\npedia\r\n in\r\n0\r\nExpires: never\r\n\r\n"
)


def stored(block, **fields):
    lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = (
        f"WARC/1.0\r\n{lines}content-type: application/http;\r\n msgtype=response\r\n"
    )
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def make_response_segments(record_id, total=len(RESPONSE)):
    """Return the response as three segments, split inside the HTTP header and a chunk-size line."""
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        stored(RESPONSE[:30], Type="response", Record_ID=record_id, Segment_Number=1),
        stored(RESPONSE[30:60], **continuation_fields, Segment_Number=2),
        stored(
            RESPONSE[60:],
            **continuation_fields,
            Segment_Number=3,
            Segment_Total_Length=total,
        ),
    ]


@settings(deadline=None)
@given(st.binary(max_size=80), st.integers(1, 20))
def test_chunked_encoding_round_trips_and_detects_truncation(payload, chunk_bytes):
    encoded = warc_format.encode_chunked(payload, chunk_bytes)
    assert warc_format.decode_chunked(encoded) == payload
    assert warc_format.decode_chunked(encoded[:-4]) is None


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"", b"\r\n", b"\r\n\r\n\r", stored(b"inner")])),
    st.integers(1, 99),
)
def test_parses_records_across_buffer_boundaries(blocks, buffer_size):
    stream = b"".join(map(stored, blocks))
    buffers = [
        stream[start : start + buffer_size]
        for start in range(0, len(stream), buffer_size)
    ]
    parsed = warc_format.parse_records(buffers)
    assert [(record.block, record.problem) for record in parsed] == [
        (b, None) for b in blocks
    ]


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    complete = make_response_segments("whole")
    conflicting = make_response_segments("conflicting")
    records = [
        *complete,
        complete[1],
        *conflicting,
        conflicting[1].replace(b"Chunked", b"CHUNKED"),
        *make_response_segments("no first")[1:],
        *make_response_segments("no middle")[::2],
        *make_response_segments("no last")[:2],
        *make_response_segments("wrong total", total=7),
        stored(RESPONSE.replace(b"\r\nA\r\n", b"\r\nF\r\n"), Record_ID="bad chunk"),
        stored(RESPONSE, Record_ID="bad digest", Payload_Digest="sha1:" + "A" * 32),
        stored(b"HTTP/1.0 200 OK\r\n\r\n\xff\x00plain", Record_ID="plain"),
    ]
    random.Random(5).shuffle(records)
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[::2]))
    )
    truncated = stored(RESPONSE, Record_ID="cut off")[:-20]
    (tmp_path / "plain.warc").write_bytes(
        b"".join([b"stray bytes", *records[1::2], truncated])
    )

    rows = read_archives(spark, str(tmp_path)).collect()
    assert len(rows) == 11
    assert {row.record_id: row.problem or row.payload for row in rows} == {
        "whole": b"Wikipedia\r\n in",
        "plain": b"\xff\x00plain",
        "conflicting": "conflicting_segments",
        "no first": "missing_segment",
        "no middle": "missing_segment",
        "no last": "missing_segment",
        "wrong total": "length_mismatch",
        "bad chunk": "bad_chunking",
        "bad digest": "digest_mismatch",
        "cut off": "truncated",
        None: "malformed",
    }
    valid_record_metadata = {
        (row.n_segments, row.http_status) for row in rows if row.payload
    }
    assert valid_record_metadata == {(3, 404), (1, 200)}


def test_edge_case_pages_round_trip_losslessly(spark, tmp_path):
    mixed_line_endings = "".join(
        random.Random(6).choices(["\r", "\n", "\r\n", "x"], k=400_000)
    )
    payloads = [
        *EDGE_CASE_TEXTS[2:],
        mixed_line_endings,
        stored(b"looks like a record").decode(),
        None,
    ]
    pages = [(n, f"https://example.org/{n}", html) for n, html in enumerate(payloads)]
    pages += [
        pages[5],
        (50, None, "no address"),
        (None, "https://example.org/ä\r\nX: y", "no id"),
    ]
    pages_df = with_clashing_columns(local_frame(spark, pages, PAGE_SCHEMA))
    write_archives(
        pages_df, str(tmp_path / "out"), segment_bytes=5_000, chunk_bytes=777
    )

    rows = read_archives(spark, str(tmp_path / "out")).collect()
    assert len(rows) == len(pages) - 1
    assert {(row.record_type, row.problem) for row in rows} == {("response", None)}
    assert {str(row.fields.get("page-id")): row.payload.decode() for row in rows} == {
        str(page_id): html or "" for page_id, _, html in pages
    }
    assert max(row.n_segments for row in rows) > 50
    assert {"about:blank", "https://example.org/%C3%A4%0D%0AX:%20y"} < {
        r.target_uri for r in rows
    }
    archives = [
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "out").glob("*.warc.gz")
    ]
    assert b"".join(archives).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")


@pytest.mark.parametrize(
    ("least", "revisits"), [(0, {9: 2, 10: 2, 5: 4}), (4, {9: 2, 10: 2})]
)
def test_revisit_records_refer_to_duplicate_with_lowest_page_id(
    spark, tmp_path, least, revisits
):
    pages = [
        (10, "u", "same"),
        (2, "v", "same"),
        (9, "w", "same"),
        (4, "x", ""),
        (5, "y", None),
    ]
    write_archives(
        local_frame(spark, pages, PAGE_SCHEMA),
        str(tmp_path / "out"),
        min_revisit_bytes=least,
    )
    rows_by_id = {
        row.record_id: row
        for row in read_archives(spark, str(tmp_path / "out")).collect()
    }
    revisit_rows = [row for row in rows_by_id.values() if row.record_type == "revisit"]
    revisit_pairs = [
        (row, rows_by_id[row.fields["warc-refers-to"]]) for row in revisit_rows
    ]
    assert {
        int(a.fields["page-id"]): int(b.fields["page-id"]) for a, b in revisit_pairs
    } == revisits
    assert all(
        a.payload is None and a.payload_digest == b.payload_digest
        for a, b in revisit_pairs
    )


def test_every_record_can_be_read_from_its_own_gzip_member(spark, tmp_path):
    pages = [(n, "u", f"page {n % 30}\0" * (n % 30)) for n in range(40)]
    write_archives(
        local_frame(spark, pages, PAGE_SCHEMA), str(tmp_path / "out"), segment_bytes=200
    )
    record_types = []
    for file in (tmp_path / "out").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            (record,) = warc_format.parse_records([decompressor.decompress(remaining)])
            assert decompressor.eof and record.problem is None
            record_types.append(record.fields["warc-type"])
            remaining = decompressor.unused_data
    assert (record_types.count("response"), record_types.count("revisit")) == (
        30,
        10,
    ) and "continuation" in record_types


@pytest.mark.parametrize("size", [0, (1 << 24) - 5, (1 << 24) - 4, 1 << 25])
def test_compressed_record_of_any_size_ends_with_zero_byte(size):
    compressed = warc_format.compress_record(b"x" * size)
    assert (
        compressed[-1] == 0 and gzip.decompress(compressed) == b"x" * size + b"\r\n\r\n"
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archives(local_frame(spark, [], PAGE_SCHEMA), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).collect() == []
