"""Tests for WARC round trips and hand-built archives. All hosts and corruption are synthetic."""

import gzip
import random

import pytest

from tests.building import create_df
from tests.comparing import assert_same_rows, records, rows
from tests.llm.texts import generate_text, with_conflicting_columns
from trailsift.llm.warc import (
    WriteOptions,
    read_archives,
    resolve_revisits,
    write_archives,
)
from trailsift.storage.scratch import materialize

PAGES_SCHEMA = "page_id bigint, url string, html string"
HEAD = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_MESSAGE = (
    HEAD + b"3;ext=1\r\n\xff\r\n\r\nA\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n"
)
PAYLOAD = b"\xff\r\n0123456789"


def record(block: bytes, **headers: object) -> bytes:
    lines = "".join(
        f"WARC-{key.replace('_', '-')}: {value}\r\n" for key, value in headers.items()
    )
    header = f"WARC/1.0\r\n{lines}Content-Type: application/http\r\nContent-Length: {len(block)}\r\n"
    return header.encode() + b"\r\n" + block + b"\r\n\r\n"


def segments(name: str, total: int = len(CHUNKED_MESSAGE)) -> list[bytes]:
    continuation_headers = {"Type": "continuation", "Segment_Origin_ID": name}
    return [
        record(CHUNKED_MESSAGE[:20], Type="response", Record_ID=name, Segment_Number=1),
        record(CHUNKED_MESSAGE[20:57], **continuation_headers, Segment_Number=2),
        record(
            CHUNKED_MESSAGE[57:],
            **continuation_headers,
            Segment_Number=3,
            Segment_Total_Length=total,
        ),
    ]


def test_pages_round_trip_and_duplicates_become_revisits(spark, tmp_path, limits):
    long_page = "é😀" + generate_text(random.Random(7), 30_000)
    warc_like_page = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n"
    pages = [
        (10, "http://a.example/", long_page),
        (9, "http://b.example/\r\nPage-ID: 1", long_page),
        (None, "http://c.example/ü", long_page),
        (3, None, warc_like_page),
        (3, None, warc_like_page),
        (4, "http://d.example/", None),
        (5, "http://e.example/", ""),
    ]
    output_dir = str(tmp_path / "new archives")
    pages_df = with_conflicting_columns(
        create_df(spark, pages, PAGES_SCHEMA), "payload"
    )
    written_df = write_archives(
        pages_df, output_dir, WriteOptions(1000, 77), min_revisit_bytes=1
    )
    assert sum(n_pages for _, n_pages in rows(written_df)) == len(pages)

    resolved_df = resolve_revisits(materialize(read_archives(spark, output_dir)))
    long_payload = long_page.encode()
    assert_same_rows(
        rows(
            resolved_df,
            "page_id",
            "url",
            "record_type",
            "original_page_id",
            "payload",
            "problem",
        ),
        [
            ("10", "http://a.example/", "revisit", "9", long_payload, None),
            (
                "9",
                "http://b.example/%0D%0APage-ID: 1",
                "response",
                None,
                long_payload,
                None,
            ),
            (None, "http://c.example/ü", "revisit", "9", long_payload, None),
            ("3", "about:blank", "response", None, warc_like_page.encode(), None),
            ("3", "about:blank", "response", None, warc_like_page.encode(), None),
            ("4", "http://d.example/", "response", None, b"", None),
            ("5", "http://e.example/", "response", None, b"", None),
        ],
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert archive_bytes.count(b"WARC-Type: continuation") > len(long_payload) // 1000
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    valid, missing_middle, missing_last = map(segments, ("good", "gap", "end"))
    conflicting = record(
        b"other", Type="continuation", Segment_Origin_ID="clash", Segment_Number=2
    )
    plain_records = [
        valid[2],
        valid[1],
        missing_middle[0],
        missing_middle[2],
        *missing_last[:2],
        *segments("first")[1:],
        conflicting,
    ]
    gzip_records = [
        valid[1],
        valid[0],
        *segments("len", total=5),
        *segments("clash"),
        record(CHUNKED_MESSAGE, Type="response", Record_ID="whole"),
        record(b"HTTP/1.0 200 OK\n\n3\r\nabc", Type="response", Record_ID="unchunked"),
        record(HEAD + b"FF\r\nabc\r\n0\r\n\r\n", Type="response", Record_ID="chunks"),
        record(
            CHUNKED_MESSAGE,
            Type="response",
            Record_ID="digest",
            Payload_Digest="sha1:" + "A" * 32,
        ),
        record(HEAD, Type="revisit", Record_ID="orphan", Refers_To="gap"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(plain_records) + record(CHUNKED_MESSAGE)[:-20]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [*gzip_records, valid[0]]))[:-30]
    )

    actual = records(resolve_revisits(materialize(read_archives(spark, str(tmp_path)))))
    rows_with_id = [row for row in actual if row["record_id"]]
    assert {
        row["record_id"]: row["problem"] or row["payload"] for row in rows_with_id
    } == {
        "good": PAYLOAD,
        "whole": PAYLOAD,
        "unchunked": b"3\r\nabc",
        "gap": "missing segments",
        "end": "missing segments",
        "first": "missing segments",
        "len": "wrong total length",
        "clash": "conflicting segments",
        "chunks": "broken chunk framing",
        "digest": "wrong payload digest",
        "orphan": "response not found",
    }
    assert [row["problem"][:12] for row in actual if not row["record_id"]] == [
        "damaged file"
    ] * 2


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "empty"))
    assert read_archives(spark, str(tmp_path / "empty")).count() == 0
