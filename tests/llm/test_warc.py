"""Tests for WARC I/O on hand-written, deliberately corrupted and library-written archives."""

import base64
import hashlib
import io

import pytest
import zstandard

from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows
from tillsight.llm import corpus, warc_reader
from tillsight.llm.warc_reader import (
    iter_archive_records,
    read_archives,
    resolve_revisits,
)
from tillsight.llm.warc_writer import write_archives
from tillsight.sources.literals import create_local_dataframe

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:test:1>\r\n"
    b"WARC-Date: 2025-06-01T00:00:00Z\r\nWARC-Target-URI: http://example.org/\r\n"
    b"Note: one\r\n  two\r\nWARC-Block-Digest: sha1:%s\r\nContent-Length: 8\r\n\r\n"
    b"ab\r\n\r\ncd\r\n\r\n"
) % hashlib.sha1(b"ab\r\n\r\ncd").hexdigest().encode()
ZSTD_FRAME = zstandard.ZstdCompressor(write_checksum=True).compress(WARC_RECORD)


def make_skippable_frame(content, kind=0xD):
    return (
        (0x184D2A50 + kind).to_bytes(4, "little")
        + len(content).to_bytes(4, "little")
        + content
    )


def parse_records(content, **limits):
    return list(iter_archive_records(io.BytesIO(content), **limits))


def sha1_base32(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_decompresses_frames_with_leading_dictionary(pack):
    samples = [WARC_RECORD + generate_text(n, 9).encode() for n in range(99)]
    dictionary = zstandard.train_dictionary(2000, samples)
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(WARC_RECORD)
    dict_frame = make_skippable_frame(pack(dictionary.as_bytes()))
    first, second = parse_records(
        dict_frame + frame + make_skippable_frame(b"index", kind=1) + frame
    )
    assert (first["offset"], first["frame_bytes"]) == (len(dict_frame), len(frame))
    assert (second["payload"], second["headers"]["note"]) == (
        b"ab\r\n\r\ncd",
        "one two",
    )
    assert "ictionary" in parse_records(frame)[0]["error"]


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.0", b"HTTP/1.0", "version"),
        (b"Length: 8", b"Length: 2", "content-length 2"),
        (b"Length: 8", b"Length: 9", "content-length 9"),
        (b"Length: 8", b"Length: -8", "malformed content-length"),
        (b"2025-06-01T", b"1 June ", "malformed warc-date"),
        (b"WARC-Target-URI", b"Other", "missing header warc-target-uri"),
        (b"Note:", b"WARC-Type:", "repeated header"),
        (b"Note:", b"Note", "malformed header line"),
        (b"\ncd", b"\nxy", "digest"),
        (b"\ncd\r\n\r\n", b"\ncd\r\n\r\n" + WARC_RECORD, "do not end the frame"),
    ],
)
def test_reports_invalid_record_and_continues_reading(old, new, complaint):
    before, invalid, after = parse_records(
        ZSTD_FRAME + zstandard.compress(WARC_RECORD.replace(old, new)) + ZSTD_FRAME
    )
    assert complaint in invalid["error"] and "error" not in before | after


def test_reports_corrupt_truncated_and_oversized_frames():
    corrupt_frame = ZSTD_FRAME[:40] + bytes(20) + ZSTD_FRAME[60:]
    records = parse_records(
        corrupt_frame + ZSTD_FRAME + b"xy" + ZSTD_FRAME + ZSTD_FRAME[:-9]
    )
    assert ["error" in record for record in records] == [True, False, True, False, True]
    assert (
        "more than 99 bytes"
        in parse_records(ZSTD_FRAME, max_record_bytes=99)[0]["error"]
    )
    assert (
        "past the end" in parse_records(make_skippable_frame(b"abc")[:-1])[0]["error"]
    )
    assert parse_records(b"") == []


@pytest.mark.parametrize("streamed", [True, False])
def test_pages_round_trip_across_multiple_files(
    cluster_like, tmp_path, monkeypatch, streamed
):
    monkeypatch.setattr(warc_reader, "can_stream", lambda _: streamed)
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 0)
    pages = {
        n: "<p>the same é</p>" if n % 3 == 0 else generate_text(n, 300)
        for n in range(300)
    }
    rows = [(n, f"https://example.org/{n}", html) for n, html in pages.items()]
    archive_dir = str(tmp_path / "the 100% crawl")
    files_df = write_archives(
        create_local_dataframe(cluster_like, rows, PAGE_SCHEMA),
        archive_dir,
        file_bytes=9000,
    )
    assert files_df.count() == len(list(tmp_path.glob("*/*.warc.zst"))) > 8
    assert all(
        path.read_bytes()[:4] == make_skippable_frame(b"")[:4]
        for path in tmp_path.glob("*/*.zst")
    )

    records_df = read_archives(cluster_like, archive_dir)
    stored_payloads = {
        int(row.headers["page-id"]): row.payload
        for row in records_df.collect()
        if row.payload
    }
    assert stored_payloads == {
        n: html.encode() for n, html in pages.items() if n % 3 or n == 297
    }
    columns = (
        "headers.page-id",
        "payload_bytes",
        "payload_digest",
        "original_headers.page-id",
    )
    assert collect_sorted_rows(resolve_revisits(records_df), *columns) == sorted(
        (
            str(n),
            len(html.encode()),
            sha1_base32(html),
            None if n in stored_payloads else "297",
        )
        for n, html in pages.items()
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    long_text = generate_text(0, 500_000)
    rows = [(1, None, None), (2, "", ""), (3, "http://é/ a\r\nWARC-Type: x", long_text)]
    rows += [(4, "a:b", "\r\n\r\n")] * 2 + [(None, "a:b", "\r\n\r\n")]
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, PAGE_SCHEMA), "payload", "original_id"
    )
    write_archives(pages_df, str(tmp_path))
    result_df = resolve_revisits(
        read_archives(spark, str(tmp_path), with_payloads=False)
    )
    assert collect_sorted_rows(
        result_df, "headers.page-id", "record_type", "payload_bytes", "target_uri"
    ) == [
        ("1", "revisit", 0, "about:blank"),
        ("2", "response", 0, "about:blank"),
        ("3", "response", len(long_text), "http://%C3%A9/%20a%0D%0AWARC-Type:%20x"),
        *[("4", "response", 4, "a:b")] * 2,
        (None, "revisit", 4, "a:b"),
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = create_local_dataframe(
        spark, [(1, "a:b", "tiny"), (2, "a:b", "tiny")], PAGE_SCHEMA
    )
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=5)
    assert (
        collect_sorted_rows(read_archives(spark, str(tmp_path)), "record_type")
        == [("response",)] * 2
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        write_archives(
            create_local_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path)
        ).collect()
        == []
    )
    assert resolve_revisits(read_archives(spark, str(tmp_path))).collect() == []
