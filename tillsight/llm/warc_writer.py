"""Write web pages to Zstandard-compressed WARC archives with payload deduplication."""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, unhex

from tillsight.llm.corpus import attach
from tillsight.llm.tasks import sanitise_utf8
from tillsight.llm.warc_format import (
    BLANK_LINE,
    DICTIONARY_FRAME_MAGIC,
    SUFFIX,
    base32_digest,
)
from tillsight.sources.folders import Folder
from tillsight.sources.scratch import materialise
from tillsight.sources.stage import open_filesystem

PAGE_ID_HEADER = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_DICTIONARY_BYTES = 2**16
_TRAINING_BYTES = 2**21
_BATCH_ROWS = 256


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 2**27,
) -> DataFrame:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to an empty folder.

    Returns a manifest with the columns ``archive``, ``records`` and ``bytes``. Each file is capped
    at roughly ``file_bytes`` and has a compression dictionary trained on its first records. Among
    pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest ID is
    written as a response record and the others as revisit records. Files are renamed to their
    final names only when complete, and a retried task reuses the same names.

    Null HTML becomes an empty payload, pages are never truncated, and a null or empty URL becomes
    ``about:blank``. A page with a null ID has no ``Page-ID`` header and ranks below all others.
    Duplicate rows produce duplicate records. Other columns are ignored, and an empty input
    leaves the folder empty.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.entries():
        raise FileExistsError(f"{path} is not empty")
    output_uri = folder.create().uri
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    payloads_df = pages.select(
        col("page_id").cast("long"),
        sanitise_utf8("url").alias("url"),
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload"),
    ).withColumn("content_key", unhex(sha2("payload", 256)))
    duplicate_keys_df = materialise(
        payloads_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content_key")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    joined_df = attach(
        payloads_df, duplicate_keys_df, "content_key", "left", spread_by="page_id"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, directory), task = open_filesystem(output_uri), TaskContext.get()
        records = (
            _serialise_record(date, **page)
            for batch in batches
            for offset in range(0, len(batch), _BATCH_ROWS)
            for page in batch.slice(offset, _BATCH_ROWS).to_pylist()
        )
        for file_index, first_record in enumerate(records):
            name = f"pages-{task.partitionId():05d}-{file_index:03d}{SUFFIX}"
            temp_path = f"{directory}/_draft-{task.taskAttemptId()}-{file_index}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as stream:
                count, size = _write_archive(
                    stream, chain([first_record], records), file_bytes
                )
            fs.move(temp_path, f"{directory}/{name}")
            manifest = {
                "archive": [f"{output_uri}/{name}"],
                "records": [count],
                "bytes": [size],
            }
            yield pa.record_batch(manifest)

    # A deterministic order ensures that task retries split the records into the same files.
    sorted_df = joined_df.sortWithinPartitions("page_id", "content_key", "url")
    return materialise(
        sorted_df.mapInArrow(
            write_partition, "archive string, records long, bytes long"
        )
    )


def _serialise_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    content_key: bytes,
    original_id: int | None,
) -> bytes:
    def build_record_id(record_page_id: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{record_page_id} {content_key.hex()} {date}').urn}>"

    is_revisit = original_id is not None and original_id != page_id
    block = _HTTP_HEAD % len(payload) + BLANK_LINE + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_SAFE_CHARS) or "about:blank",
        "WARC-Refers-To": build_record_id(original_id) if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{base32_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{base32_digest(block)}",
        PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def _write_archive(
    stream: BinaryIO, records: Iterator[bytes], file_bytes: int
) -> tuple[int, int]:
    """Write a dictionary, then records until the file is full. Return record and byte counts."""
    buffered, buffered_bytes = [], 0
    while buffered_bytes < min(_TRAINING_BYTES, file_bytes) and (
        record := next(records, None)
    ):
        buffered.append(record)
        buffered_bytes += len(record)
    # Dictionary training fails with too few samples, so repeat them for small files.
    samples = [record[:_DICTIONARY_BYTES] for record in buffered] * (
        1 + 16 // len(buffered)
    )
    dict_size = min(_DICTIONARY_BYTES, max(1024, buffered_bytes // 16))
    dictionary = zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, split_point=1.0
    )
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    bytes_written = stream.write(
        DICTIONARY_FRAME_MAGIC
        + len(compressed_dict).to_bytes(4, "little")
        + compressed_dict
    )

    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for record_count, record in enumerate(chain(buffered, records), 1):
        bytes_written += stream.write(compressor.compress(record))
        if bytes_written >= file_bytes and record_count >= len(buffered):
            break
    return record_count, bytes_written
