"""Read and validate Zstandard-compressed WARC archives with one record per frame."""

import base64
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.llm.corpus import attach
from tillsight.llm.warc_format import (
    BLANK_LINE,
    DICTIONARY_FRAME_MAGIC,
    FRAME_MAGIC,
    SUFFIX,
    base32_digest,
)
from tillsight.sources.folders import Folder
from tillsight.sources.scratch import materialise
from tillsight.sources.stage import can_stream, open_filesystem

RECORD_SCHEMA = """archive string, offset long, frame_bytes long, record_type string,
    record_id string, target_uri string, refers_to string, headers map<string, string>,
    payload_bytes long, payload_digest string, payload binary, error string"""

_REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_REQUIRED_BY_TYPE = {
    **dict.fromkeys(
        ("response", "resource", "request", "conversion"), ("warc-target-uri",)
    ),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_REPEATABLE_HEADERS = ("warc-concurrent-to", "warc-protocol")
_HEADER_VALUE_PATTERNS = {
    "warc-record-id": re.compile(r"<[^\s<>]+:[^\s<>]+>"),
    "warc-date": re.compile(
        r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
    ),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_HEADER_LINE = re.compile(r"([\w!#$%&'*+.^`|~-]+):([^\r\n]*)", re.ASCII)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# Keep compressed chunks small enough that one cannot decompress to more than 64 MiB.
_CHUNK_BYTES = 2**11
_BATCH_BYTES = 2**23
_MAX_DICTIONARY_BYTES = 2**24


class InvalidArchiveError(ValueError):
    """Raised when a frame or record violates the archive format."""


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    with_payloads: bool = True,
    max_record_bytes: int = 2**28,
) -> DataFrame:
    """Read the ``.warc.zst`` files at or below ``path`` into one ``RECORD_SCHEMA`` row per record.

    Header names are lower-cased. The payload is the content block without its HTTP headers, and
    ``payload_digest`` is its base32 SHA-1. Revisit records have no payload; see
    ``resolve_revisits``. If ``with_payloads`` is false, payloads are validated but not returned.

    Tasks stream files one record at a time. Files are loaded whole only when the filesystem is
    accessible through Spark alone.

    Invalid records are never dropped silently. A record with invalid headers, lengths or digests,
    a corrupt frame, or a record larger than ``max_record_bytes`` produces a row with only its
    location and an ``error``, and reading resumes at the next frame. Duplicate records are kept.
    An empty file or directory produces no rows.
    """
    options = {"pathGlobFilter": f"*{SUFFIX}", "recursiveFileLookup": True}
    files = spark.read.format("binaryFile").options(**options).load(path)
    is_streamable = can_stream(Folder(spark, path).uri)
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_file(path: str, content: bytes | None = None) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        with _open(path) if content is None else io.BytesIO(content) as stream:
            for record in iter_archive_records(stream, max_record_bytes):
                buffered_bytes += 1024 + (record.get("payload_bytes") or 0)
                payload = record.get("payload") if with_payloads else None
                rows.append({**record, "archive": path, "payload": payload})
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_row in batch.to_pylist():
                yield from read_file(**file_row)

    input_files = (
        files.select("path") if is_streamable else files.select("path", "content")
    )
    return input_files.mapInArrow(read_partition, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload size and digest from the record it references.

    Adds ``original_headers`` with the referenced record's headers. It is null for non-revisit
    records. If the original is missing from ``records``, both ``original_headers`` and the payload
    size are null. Payloads are dropped to keep the joined rows narrow.
    """
    records = materialise(records.drop("payload", "original", "original_headers"))
    referenced_ids = (
        records.where("record_type = 'revisit'").select("refers_to").distinct()
    )
    metadata = struct("payload_bytes", "payload_digest", "headers")
    originals = materialise(
        records.where(col("payload_bytes").isNotNull())
        .withColumn("refers_to", col("record_id"))
        .join(referenced_ids, "refers_to")
        .groupBy("refers_to")
        .agg(min_by(metadata, struct("archive", "offset")).alias("original"))
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = attach(
        records.where(is_revisit), originals, "refers_to", "left", "offset"
    )
    resolved = revisits.withColumns(
        {
            "payload_bytes": col("original.payload_bytes"),
            "payload_digest": col("original.payload_digest"),
            "original_headers": col("original.headers"),
        }
    )
    return records.where(~is_revisit).unionByName(resolved.drop("original"), True)


def iter_archive_records(
    stream: BinaryIO, max_record_bytes: int = 2**28
) -> Iterator[dict]:
    """Yield each record in a seekable archive as a dict of its populated columns."""
    decoder = zstandard.ZstdDecompressor()
    file_size = stream.seek(0, io.SEEK_END)
    offset = 0
    while offset < file_size:
        stream.seek(offset)
        magic, record, end = stream.read(4), None, None
        try:
            if _is_skippable(magic):
                end = offset + 8 + int.from_bytes(stream.read(4), "little")
                if end > file_size:
                    end = None
                    raise InvalidArchiveError(
                        "a skippable frame runs past the end of the file"
                    )
                if offset == 0 and magic == DICTIONARY_FRAME_MAGIC:
                    decoder = _decoder_with_dictionary(stream, end - 8)
            else:
                stream.seek(offset)
                content, end = _read_frame(stream, decoder, max_record_bytes)
                record = _parse_record(content)
        except (InvalidArchiveError, zstandard.ZstdError) as exc:
            record, end = {"error": str(exc)}, end or _find_next_frame(
                stream, offset + 1
            )
        if record:
            yield {**record, "offset": offset, "frame_bytes": end - offset}
        offset = end


def _open(uri: str) -> BinaryIO:
    filesystem, path = open_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _BATCH_BYTES)


def _is_skippable(magic: bytes) -> bool:
    return magic[1:] == DICTIONARY_FRAME_MAGIC[1:] and magic[0] >> 4 == 5


def _decoder_with_dictionary(
    stream: BinaryIO, length: int
) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the dictionary in the stream, which may itself be compressed."""
    if length > _MAX_DICTIONARY_BYTES:
        raise InvalidArchiveError(
            f"the dictionary exceeds {_MAX_DICTIONARY_BYTES} bytes"
        )
    content = stream.read(length)
    if content.startswith(FRAME_MAGIC):
        decoder = zstandard.ZstdDecompressor()
        content, _ = _read_frame(io.BytesIO(content), decoder, _MAX_DICTIONARY_BYTES)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _read_frame(
    stream: BinaryIO, decoder: zstandard.ZstdDecompressor, limit: int
) -> tuple[bytes, int]:
    """Decompress the frame at the current position and return its content and end offset."""
    frame_decoder = decoder.decompressobj()
    buffer = io.BytesIO()
    while not frame_decoder.eof:
        if not (chunk := stream.read(_CHUNK_BYTES)):
            raise InvalidArchiveError("the file ends inside a frame")
        buffer.write(frame_decoder.decompress(chunk))
        if buffer.tell() > limit:
            raise InvalidArchiveError(f"the frame holds more than {limit} bytes")
    return buffer.getvalue(), stream.tell() - len(frame_decoder.unused_data)


def _find_next_frame(stream: BinaryIO, offset: int) -> int:
    """Return the offset of the next data frame magic (possibly a false positive), or of EOF."""
    while True:
        stream.seek(offset)
        chunk = stream.read(_CHUNK_BYTES)
        if FRAME_MAGIC in chunk:
            return offset + chunk.index(FRAME_MAGIC)
        if len(chunk) < _CHUNK_BYTES:
            return offset + len(chunk)
        offset += len(chunk) - len(FRAME_MAGIC)


def _parse_record(content: bytes) -> dict:
    raw_headers, _, body = content.partition(BLANK_LINE)
    headers = _parse_headers(raw_headers)
    length = int(headers["content-length"])
    if len(body) != length + len(BLANK_LINE) or not body.endswith(BLANK_LINE):
        raise InvalidArchiveError(
            f"content-length {length} and a blank line do not end the frame"
        )
    block = body[:length]
    _check_digest(headers, "warc-block-digest", block)
    record = {
        "record_type": headers["warc-type"].lower(),
        "record_id": headers["warc-record-id"],
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
    }
    if record["record_type"] == "revisit":
        return record
    if headers.get("content-type", "").lower().startswith("application/http"):
        if not (head_end := _HTTP_HEAD_END.search(block)):
            raise InvalidArchiveError("the HTTP head has no end")
        block = block[head_end.end() :]
    if not headers.keys() & {"warc-truncated", "warc-segment-number"}:
        _check_digest(headers, "warc-payload-digest", block)
    digest = base32_digest(block)
    return {
        **record,
        "payload": block,
        "payload_bytes": len(block),
        "payload_digest": digest,
    }


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = _HEADER_CONTINUATION.sub(
        " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise InvalidArchiveError("the record does not begin with a known WARC version")
    headers = {}
    for line in lines:
        if not (match := _HEADER_LINE.fullmatch(line)):
            raise InvalidArchiveError(f"malformed header line {line[:80]!r}")
        name = match[1].lower()
        value = match[2].strip(" \t")
        if name in headers and name not in _REPEATABLE_HEADERS:
            raise InvalidArchiveError(f"repeated header {name}")
        if name in _HEADER_VALUE_PATTERNS and not _HEADER_VALUE_PATTERNS[
            name
        ].fullmatch(value):
            raise InvalidArchiveError(f"malformed {name} {value[:80]!r}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    required_for_type = _REQUIRED_BY_TYPE.get(headers.get("warc-type", "").lower(), ())
    for name in (*_REQUIRED_HEADERS, *required_for_type):
        if not headers.get(name):
            raise InvalidArchiveError(f"missing header {name}")
    return headers


def _check_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    """Verify a base32 or hex digest header against ``content``, skipping unknown algorithms."""
    algorithm, _, expected = headers.get(name, "").partition(":")
    if algorithm.lower() in _DIGEST_ALGORITHMS:
        actual = base32_digest(content, algorithm.lower())
        expected = expected.upper().rstrip("=")
        if (
            expected != actual.rstrip("=")
            and expected != base64.b32decode(actual).hex().upper()
        ):
            raise InvalidArchiveError(f"{name} does not match the content")
