"""Decode one layer of text encoding and map decoded spans back to source offsets."""

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import zstandard

SpanMapper = Callable[[int, int], tuple[int, int]]

_PERCENT_ESCAPE = re.compile(rb"%[0-9A-Fa-f]{2}")
_UNICODE_ESCAPE = re.compile(
    rb"""
    \\(?: u[0-9A-Fa-f]{4} | U00[0-9A-Fa-f]{6} | u\{[0-9A-Fa-f]{1,6}\} | x[0-9A-Fa-f]{2}
        | ["'/\\nrt] )
    | %u[0-9A-Fa-f]{4}
    | &(?: \#[0-9]{1,7} | \#[Xx][0-9A-Fa-f]{1,6} | amp | quot | apos | equals | colon );
    | \xef(?: [\xbc\xbd][\x80-\xbf] | \xbb\xbf )        # full-width forms, byte order mark
    | \xe2(?: \x80[\x8b-\x8f] | \x81\xa0 ) | \xc2\xad   # invisible characters
    """,
    re.VERBOSE,
)
# The shortest secret encodes to 16 characters. MIME-length lines continue across line breaks.
_BASE64_RUN = re.compile(rb"[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*")
_LINE_BREAK = re.compile(rb"\r?\n")
_WHITESPACE = re.compile(rb"\s")
_READABLE_TEXT = re.compile(rb"[ -~]{12}|(?:[ -~]*+[\xc2\xe2\xef][\x80-\xbf]++){3}")
_CONTROL_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t"}

# Magic bytes of each supported compression format.
_COMPRESSION_MAGIC = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY)"
    rb"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_XZ_MEMORY_BYTES = 2**27

# Context to keep around an escape, since it may contain the key name for an escaped value.
_CONTEXT_BYTES = 128


class DecodedLayer(NamedTuple):
    """Decoded bytes; ``locate`` maps a decoded span back to its source span."""

    encoding: str
    content: bytes
    locate: SpanMapper


def unescape_urls(content: bytes) -> Iterator[DecodedLayer]:
    """Yield the regions that contain percent escapes, decoded once."""
    return _unescape(
        "url", content, _PERCENT_ESCAPE, lambda escape: bytes([int(escape[1:], 16)])
    )


def unescape_unicode(content: bytes) -> Iterator[DecodedLayer]:
    """Decode regions with string escapes, HTML entities, or full-width or invisible characters."""
    return _unescape("unicode", content, _UNICODE_ESCAPE, _decode_escape)


def decode_base64(content: bytes) -> Iterator[DecodedLayer]:
    """Decode runs of standard or URL-safe base64 that contain text or compressed data.

    A run may start with unrelated characters, such as a URL path, so all alignments are tried.
    """
    for run in _BASE64_RUN.finditer(content):
        encoded, to_source_span = _replace_with_span_mapping(
            content, *run.span(), _LINE_BREAK, lambda _: b""
        )
        for offset in range(4):
            aligned = encoded[
                offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)
            ]
            decoded = base64.urlsafe_b64decode(aligned + b"==")
            if _READABLE_TEXT.search(decoded) or _COMPRESSION_MAGIC.search(decoded):
                yield DecodedLayer(
                    "base64", decoded, _make_base64_span_mapper(offset, to_source_span)
                )


def decompress(content: bytes, limit: int) -> Iterator[DecodedLayer]:
    """Decompress each embedded stream, up to ``limit`` output bytes per stream.

    Each output byte depends on all preceding input, so every span maps to the whole stream.
    """
    for magic in _COMPRESSION_MAGIC.finditer(content):
        stream = memoryview(content)[magic.start() :]
        try:
            decompressed, unused_bytes = _decompress_stream(
                magic.lastgroup, stream, limit
            )
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            continue
        span = magic.start(), len(content) - unused_bytes
        yield DecodedLayer(
            magic.lastgroup, decompressed, lambda start, end, span=span: span
        )


def _decompress_stream(
    encoding: str, stream: memoryview, limit: int
) -> tuple[bytes, int]:
    """Return the decompressed data and the number of bytes known to follow the stream."""
    if encoding == "zstd":
        return zstandard.ZstdDecompressor().stream_reader(stream).read(limit), 0
    if encoding == "bzip2":
        decompressor = bz2.BZ2Decompressor()
    elif encoding == "xz":
        decompressor = lzma.LZMADecompressor(memlimit=_XZ_MEMORY_BYTES)
    else:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    return decompressor.decompress(stream, limit), len(decompressor.unused_data)


def _make_base64_span_mapper(offset: int, to_source_span: SpanMapper) -> SpanMapper:
    return lambda start, end: to_source_span(
        offset + 4 * start // 3, offset + (4 * end + 2) // 3
    )


def _decode_escape(escape: bytes) -> bytes:
    if escape.startswith(b"&"):
        return html.unescape(escape.decode()).encode()
    if not escape.isascii():
        character = escape.decode()
        is_invisible = unicodedata.category(character) == "Cf"
        return (
            b"" if is_invisible else unicodedata.normalize("NFKC", character).encode()
        )
    if len(escape) == 2:
        return _CONTROL_ESCAPES.get(escape[1:], escape[1:])
    code = int(escape[2:].strip(b"{}"), 16)
    if escape.startswith(b"\\x"):
        return bytes([code])
    return chr(min(code, 0x10FFFF)).encode(errors="replace")


def _unescape(
    encoding: str,
    content: bytes,
    pattern: re.Pattern,
    replace: Callable[[bytes], bytes],
) -> Iterator[DecodedLayer]:
    """Decode each cluster of escapes along with its context, extended to word boundaries."""
    end = 0
    while first_match := pattern.search(content, end):
        context_start = max(first_match.start() - _CONTEXT_BYTES, 0)
        start = max(
            end,
            *(content.rfind(space, end, context_start) + 1 for space in (b" ", b"\n")),
        )
        end = first_match.end()
        for escape in pattern.finditer(content, first_match.start()):
            if escape.start() > end + _CONTEXT_BYTES:
                break
            if escape.end() + _CONTEXT_BYTES > end:
                space = _WHITESPACE.search(content, escape.end() + _CONTEXT_BYTES)
                end = space.start() if space else len(content)
        yield DecodedLayer(
            encoding, *_replace_with_span_mapping(content, start, end, pattern, replace)
        )


def _replace_with_span_mapping(
    content: bytes,
    start: int,
    end: int,
    pattern: re.Pattern,
    replace: Callable[[bytes], bytes],
) -> tuple[bytes, SpanMapper]:
    """Replace the matches in ``content[start:end]`` and return the result with a span mapper.

    The output alternates between copied and replaced segments, whose start offsets are recorded
    in both source and output. A copied byte maps to itself, a replaced byte to its whole match.
    """
    output = bytearray()
    output_offsets = array("q", [0])
    source_offsets = array("q", [start])
    for match in pattern.finditer(content, start, end):
        output += content[source_offsets[-1] : match.start()]
        output_offsets.append(len(output))
        output += replace(match[0])
        output_offsets.append(len(output))
        source_offsets.extend(match.span())
    output += content[source_offsets[-1] : end]

    def map_to_source(position: int) -> tuple[int, int]:
        idx = bisect_right(output_offsets, position) - 1
        offset = source_offsets[idx] + position - output_offsets[idx]
        return (
            (source_offsets[idx], source_offsets[idx + 1])
            if idx % 2
            else (offset, offset + 1)
        )

    return bytes(output), lambda first, stop: (
        map_to_source(first)[0],
        map_to_source(stop - 1)[1],
    )
