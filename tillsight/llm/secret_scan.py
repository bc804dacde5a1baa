"""Detect and redact credentials, including those inside nested encodings.

Decoding is a breadth-first search from the original text. Each layer is scanned and then passed to
every decoder, whose outputs are queued, until no new layers remain. Each match is mapped back
through its layers to a span of the original text.
"""

import re
from collections import deque
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from tillsight.llm.decoders import (
    DecodedLayer,
    decode_base64,
    decompress,
    unescape_unicode,
    unescape_urls,
)
from tillsight.llm.tasks import with_text_columns

SECRETS_TYPE = """array<struct<
    kind: string, start: long, end: long, encodings: array<string>, match_start: long>>"""
OPAQUE = "opaque"

# Limit on the total decoded size per text: a fixed budget plus a multiple of the text's size.
DECODED_BYTES = 32 * 2**20
_DECODED_FACTOR = 8
_LAYER_OVERHEAD_BYTES = 64


class SecretRule(NamedTuple):
    """Flags capture ``group`` of ``pattern`` if it has at least ``min_length`` characters."""

    kind: str
    pattern: re.Pattern
    group: int
    min_length: int


_ASSIGNMENT = (
    rb"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
RULES = (
    SecretRule("assign", re.compile(_ASSIGNMENT), 2, 6),
    SecretRule("access", re.compile(rb"AKIA[A-Z0-9]+"), 0, 20),
    SecretRule("hex", re.compile(rb"[0-9a-f]{24,}"), 0, 24),
)
KINDS = (*(rule.kind for rule in RULES), OPAQUE)


class Secret(NamedTuple):
    """A secret's span in the original text and its encodings, outermost first.

    ``match_start`` is the start of the full match, which for an assignment includes the key name.
    """

    kind: str
    start: int
    end: int
    encodings: list[str]
    match_start: int


def find_secrets(
    documents: DataFrame,
    *,
    text_column: str = "text",
    decoded_bytes: int = DECODED_BYTES,
) -> DataFrame:
    """Add ``secrets``: the spans detected in each text, as end-exclusive code point offsets.

    Spans are sorted by start, then by kind in ``KINDS`` order; different kinds may overlap. A span
    found in several layers is deduplicated, keeping the fewest encodings (none for plain text).
    Content that would push a text's decoded size beyond ``decoded_bytes`` plus eight times its
    original size, such as a decompression bomb, is reported as a single span of kind ``opaque``.
    A span covers the text to redact, and ``match_start`` is the start of the full match.

    Every row, including duplicates, is kept and scanned independently in full. A null or empty
    text has no spans, empty input gives empty output, and any ``secrets`` column is overwritten.
    """
    return with_text_columns(
        documents,
        text_column,
        f"secrets {SECRETS_TYPE}",
        lambda texts: [(scan_text(text, decoded_bytes),) for text in texts],
    )


def redact_secrets(
    documents: DataFrame, *, text_column: str = "text", mask: str = "[REDACTED]"
) -> DataFrame:
    """Add ``redacted``, the text with merged secret spans replaced by ``mask``, and ``n_secrets``.

    ``redacted`` is null when no secrets are found, to avoid copying clean texts.
    Edge cases and existing output columns are handled as in ``find_secrets``.
    """

    def redact(text: str) -> tuple[str | None, int]:
        secrets, parts, cursor = scan_text(text), [], 0
        for secret in secrets:
            if secret.start > cursor or not parts:
                parts += text[cursor : secret.start], mask
            cursor = max(cursor, secret.end)
        return "".join([*parts, text[cursor:]]) if secrets else None, len(secrets)

    schema = "redacted string, n_secrets long"
    return with_text_columns(
        documents, text_column, schema, lambda texts: map(redact, texts)
    )


def scan_text(text: str, decoded_bytes: int = DECODED_BYTES) -> list[Secret]:
    """Return the secrets found in a single text."""
    content = text.encode()
    findings = {}
    for layers, within_budget in _iter_decoded_layers(
        content, decoded_bytes + _DECODED_FACTOR * len(content)
    ):
        innermost = layers[-1].content if layers else content
        matches = (
            _scan(innermost) if within_budget else [(OPAQUE, 0, 0, len(innermost))]
        )
        for kind, match_start, start, end in matches:
            match_start, _ = _map_to_source_span(layers, match_start, end)
            start, end = _map_to_source_span(layers, start, end)
            encodings = [layer.encoding for layer in layers]
            findings.setdefault(
                (start, KINDS.index(kind), end), (encodings, match_start)
            )
    if not findings:
        return []
    # Convert byte offsets to code points. Each non-continuation UTF-8 byte starts a character.
    char_starts = np.flatnonzero(np.frombuffer(content, np.uint8) & 0xC0 != 0x80)

    def to_char_offset(byte_offset: int) -> int:
        return int(char_starts.searchsorted(byte_offset))

    return [
        Secret(
            KINDS[kind],
            to_char_offset(start),
            to_char_offset(end),
            encodings,
            to_char_offset(match_start),
        )
        for (start, kind, end), (encodings, match_start) in sorted(findings.items())
    ]


def _iter_decoded_layers(
    text: bytes, byte_budget: int
) -> Iterator[tuple[tuple[DecodedLayer, ...], bool]]:
    """Yield each layer's decoding chain, breadth first, and whether it fits the byte budget.

    Layers with the same content and source span are skipped, as they come from a cycle or from
    the same decoders applied in a different order.
    """
    seen = set()
    queue = deque([((), text)])
    while queue:
        layers, content = queue.popleft()
        yield layers, True
        decoded = [
            unescape_urls(content),
            unescape_unicode(content),
            decode_base64(content),
        ]
        if layers:
            decoded.append(decompress(content, max(byte_budget, 0) + 1))
        for child in chain(*decoded):
            if not child.content:
                continue
            child_path = (*layers, child)
            source_span = _map_to_source_span(child_path, 0, len(child.content))
            dedup_key = source_span, xxhash.xxh3_128_intdigest(child.content)
            if dedup_key not in seen:
                seen.add(dedup_key)
                byte_budget -= len(child.content) + _LAYER_OVERHEAD_BYTES * len(layers)
                if byte_budget >= 0:
                    queue.append((child_path, child.content))
                else:
                    yield child_path, False


def _scan(content: bytes) -> Iterator[tuple[str, int, int, int]]:
    """Yield the kind, match start, and secret start and end for each rule match."""
    for rule in RULES:
        for match in rule.pattern.finditer(content):
            start, end = match.span(rule.group)
            if end - start >= rule.min_length:
                yield rule.kind, match.start(), start, end


def _map_to_source_span(
    layers: tuple[DecodedLayer, ...], start: int, end: int
) -> tuple[int, int]:
    for layer in reversed(layers):
        start, end = layer.locate(start, end)
    return start, end
