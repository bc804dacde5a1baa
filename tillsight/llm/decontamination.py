"""Detect benchmark contamination in documents using word-level approximate matching.

An item that allows ``k`` word edits is split into ``k + 1`` segments, so any approximate match
contains at least one unchanged segment. Documents are searched for exact segment matches, and
the window around each hit is verified with the bit-parallel edit distance of Myers (1999).
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from tillsight.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from tillsight.llm.tasks import BroadcastModel, sanitise_utf8, with_text_columns
from tillsight.llm.tokens import Tokens, hash_ngrams, words
from tillsight.sources.scratch import materialise

LEAKS_TYPE = (
    "array<struct<item_id: long, edits: int, item_words: int, start: long, end: long>>"
)


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    error_percent: int = 20,
    min_words: int = 4,
    text_column: str = "text",
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add ``leaks``, the ``benchmark`` items (``item_id``, ``text``) found in each document.

    An item matches if its word-level edit distance (insertions, deletions and substitutions) to
    some passage is at most ``error_percent`` of its word count. Case, whitespace and punctuation
    are ignored. Each leak reports the closest passage (ties go to the earliest end) as an
    end-exclusive span of code points. Leaks are sorted by item, and ``contaminated`` flags
    documents with at least one.

    The benchmark is broadcast in blocks of about ``block_bytes``, with one pass over the documents
    per block, so documents are never shuffled.

    Every row, including duplicates, is kept and checked independently on its full text; null or
    empty text has no matches. Null items are ignored, as are items under ``min_words`` words, which
    would match ordinary prose by chance. Items are deduplicated. An empty benchmark flags no
    documents. Existing ``leaks`` and ``contaminated`` columns are overwritten.
    """
    if not 0 <= error_percent < 100 or min_words < 1:
        raise ValueError(
            "the error budget is 0 to 99 percent, and an item needs a word or more"
        )
    items = benchmark.select(
        col("item_id").cast("long"), sanitise_utf8("text").alias("text")
    )
    items = materialise(items.distinct())
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    leaks_col, block_col = (f"leaks_{uuid4().hex}" for _ in range(2))
    documents = documents.withColumn(leaks_col, array().cast(LEAKS_TYPE))
    for block_id in range(num_blocks):
        block = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        index = BroadcastModel(
            items.sparkSession,
            ItemSegmentIndex(block.collect(), error_percent, min_words),
        )
        documents = with_text_columns(
            materialise(documents) if block_id else documents,
            text_column,
            f"{block_col} {LEAKS_TYPE}",
            lambda texts, index=index: zip(index.value.search(texts)),
        )
        documents = documents.withColumn(leaks_col, concat(leaks_col, block_col)).drop(
            block_col
        )
    output_columns = {
        "leaks": sort_array(leaks_col),
        "contaminated": size(leaks_col) > 0,
    }
    return documents.withColumns(output_columns).drop(leaks_col)


class ItemSegmentIndex:
    """Inverted index from segment hashes to items and positions for one benchmark block."""

    def __init__(
        self, items: Sequence[tuple[int, str]], error_percent: int, min_words: int
    ):
        tokens = words([text for _, text in items])
        self._ids = [item_id for item_id, _ in items]
        self._words = tokens.hashes
        self._offsets = tokens.offsets
        self._budgets = tokens.counts * error_percent // 100

        num_segments = np.where(tokens.counts >= min_words, self._budgets + 1, 0)
        item_idx = lengths_to_parent_indices(num_segments)
        segment_idx = concat_ranges(np.zeros_like(num_segments), num_segments)
        item_lengths = tokens.counts[item_idx]
        max_edits = self._budgets[item_idx]
        starts = segment_idx * item_lengths // num_segments[item_idx]
        lengths = (segment_idx + 1) * item_lengths // num_segments[item_idx] - starts
        self._lengths = np.unique(lengths).tolist()
        segment_hashes = np.zeros(len(item_idx), np.uint64)
        for length in self._lengths:
            positions = (tokens.offsets[item_idx] + starts)[lengths == length]
            segment_hashes[lengths == length] = hash_ngrams(tokens.hashes, length)[
                positions
            ]

        # How far a match of the item can extend before and after a segment hit.
        extents = {
            "before": starts + max_edits,
            "after": item_lengths - starts + max_edits,
        }
        postings = pd.DataFrame({"piece": segment_hashes, "item": item_idx, **extents})
        postings = postings.groupby(["piece", "item"], as_index=False).max()
        unique_hashes, counts = np.unique(postings.pop("piece"), return_counts=True)
        self._pieces = pd.Index(unique_hashes)
        self._first_source = lengths_to_offsets(counts)
        self._sources = postings.to_numpy()

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """Return the benchmark leaks found in each text."""
        tokens = words(texts)
        hits = defaultdict(list)
        for length in self._lengths:
            segment_ids = self._pieces.get_indexer(hash_ngrams(tokens.hashes, length))
            positions = np.flatnonzero(segment_ids >= 0)
            for text_idx, position in zip(
                tokens.texts_of(positions).tolist(), positions.tolist()
            ):
                hits[text_idx].append((position, segment_ids[position]))
        return [
            list(self._verify(tokens, text_idx, hits[text_idx]))
            for text_idx in range(len(texts))
        ]

    def _verify(
        self, tokens: Tokens, text_idx: int, hits: list[tuple[int, int]]
    ) -> Iterator[tuple]:
        text_start, text_end = tokens.offsets[text_idx : text_idx + 2].tolist()
        windows = defaultdict(list)
        for pos, segment_id in hits:
            postings = self._sources[
                self._first_source[segment_id] : self._first_source[segment_id + 1]
            ]
            for item_idx, before, after in postings.tolist():
                windows[item_idx].append(
                    (max(text_start, pos - before), min(text_end, pos + after))
                )

        for item_idx, item_windows in windows.items():
            pattern = self._words[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ].tolist()
            edits, match_end, start = min(
                (edits, start + length, start)
                for start, end in _merge_overlapping_windows(item_windows)
                for edits, length in [
                    find_closest_passage(pattern, tokens.hashes[start:end].tolist())
                ]
            )
            if edits <= self._budgets[item_idx]:
                _, length = find_closest_passage(
                    pattern[::-1], tokens.hashes[start:match_end][::-1].tolist()
                )
                origin = tokens.origins[text_idx]
                span = (
                    tokens.starts[match_end - length] - origin,
                    tokens.ends[match_end - 1] - origin,
                )
                yield self._ids[item_idx], edits, len(pattern), *span


def find_closest_passage(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    One column of the distance matrix is stored as two bit vectors of positive and negative
    vertical deltas. Python's arbitrary-precision integers allow patterns of any length.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += bool(horiz_pos & last_row_bit) - bool(horiz_neg & last_row_bit)
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _merge_overlapping_windows(windows: list[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping windows so that no word is verified twice against an item."""
    merged = []
    for start, end in sorted(windows):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
