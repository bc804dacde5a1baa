"""Signature trees for set similarity joins within a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillsight.llm.arrays import lengths_to_parent_indices

FAN_OUT = 4
_WORDS_PER_BATCH = 2**18


class Level(NamedTuple):
    """One tree level. Node ``i`` has up to ``FAN_OUT`` children, starting at ``i * FAN_OUT``."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    most_bits: np.ndarray

    def parents(self) -> "Level":
        """Build the parent level by OR-ing bitmaps and merging size ranges."""
        group_starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return Level(
            *(op.reduceat(field, group_starts) for op, field in zip(reducers, self))
        )


class SignatureTree:
    """A tree over the sets indexed by ``members``, built from their bitmaps and full sizes."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray, members: np.ndarray):
        # Bits are ordered by token hash, so a bitmap's lowest set bit is a MinHash, and
        # sorting by it clusters overlapping sets under the same nodes.
        first_word_idx = (bitmaps[members] != 0).argmax(axis=1)
        word = bitmaps[members, first_word_idx]
        self.members = members[
            np.lexsort((sizes[members], word & -word, first_word_idx))
        ]
        leaves = bitmaps[self.members]
        sizes = sizes[self.members]
        self.levels = [Level(leaves, sizes, sizes, _bit_counts(leaves))]
        while len(self.levels[-1].bitmaps) > 1:
            self.levels.append(self.levels[-1].parents())

    def level(self, height: int) -> Level:
        """Return the level at ``height``, clamped to the root level."""
        return self.levels[min(height, len(self.levels) - 1)]


def build_shared_token_bitmaps(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build one row of 64-bit words per set, with a bit for each token found in multiple sets.

    Each such token has its own bit, so intersecting two rows gives their exact overlap.
    """
    _, token_ids, set_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = set_counts > 1
    token_mask = is_shared[token_ids]
    bit_idx = (np.cumsum(is_shared) - 1)[token_ids[token_mask]]
    width = np.count_nonzero(is_shared) // 64 + 1
    bitmaps = np.zeros(len(lengths) * width, np.uint64)
    word_idx = lengths_to_parent_indices(lengths)[token_mask] * width + (bit_idx >> 6)
    np.bitwise_or.at(
        bitmaps, word_idx, np.uint64(1) << (bit_idx & 63).astype(np.uint64)
    )
    return bitmaps.reshape(len(lengths), width)


def common_bits(
    left: np.ndarray, ones: np.ndarray, right: np.ndarray, others: np.ndarray
) -> np.ndarray:
    """Count the bits set in both ``left[ones[i]]`` and ``right[others[i]]``, in bounded memory."""
    counts = np.empty(len(ones), np.int64)
    batch_size = max(1, _WORDS_PER_BATCH // left.shape[1])
    for start in range(0, len(ones), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = _bit_counts(left[ones[batch]] & right[others[batch]])
    return counts


def find_similar_pairs(
    left: SignatureTree, right: SignatureTree, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of member pairs whose Jaccard similarity is at least ``percent / 100``.

    Both trees are traversed together. A node pair is pruned when the upper bound on its bitmap
    overlap is too low even for its smallest sets. At the leaves the bound is exact. A self-join
    yields each pair once.
    """
    root = np.zeros(1, np.int64)
    stack = [(max(len(left.levels), len(right.levels)) - 1, root, root)]
    while stack:
        height, left_idx, right_idx = stack.pop()
        if left is right:
            is_ordered = left_idx <= right_idx if height else left_idx < right_idx
            left_idx = left_idx[is_ordered]
            right_idx = right_idx[is_ordered]
        left_idx, right_idx = _filter_candidate_pairs(
            left.level(height), left_idx, right.level(height), right_idx, percent
        )
        if height == 0:
            yield left.members[left_idx], right.members[right_idx]
            continue
        left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        left_idx = (left_idx[:, None] * FAN_OUT + left_offsets).ravel()
        right_idx = (right_idx[:, None] * FAN_OUT + right_offsets).ravel()
        in_bounds = left_idx < len(left.level(height - 1).bitmaps)
        in_bounds &= right_idx < len(right.level(height - 1).bitmaps)
        left_idx = left_idx[in_bounds]
        right_idx = right_idx[in_bounds]
        for start in range(0, len(left_idx), _WORDS_PER_BATCH):
            batch = slice(start, start + _WORDS_PER_BATCH)
            stack.append((height - 1, left_idx[batch], right_idx[batch]))


def _filter_candidate_pairs(
    left: Level, ones: np.ndarray, right: Level, others: np.ndarray, percent: int
):
    """Return the node pairs that pass both the size filter and the bitmap overlap filter."""
    min_overlap = -(
        -percent * (left.smallest[ones] + right.smallest[others]) // (100 + percent)
    )
    size_mask = np.minimum(left.most_bits[ones], right.most_bits[others]) >= min_overlap
    size_mask &= 100 * left.largest[ones] >= percent * right.smallest[others]
    size_mask &= 100 * right.largest[others] >= percent * left.smallest[ones]
    ones, others = ones[size_mask], others[size_mask]
    overlap_mask = (
        common_bits(left.bitmaps, ones, right.bitmaps, others) >= min_overlap[size_mask]
    )
    return ones[overlap_mask], others[overlap_mask]


def _bit_counts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
