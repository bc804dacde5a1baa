"""Vectorised tokenisation and hashing of text batches, without a Python object per token."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillsight.llm.arrays import GOLDEN_RATIO, lengths_to_offsets, concat_ranges, mix64

SPACE, LETTER, IDEOGRAPH, MARK, DIGIT, SIGN = range(6)

# Kana and Han characters. They are written without spaces, so each is a separate token.
_IDEOGRAPH_BLOCKS = (
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x32400),
)
_RUNS_PER_BATCH = 2**16


def _build_char_class_table() -> np.ndarray:
    by_category = {"L": LETTER, "M": MARK, "N": DIGIT}
    characters = map(chr, range(_IDEOGRAPH_BLOCKS[-1][1]))
    char_classes = np.array(
        [
            (
                SPACE
                if char.isspace()
                else by_category.get(unicodedata.category(char)[0], SIGN)
            )
            for char in characters
        ],
        np.uint8,
    )
    for start, end in _IDEOGRAPH_BLOCKS:
        char_classes[start:end][char_classes[start:end] == LETTER] = IDEOGRAPH
    return char_classes


_CHAR_CLASSES = _build_char_class_table()
_LOWERCASE_XOR_MASKS = np.array(
    [ord(chr(code).lower()[0]) ^ code for code in range(2**16)], np.uint32
)
_WORD_CHAR_CLASSES = np.array(
    [SPACE, LETTER, IDEOGRAPH, LETTER, LETTER, SPACE], np.uint8
)[_CHAR_CLASSES]
_WORD_AND_SYMBOL_CHAR_CLASSES = np.array(
    [SPACE, LETTER, IDEOGRAPH, LETTER, LETTER, SIGN], np.uint8
)[_CHAR_CLASSES]


class Tokens(NamedTuple):
    """Tokens for a batch of texts; the tokens of text ``i`` span ``offsets[i]:offsets[i + 1]``.

    ``starts`` and ``ends`` index into ``codes``, where text ``i`` starts at ``origins[i]``.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    origins: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def texts_of(self, token_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given token."""
        return np.searchsorted(self.offsets, token_idx, side="right") - 1


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the texts, joined and padded with spaces, and the text offsets."""
    joined = " ".join(["", *texts, ""]).encode("utf-32-le")
    return (
        np.frombuffer(joined, np.uint32),
        lengths_to_offsets([len(text) + 1 for text in texts]) + 1,
    )


def lower_case(codes: np.ndarray) -> np.ndarray:
    """Lower-case code points one-to-one, preserving offsets into the original text."""
    return codes ^ _LOWERCASE_XOR_MASKS.take(codes, mode="clip")


def classify_chars(codes: np.ndarray) -> np.ndarray:
    """Map each code point to one of the six character classes."""
    return _CHAR_CLASSES.take(codes, mode="clip")


def classify_word_chars(codes: np.ndarray) -> np.ndarray:
    """Like ``classify_chars``, but treat marks and digits as letters and ``SIGN`` as whitespace."""
    return _WORD_CHAR_CLASSES.take(codes, mode="clip")


def split_runs(
    codes: np.ndarray, text_starts: np.ndarray, char_classes: np.ndarray
) -> Tokens:
    """Tokenise into runs of one character class, skipping spaces. Each ideograph is one token."""
    boundaries = (
        np.flatnonzero(
            (char_classes[1:] != char_classes[:-1]) | (char_classes[1:] == IDEOGRAPH)
        )
        + 1
    )
    hashes = np.empty(max(len(boundaries) - 1, 0), np.uint64)
    for i in range(0, len(hashes), _RUNS_PER_BATCH):
        hashes[i : i + _RUNS_PER_BATCH] = _hash_runs(
            codes, boundaries[i : i + _RUNS_PER_BATCH + 1]
        )
    token_runs = np.flatnonzero(char_classes[boundaries[:-1]] != SPACE)
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    offsets = np.searchsorted(starts, text_starts)
    return Tokens(mix64(hashes[token_runs]), offsets, starts, ends, codes, text_starts)


def words(texts: Sequence[str]) -> Tokens:
    """Tokenise texts into lower-cased runs of letters and digits."""
    codes, text_starts = to_code_points(texts)
    return split_runs(lower_case(codes), text_starts, classify_word_chars(codes))


def tokenise_with_symbols(texts: Sequence[str]) -> Tokens:
    """Like ``words``, but also emit a token for each run of punctuation or symbols."""
    codes, text_starts = to_code_points(texts)
    return split_runs(
        lower_case(codes),
        text_starts,
        _WORD_AND_SYMBOL_CHAR_CLASSES.take(codes, mode="clip"),
    )


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash for every complete n-gram of ``length`` tokens."""
    count = max(len(hashes) - length + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, length):
        ngram_hashes *= GOLDEN_RATIO
        ngram_hashes += hashes[offset : offset + count]
    return ngram_hashes


def _hash_runs(codes: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Compute a multilinear hash of each run, with a fixed odd factor per character position."""
    starts = boundaries[:-1] - boundaries[0]
    lengths = np.diff(boundaries)
    factors = mix64(np.arange(1, lengths.max() + 1, dtype=np.uint64) * GOLDEN_RATIO) | 1
    terms = factors.take(concat_ranges(np.zeros_like(starts), lengths))
    terms *= codes[boundaries[0] : boundaries[-1]] + 1
    return np.add.reduceat(terms, starts)
