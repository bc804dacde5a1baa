"""Lexicon-based toxicity scoring with fuzzy matching and quotation handling.

A hit is a token within a small edit distance of a lexicon term. It takes the term's weight,
discounted for each edit and scaled by context: down inside quotation marks or near a reporting
verb, up near a second-person word. The score is a logistic function of the total hit strength and
its density.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tillsight.llm.lexicon_trie import MAX_EDITS, NO_TERM, LexiconTrie
from tillsight.llm.tasks import BroadcastModel, with_text_columns
from tillsight.llm.tokens import (
    LETTER,
    Tokens,
    to_code_points,
    lower_case,
    split_runs,
    classify_word_chars,
)

# Second-person and reported-speech cue words in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yourself du dich dir dein deine tu toi vous votre tú eres usted vosotros"
)
REPORTED_SPEECH_WORDS = """said says called calls wrote writes quoted quote word term slur reported alleged
    sagte nannte schrieb zitiert wort dit traité écrit cité mot dijo llamó escribió citó palabra"""
QUOTED_FACTOR = 0.25
REPORTED_FACTOR = 0.4
ADDRESSED_FACTOR = 1.5
WINDOW_WORDS = 5

DEFAULT_TOLERANCE = 0.9
DEFAULT_COEFFICIENTS = (-3.0, 2.0, 2.0)
SLICE_BYTES = 2**22

_BLANK_LINE = re.compile(r"\n[^\S\n]*\n")
# Inch marks (5") and elisions ('90s, 'tis) are not opening quotes.
_OPENING_QUOTE = re.compile(
    r"""(?mi)[“„«‘]|^>|(?<!\d)"|(?<!\w)'(?!(?:\d0s|tis|twas|em|til|cause)\b)"""
)
# Closing pattern for each opening quote. If group ``again`` matches first, the quote is unclosed.
_CLOSING_QUOTES = {
    '"': re.compile('"'),
    "“": re.compile(r"(?P<again>(?<!\w)“\w)|[”“]"),
    "„": re.compile("[”“]"),
    "«": re.compile("»"),
    "‘": re.compile("’(?![A-Za-zÀ-ɏ])"),
    "'": re.compile(r"'(?!\w)|(?P<again>(?<!\w)')"),
    ">": re.compile("(?m)$"),
}
_QUOTE_MARK = re.compile("[\"“„«‘>']")
# Map leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_LEETSPEAK_XOR_MASKS = np.frombuffer(_LEETSPEAK_TABLE, np.uint8) ^ np.arange(
    256, dtype=np.uint8
)
_INTRAWORD_SYMBOLS = np.isin(np.arange(256), list(b"@$!*"))


class LexiconHits(NamedTuple):
    """Exact and fuzzy lexicon matches, in text order."""

    text: np.ndarray
    token: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    context: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon with logistic regression coefficients.

    A term's tolerance is the fraction of its weight retained after one edit. It is low for terms
    that resemble harmless words.
    """

    terms: tuple[str, ...]
    trie: LexiconTrie
    weights: np.ndarray
    tolerances: np.ndarray
    coefficients: Sequence[float] = DEFAULT_COEFFICIENTS

    @classmethod
    def from_terms(cls, weights: Mapping[str, float]) -> "ToxicityModel":
        """Build a model from single-word terms, without labels. A typical insult has weight 1."""
        tokens = tokenise_deobfuscated(list(weights))
        if (tokens.counts != 1).any():
            raise ValueError("every term must be exactly one word")
        lexicon = dict(
            zip(tokens_to_strings(tokens, np.arange(len(weights))), weights.values())
        )
        terms = tuple(lexicon)
        tolerances = np.full(len(lexicon), DEFAULT_TOLERANCE)
        return cls(
            terms,
            LexiconTrie(terms),
            np.array(list(lexicon.values()), float),
            tolerances,
        )

    def hits(
        self, texts: list[str], tokens: Tokens, max_edits: int = MAX_EDITS
    ) -> LexiconHits:
        """Match tokens against the lexicon, looking up each distinct word once."""
        word_ids, vocab_token_idx = factorise_tokens(tokens)
        starts = tokens.starts[vocab_token_idx]
        ends = tokens.ends[vocab_token_idx]
        term_ids, edits = self.trie.closest(
            tokens.codes, starts, ends - starts, max_edits
        )
        token_idx = np.flatnonzero(term_ids[word_ids] != NO_TERM)
        text_idx = tokens.texts_of(token_idx)
        hit_word_ids = word_ids[token_idx]
        return LexiconHits(
            text_idx,
            token_idx,
            term_ids[hit_word_ids],
            edits[hit_word_ids],
            _compute_context_weights(texts, tokens, text_idx, token_idx),
        )

    def strengths(self, hits: LexiconHits) -> np.ndarray:
        """Return each hit's term weight, adjusted for edit distance and context."""
        return (
            self.weights[hits.term]
            * self.tolerances[hits.term] ** hits.edits
            * hits.context
        )

    def features(self, tokens: Tokens, hits: LexiconHits) -> np.ndarray:
        """Build per-text features: an intercept and log1p of total and per-100-word strength."""
        total_strength = np.bincount(
            hits.text, self.strengths(hits), len(tokens.counts)
        )
        density = 100 * total_strength / (tokens.counts + 20)
        return np.column_stack(
            (np.ones(len(total_strength)), np.log1p(total_strength), np.log1p(density))
        )

    def score(self, texts: list[str]) -> Iterator[tuple]:
        """Return the values of the ``score_toxicity`` output columns for each text."""
        tokens = tokenise_deobfuscated(texts)
        hits = self.hits(texts, tokens)
        scores = sigmoid(self.features(tokens, hits) @ self.coefficients)
        text_idx_by_hit_type = (
            hits.text,
            hits.text[hits.edits > 0],
            hits.text[hits.context < 1],
        )
        counts = [
            np.bincount(idx, minlength=len(texts)).tolist()
            for idx in text_idx_by_hit_type
        ]
        strongest_terms = [None] * len(texts)
        weakest_first = np.lexsort((-hits.token, self.strengths(hits)))
        for text_idx, term_id in zip(
            hits.text[weakest_first].tolist(), hits.term[weakest_first].tolist()
        ):
            strongest_terms[text_idx] = self.terms[term_id]
        return zip(scores.tolist(), *counts, strongest_terms)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, ``n_hits``, ``n_misspelt``, ``n_mentioned`` and ``strongest_term``.

    ``score`` is the probability that the text is toxic. ``n_mentioned`` counts hits in quotations
    or reported speech. Ties for ``strongest_term`` go to the earliest hit.

    All rows, including duplicates, are kept and scored independently on their full text. Null or
    empty text gets the same score as any text without hits, and a null ``strongest_term``. Empty
    input gives an empty result. Existing columns with any of the five names are overwritten.
    """
    broadcast_model = BroadcastModel(documents.sparkSession, model)
    return with_text_columns(
        documents,
        text_column,
        "score double, n_hits long, n_misspelt long, n_mentioned long, strongest_term string",
        lambda texts: broadcast_model.value.score(texts),
        SLICE_BYTES,
    )


def tokenise_deobfuscated(texts: Sequence[str]) -> Tokens:
    """Tokenise into lower-case words, decoding leetspeak digits and symbols between letters."""
    codes, origins = to_code_points(texts)
    char_classes = classify_word_chars(codes)
    symbol_idx = np.flatnonzero(_INTRAWORD_SYMBOLS.take(codes, mode="clip"))
    char_classes[
        symbol_idx[
            (char_classes[symbol_idx - 1] == LETTER)
            & (char_classes[symbol_idx + 1] == LETTER)
        ]
    ] = LETTER
    return split_runs(
        lower_case(codes) ^ _LEETSPEAK_XOR_MASKS.take(codes, mode="clip"),
        origins,
        char_classes,
    )


def factorise_tokens(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's word id and one representative token index per distinct word."""
    word_ids, unique_hashes = pd.factorize(tokens.hashes)
    vocab_token_idx = np.empty(len(unique_hashes), np.int64)
    vocab_token_idx[word_ids] = np.arange(len(word_ids))
    return word_ids, vocab_token_idx


def tokens_to_strings(tokens: Tokens, token_idx: np.ndarray) -> list[str]:
    """Decode the tokens at the given indices to strings."""
    decoded = tokens.codes.tobytes().decode("utf-32-le")
    spans = zip(tokens.starts[token_idx].tolist(), tokens.ends[token_idx].tolist())
    return [decoded[start:end] for start, end in spans]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def _find_quoted_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of blockquote lines and of quotations (any length) closed in their paragraph.

    A missing closing quote is searched for only once per paragraph, which keeps the scan linear.
    """
    paragraph_breaks = (match.start() for match in _BLANK_LINE.finditer(text))
    for pos, end in pairwise((0, *paragraph_breaks, len(text))):
        unclosed = set()
        while opening := _OPENING_QUOTE.search(text, pos, end):
            quote_char, pos = opening[0], opening.end()
            if quote_char in unclosed or not (
                closing := _CLOSING_QUOTES[quote_char].search(text, pos, end)
            ):
                unclosed.add(quote_char)
            elif closing.lastgroup != "again":
                pos = closing.end()
                yield opening.start(), pos


def _compute_context_weights(
    texts: list[str], tokens: Tokens, text_idx: np.ndarray, token_idx: np.ndarray
) -> np.ndarray:
    """Compute each hit's context multiplier from enclosing quotes and nearby cue words."""
    window = token_idx[:, None] + np.arange(-WINDOW_WORDS, WINDOW_WORDS + 1)
    window = window.clip(
        tokens.offsets[text_idx, None], tokens.offsets[text_idx + 1, None] - 1
    )
    is_addressed, is_reported = (
        np.isin(tokens.hashes[window], tokenise_deobfuscated([cue_words]).hashes).any(
            axis=1
        )
        for cue_words in (SECOND_PERSON_WORDS, REPORTED_SPEECH_WORDS)
    )
    quote_boundaries = [
        tokens.origins[i] + boundary
        for i in np.unique(text_idx).tolist()
        if _QUOTE_MARK.search(texts[i])
        for span in _find_quoted_spans(texts[i])
        for boundary in span
    ]
    is_quoted = (
        np.searchsorted(quote_boundaries, tokens.starts[token_idx], side="right") % 2
        == 1
    )
    mention_factor = np.where(is_quoted, QUOTED_FACTOR, 1) * np.where(
        is_reported, REPORTED_FACTOR, 1
    )
    return np.where(is_addressed & ~is_quoted, ADDRESSED_FACTOR, mention_factor)
