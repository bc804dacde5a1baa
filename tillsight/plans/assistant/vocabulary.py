"""Vocabulary for parsing questions: built-in and metric model phrases, plus the glossary table."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillsight.operators.metrics import UnknownNameError
from tillsight.plans.metrics.model import PAYMENTS

MAX_PHRASES = 100_000

# Stop words and built-in phrases that need no glossary entry, grouped by intent.
_STOP_WORDS = """a, about, across, agree, an, and, are, at, between, by, change, did, dip, dipped, do,
    does, drives, drop, dropped, each, fall, find, for, from, give, had, has, how, how many,
    how much, in, is, it, list, may i, me, mentioning, of, on, or, order, our, per, please, rank,
    rise, say, see, show, the, there, through, to, until, was, were, what, where, which,
    whole period"""
_BUILTIN_PHRASES = {
    ("filler", ""): _STOP_WORDS,
    ("order", "lowest"): "lowest, least, smallest, fewest",
    ("order", "highest"): "highest, most, largest, biggest",
    ("evidence", ""): "why, what happened, evidence, merchant facing evidence",
    ("comparison", ""): "compare with the other months, compared with the other months",
    ("corpus", "FEEDBACK"): "feedback, tell us",
    ("corpus", "CASES"): "cases, support cases",
    ("metric", "auth_attempt_count"): "most common, most frequent",
    ("metric", "disputed_volume"): "lose to disputes",
    ("metric", "merchant_count"): "how many merchants",
}
_WORD = re.compile(r"[^\W_]+|[<>=≤≥≠]")
_CALENDAR_DIMENSIONS = {"month": "auth_month", "date": "auth_date"}


class PhraseIntent(NamedTuple):
    """The intent of a phrase. For a filter, ``values`` lists the allowed values of ``target``."""

    kind: str
    target: str
    values: tuple[str, ...] = ()


Vocabulary = dict[tuple[str, ...], PhraseIntent]


def tokenise(text: str | None) -> tuple[str, ...]:
    """Split text into lowercase tokens, keeping comparison operators so they are not ignored."""
    return tuple(token.lower() for token in _WORD.findall(text or ""))


def read_vocabulary(glossary: DataFrame) -> Vocabulary:
    """Map tokenised phrases to intents. Every task gets a copy, so the glossary must be small."""
    entries = glossary.dropna().orderBy("phrase").take(MAX_PHRASES + 1)
    if len(entries) > MAX_PHRASES:
        raise ValueError(f"a glossary holds at most {MAX_PHRASES} phrases")
    vocabulary = {
        tokenise(phrase): PhraseIntent(*intent)
        for intent, phrases in _BUILTIN_PHRASES.items()
        for phrase in phrases.split(",")
    }
    for kind, fields in (
        ("metric", PAYMENTS.metrics),
        ("dimension", PAYMENTS.dimensions),
    ):
        for field in fields:
            for name in (field.name, *field.synonyms):
                vocabulary[tokenise(name)] = vocabulary[tokenise(f"{name}s")] = (
                    PhraseIntent(kind, field.name)
                )
    for phrase, kind, target, values in entries:
        values = [
            f"{x}-01" if target == "month" else x for x in values if x is not None
        ]
        target = _dimension_name(target) if kind in ("dimension", "filter") else target
        vocabulary[tokenise(phrase)] = PhraseIntent(kind, target, tuple(values))
    return vocabulary


def _dimension_name(column: str) -> str:
    """Resolve a column to its model dimension name; corpus-only columns keep their own name."""
    try:
        return PAYMENTS.dimension(_CALENDAR_DIMENSIONS.get(column, column)).name
    except UnknownNameError:
        return next(
            (dim.name for dim in PAYMENTS.dimensions if dim.sql == column), column
        )
