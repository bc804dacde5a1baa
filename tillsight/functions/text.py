"""Tokenisation, list parsing and regex helpers for free text."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    array_size,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_count,
    regexp_replace,
    split,
    transform,
    trim,
)

from tillsight.functions import ColumnOrName, as_column, evaluate_once

_TERM_SEPARATOR = r"[^\p{L}\p{Nd}]+"
_TERM = r"[\p{L}\p{Nd}]+"


def terms(text: ColumnOrName) -> Column:
    """Tokenise text into lowercase alphanumeric terms, in order. Null input returns null.

    Separators are replaced before lowercasing, because lowercasing can add combining marks.
    """
    normalised = lower(regexp_replace(text, _TERM_SEPARATOR, " "))
    return array_remove(split(normalised, " "), "")


def extract_unigrams_and_bigrams(text: ColumnOrName) -> Column:
    """Return the unigrams and space-separated bigrams of a text."""

    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat_ws(" ", get(words, i - 1), word)
        )
        return concat(words, bigrams)

    return evaluate_once(terms(text), append_bigrams)


def count_terms(text: ColumnOrName) -> Column:
    """Count the terms in a text, including duplicates. Null input returns 0."""
    return coalesce(regexp_count(text, lit(_TERM)), lit(0)).cast("long")


def count_matching_keywords(terms_col: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Count the distinct ``keywords`` in an array of terms. Null input returns null."""
    return array_size(array_intersect(as_column(terms_col), lit(list(keywords))))


def contains_any(text: ColumnOrName, *substrings: str) -> Column:
    """Check whether the text contains any of the substrings, ignoring ASCII case."""
    return as_column(text).rlike("(?i)" + "|".join(map(re.escape, substrings)))


def normalise_whitespace(text: ColumnOrName) -> Column:
    """Collapse consecutive ASCII whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, r"\s+", " "))


def apply_regex_replacements(
    text: ColumnOrName, rules: Iterable[tuple[str, str]]
) -> Column:
    """Apply (pattern, replacement) rules in order, each to the previous rule's output."""
    result = as_column(text)
    for pattern, replacement in rules:
        result = regexp_replace(result, pattern, replacement)
    return result


def split_comma_list(text: ColumnOrName) -> Column:
    """Split on commas into trimmed, non-empty entries. Null input returns an empty array."""
    entries = split(coalesce(as_column(text), lit("")), ",")
    return array_remove(transform(entries, lambda entry: trim(entry)), "")


def zero_pad(number: ColumnOrName, width: int) -> Column:
    """Left-pad a number with zeros to ``width``. Unlike ``lpad``, this never truncates."""
    number_str = as_column(number).cast("string")
    return lpad(number_str, greatest(length(number_str), lit(width)), "0")
