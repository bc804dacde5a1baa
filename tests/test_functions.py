"""Test column functions against plain Python reference results."""

import math
import unicodedata
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from tillsight.functions.arithmetic import safe_divide, divide_or_zero, rounded_ratio
from tillsight.functions.dates import calendar_month_diff, truncate_to_week
from tillsight.functions.text import contains_any, terms, zero_pad
from tillsight.functions.vectors import is_valid_vector
from tillsight.sources.literals import create_local_dataframe

fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, column, schema, rows) -> list:
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, schema).select(column).collect()
    ]


@fast_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**16), 10**16), st.integers(1, 10**17)), min_size=30
    )
)
def test_rounded_ratio_is_exact(spark, pairs):
    edge_cases = [
        (1, 2),
        (-1, 2),
        (201, 2),
        (5 * 10**15 - 1, 10**16),
        (5 * 10**15, 10**16),
    ]
    rows = [
        (Decimal(cents).scaleb(-2), divisor) for cents, divisor in pairs + edge_cases
    ]
    actual = evaluate(
        spark, rounded_ratio("n", "d", 2), "n decimal(28,2), d long", rows
    )
    for (cents, divisor), quotient in zip(pairs + edge_cases, actual):
        magnitude = math.floor(Fraction(abs(cents), divisor) + Fraction(1, 2))
        assert quotient.scaleb(2) == (magnitude if cents > 0 else -magnitude)


def test_division_handles_zero_and_null(spark):
    rows = [(1, 0), (None, 0), (1, None), (1, 4)]
    schema = "n long, d long"
    assert evaluate(spark, safe_divide("n", "d"), schema, rows) == [
        None,
        None,
        None,
        0.25,
    ]
    assert evaluate(spark, divide_or_zero("n", "d"), schema, rows) == [
        0,
        None,
        None,
        0.25,
    ]
    assert evaluate(spark, rounded_ratio("n", "d", 1), schema, rows) == [None] * 3 + [
        Decimal(".3")
    ]


@fast_settings
@given(st.lists(st.text("aZ9é_ ,\n\xa0İΣ٤²\u0301🙂中"), min_size=20))
def test_terms_extracts_lowercase_alphanumeric_tokens(spark, texts):
    def is_token_char(character):
        return character.isalpha() or unicodedata.category(character) == "Nd"

    expected = [
        ["".join(run).lower() for keep, run in groupby(t, is_token_char) if keep]
        for t in texts
    ]
    assert evaluate(spark, terms("text"), "text string", zip(texts)) == expected


def test_contains_any_is_case_insensitive_for_ascii_only(spark):
    texts = ["reISSUERs", "iſſuer", "a.b", "axb", None]
    actual = evaluate(
        spark, contains_any("text", "issuer", "a.b"), "text string", zip(texts)
    )
    assert actual == [True, False, True, False, None]


def test_zero_pad_does_not_truncate(spark):
    padded = evaluate(spark, zero_pad("n", 6), "n long", [(7,), (1234567,)])
    assert padded == ["000007", "1234567"]


def test_calendar_arithmetic(spark):
    days = [(date(2025, 9, 28),), (date(2025, 9, 29),), (date(2026, 1, 1),), (None,)]
    month_diff = calendar_month_diff("day", date(2025, 10, 1))
    assert evaluate(spark, month_diff, "day date", days) == [1, 1, -3, None]
    week_starts = [date(2025, 9, 22), date(2025, 9, 29), date(2025, 12, 29), None]
    assert evaluate(spark, truncate_to_week("day"), "day date", days) == week_starts


def test_vector_validation(spark):
    vectors = [[0, -1], [0, -0.0], [1], None, [1, None], [1, math.nan], [1, -math.inf]]
    actual = evaluate(spark, is_valid_vector("v", 2), "v array<float>", zip(vectors))
    assert actual == [True] + [False] * 6
