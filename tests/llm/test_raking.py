"""Tests for raking, compared with reference iterative proportional fitting on a dense array."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    create_texts_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tillsight.llm import corpus
from tillsight.llm.jobs import STANDARD_MIX, raked_mixture
from tillsight.llm.raking import rake_and_sample, with_tokens_and_topic
from tillsight.sources.literals import create_local_dataframe

DOCUMENT_TOKENS_SCHEMA = (
    "doc_id long, source string, lang string, topic int, n_tokens long"
)
TARGETS = {
    "source": {"web": 5, "books": 3, None: 2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {0: 1, 1: 1},
}


def generate_document_rows(count):
    rng = random.Random(0)
    for doc_id in range(count):
        (source,) = rng.choices(list(TARGETS["source"]), (7, 2, 1))
        lang = "de" if rng.random() < (0.5 if source == "books" else 0.25) else "en"
        yield doc_id, source, lang, int(rng.random() < 0.4), rng.randrange(50, 150)


def test_probabilities_and_sample_match_reference_fit(cluster_like, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 0)
    documents_df = create_local_dataframe(
        cluster_like, generate_document_rows(20_000), DOCUMENT_TOKENS_SCHEMA
    )
    rows = rake_and_sample(documents_df, TARGETS, budget=0.2).collect()

    def get_cell_index(row):
        return tuple(
            list(weights).index(row[name]) for name, weights in TARGETS.items()
        )

    tokens, sampled_tokens = np.zeros((2, 3, 2, 2))
    for row in rows:
        tokens[get_cell_index(row)] += row.n_tokens
        sampled_tokens[get_cell_index(row)] += row.n_tokens * row.selected
    fitted = tokens.copy()
    for _ in range(100):
        for axis, weights in enumerate(TARGETS.values()):
            margin = fitted.sum(tuple({0, 1, 2} - {axis}), keepdims=True)
            shares = np.reshape(list(weights.values()), margin.shape) / sum(
                weights.values()
            )
            fitted *= 0.2 * tokens.sum() * shares / margin
    assert len(rows) == 20_000 and max(row.margin_error for row in rows) < 1e-3
    expected = [(fitted / tokens)[get_cell_index(row)] for row in rows]
    assert np.allclose([row.probability for row in rows], expected, rtol=1e-3)
    assert np.allclose(sampled_tokens.sum((1, 2)), fitted.sum((1, 2)), rtol=0.08)


def test_reports_infeasible_target_and_excludes_unlisted_values(spark):
    rows = [
        (1, "tiny", "en", 0, 10),
        (2, "large", "en", 0, 890),
        (3, "other", "en", 0, 100),
    ]
    targets = {"source": {"tiny": 1, "large": 1, "absent": 8}}
    result_df = rake_and_sample(
        create_local_dataframe(spark, rows, DOCUMENT_TOKENS_SCHEMA), targets, budget=0.2
    )
    expected = [(1, 1.0, 0.9), (2, 100 / 890, 0.0), (3, 0.0, 0.0)]
    assert np.allclose(
        collect_sorted_rows(result_df, "doc_id", "probability", "margin_error"),
        expected,
    )


def test_texts_with_the_same_vocabulary_share_a_topic(spark):
    texts = [generate_text(seed, 200) for seed in range(40)]
    texts += [" ".join(reversed(text.upper().split())) for text in texts]
    topics = collect_sorted_rows(
        with_tokens_and_topic(create_texts_df(spark, texts)), "doc_id", "topic"
    )
    assert [topic for _, topic in topics[:40]] == [topic for _, topic in topics[40:]]
    assert len({topic for _, topic in topics}) > 3


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(1, None, "en", "a", None), (2, " \n", "en", "a", 2)]
    rows += [(3, "x " * 300_000, None, None, 0)] + [(None, "one two", "en", "a", 7)] * 2
    columns = (
        "topic",
        "n_tokens",
        "probability",
        "selected",
        "margin_error",
        "cell",
        "document",
    )
    documents_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA), *columns
    )
    result_df = rake_and_sample(with_tokens_and_topic(documents_df), STANDARD_MIX)
    assert result_df.columns == documents_df.columns
    null_row, blank_row, long_row, duplicate_a, duplicate_b = collect_sorted_rows(
        result_df, "doc_id", "n_tokens", "probability", "selected"
    )
    assert (null_row, blank_row) == (
        (1, 0, 0.0, False),
        (2, 0, 0.0, False),
    ) and duplicate_a == duplicate_b
    assert long_row[1:3] == (300_000, pytest.approx(1 / 3, rel=1e-3))
    assert (
        rake_and_sample(
            with_tokens_and_topic(documents_df.limit(0)), STANDARD_MIX
        ).collect()
        == []
    )


def test_job_meets_targets_without_python_udfs(spark, sample_dir):
    mixture_df = raked_mixture(spark, sample_dir)
    assert not any(
        keyword in get_physical_plan(mixture_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    rows = mixture_df.collect()
    before = Counter()
    after = Counter()
    for row in rows:
        before[row.lang] += row.n_tokens
        after[row.lang] += row.n_tokens * row.probability
    assert len(rows) == 1000 and max(row.margin_error for row in rows) < 1e-3
    assert after.total() == pytest.approx(before.total() / 3, rel=2e-3)
    tempered_ratio = (before["en"] / before["de"]) ** 0.5
    assert after["en"] / after["de"] == pytest.approx(tempered_ratio, rel=3e-3)
