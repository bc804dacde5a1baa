"""Tests for the language identifier's held-out accuracy, calibration and rejection."""

import numpy as np
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    TEXT_SCHEMA,
    create_texts_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillsight.llm.corpus import read_table
from tillsight.llm.jobs import language_predictions
from tillsight.llm.language_id import identify_languages, train_language_identifier
from tillsight.sources.literals import create_local_dataframe

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(seed, 60, language), language)
    for language, count in zip(SYLLABLES, (300, 40, 10))
    for seed in range(count)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_identifier(
        create_local_dataframe(spark, TRAINING_ROWS, LABELLED_SCHEMA)
    )


def test_accepts_unseen_texts_in_common_and_rare_languages(model):
    for language in SYLLABLES:
        for seed in range(1000, 1030):
            prediction, score, rejected = model.identify(
                generate_text(seed, 8, language).upper(), 0.5
            )
            assert (prediction, rejected) == (language, False) and 0.9 < score <= 1


@pytest.mark.parametrize(
    "text", ["Это совсем другой язык", "これは日本語です", "xkcd zzyzx qoph fjyxk"]
)
def test_rejects_unknown_language(model, text):
    prediction, _, rejected = model.identify(text, 0.0)
    assert rejected and prediction in SYLLABLES


def test_scores_are_calibrated_under_label_noise(spark):
    def get_noisy_label(seed):
        return ("north", "south")[(seed + (seed % 10 < 2)) % 2]

    rows = [
        (generate_text(seed, 40, ("north", "south")[seed % 2]), get_noisy_label(seed))
        for seed in range(1500)
    ]
    noisy_model = train_language_identifier(
        create_local_dataframe(spark, rows, LABELLED_SCHEMA)
    )
    scores = [
        noisy_model.identify(generate_text(seed, 40), 0.5)[1]
        for seed in range(2000, 2100)
    ]
    assert np.mean(scores) == pytest.approx(0.8, abs=0.07)


def test_training_ignores_duplicates_row_order_and_invalid_rows(spark, model):
    invalid_rows = [(None, "west"), ("", "west"), ("12 34", "west"), ("words", None)]
    training_df = create_local_dataframe(
        spark,
        [*TRAINING_ROWS[::-1], *[TRAINING_ROWS[0]] * 200, *invalid_rows],
        LABELLED_SCHEMA,
    ).repartition(5)
    retrained_model = train_language_identifier(
        with_conflicting_columns(training_df, "key", "language")
    )
    assert retrained_model.languages == model.languages
    assert np.allclose(retrained_model.embeddings, model.embeddings, atol=1e-4)


def test_small_training_sample_includes_rare_language(spark):
    sampled_model = train_language_identifier(
        create_local_dataframe(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_rows=24
    )
    assert sampled_model.identify(generate_text("new", 30, "east"), 0.5)[0] == "east"


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    long_text = f"{generate_text(0, 20_000)} {generate_text(1, 200_000, 'south')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 - ½ 😀"),
        (4, long_text),
        *[(None, generate_text(2, 9, "east"))] * 2,
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, TEXT_SCHEMA),
        "score",
        "rejected",
        "lang_pred",
    )
    result_df = identify_languages(docs, model)
    assert result_df.columns == docs.columns
    assert collect_sorted_rows(result_df, "doc_id", "lang_pred", "rejected") == [
        *[(doc_id, "und", True) for doc_id in (1, 2, 3)],
        (4, "south", False),
        *[(None, "east", False)] * 2,
    ]
    assert identify_languages(create_texts_df(spark, []), model).collect() == []


def test_trains_on_zero_or_one_language(spark):
    empty_model = train_language_identifier(
        create_local_dataframe(spark, [], LABELLED_SCHEMA)
    )
    assert empty_model.identify("words", 0.5) == ("und", 0.0, False)
    monolingual_model = train_language_identifier(
        create_local_dataframe(spark, [("a", "north")], LABELLED_SCHEMA)
    )
    assert monolingual_model.identify("a a", 0.5) == ("north", 1.0, False)


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    held_out_df = (
        language_predictions(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    rows = held_out_df.collect()
    assert 200 < len(rows) < 300
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in rows]) > 0.97
    )
