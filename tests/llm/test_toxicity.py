"""Tests for fuzzy matching, context scoring and model training. The insults are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    TEXT_SCHEMA,
    edit_distance,
    apply_random_edits,
    create_texts_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillsight.llm.corpus import read_table
from tillsight.llm.jobs import toxicity_scores
from tillsight.llm.lexicon_trie import NO_TERM, LexiconTrie, allowed_edits
from tillsight.llm.tokens import words
from tillsight.llm.toxicity import ToxicityModel, score_toxicity
from tillsight.llm.toxicity_training import train_toxicity_model
from tillsight.sources.literals import create_local_dataframe

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ("idiot", "moron", "worthless", "pathetic")
LEXICON_MODEL = ToxicityModel.from_terms(dict.fromkeys(INSULTS, 1.0))


def score_of(text, model=LEXICON_MODEL):
    return next(model.score([text]))[0]


@given(
    st.lists(st.text("abé", min_size=1, max_size=10), max_size=12, unique=True),
    st.lists(st.text("abéz", min_size=1, max_size=12), max_size=30),
)
def test_trie_lookup_matches_brute_force_edit_distance(terms, queries):
    queries += [f"{term[1:]}a" for term in terms] + [
        f"z{term[:3]}{term[4:]}" for term in terms
    ]
    tokens = words(queries)
    matches = LexiconTrie(terms).closest(
        tokens.codes, tokens.starts, tokens.ends - tokens.starts
    )
    for word, term_id, edits in zip(queries, *matches, strict=True):
        distances = [(edit_distance(word, term), i) for i, term in enumerate(terms)]
        candidates = [
            pair for pair in distances if pair[0] <= allowed_edits(terms[pair[1]])
        ]
        assert (edits, term_id) == min(candidates) if candidates else term_id == NO_TERM


@pytest.mark.parametrize(
    "word", ["IDIOT", "idiiot", "1d10t", "m*ron", "wrthles", "p@thetic$$$"]
)
def test_detects_misspelt_and_obfuscated_insults(word):
    assert score_of(f"what a {word} thing") > 0.5 > score_of("what a lovely thing")


def test_quoted_insults_score_lower_than_direct_insults():
    direct, unquoted, quoted, reported = map(
        score_of,
        [
            "you are an idiot",
            "he is an idiot",
            'he is an "idiot"',
            "she called him “idiot”",
        ],
    )
    assert direct > unquoted > 0.5 > quoted > reported
    assert (
        score_of('a "thing" then idiot "more"')
        > 0.5
        > score_of("> you idiot\nplease stop")
    )


@pytest.mark.parametrize("marks", ['""', "“”", "„“", "«»", "‘’", "''"])
def test_detects_long_and_multiline_quotations(marks):
    def count_mentions(text):
        return next(LEXICON_MODEL.score([text]))[3]

    (left, right), filler = marks, "and so on " * 100
    assert count_mentions(f"{left}{filler}idiot{right}") == 1
    assert count_mentions(f"{left}it's, it’s\nan idiot{right}") == 1
    assert count_mentions(f"{left}{filler}end{right} idiot {left}more{right}") == 0
    assert count_mentions(f"{left}never closed\n\nidiot {left}more{right}") == 0
    assert count_mentions(f"{left}open idiot {filler}") == 0


def test_ignores_unmatched_quotation_marks():
    texts = [
        'a 5" nail, idiot, "more"',
        "the '90s, idiot, the boys' turn",
        "« " * 10**5 + "idiot",
    ]
    assert [row[3] for row in LEXICON_MODEL.score(texts)] == [0, 0, 0]


def test_context_does_not_leak_between_texts():
    batch_scores = [
        row[0] for row in LEXICON_MODEL.score(['she said "', "idiot", '" you'])
    ]
    assert batch_scores[1] == score_of("idiot")


def test_training_learns_insults_and_ignores_benign_words_in_near_duplicates(spark):
    def generate_toxic_text(seed):
        return f"{generate_text(seed, 200)} {' '.join(random.Random(seed).choices(INSULTS, k=4))}"

    texts = [
        *map(generate_toxic_text, range(60)),
        *(
            apply_random_edits(generate_toxic_text("copied"), seed, 2)
            for seed in range(12)
        ),
    ]
    labels_df = create_texts_df(spark, [1] * len(texts) + [0] * 300, LABEL_SCHEMA)
    texts += [generate_text(seed, 200) for seed in range(1000, 1300)]
    model = train_toxicity_model(create_texts_df(spark, texts), labels_df)
    assert set(INSULTS) <= set(model.terms) and len(model.terms) < 10
    assert (
        score_of(f"{generate_text('new', 100)} idoit morron pathettic wortless", model)
        > 0.5
    )
    assert score_of(generate_text("copied", 200), model) < 0.1


def test_benign_candidates_do_not_evict_lexicon_terms(spark):
    benign_text = " ".join(f"plain{a}{b}" for a in "abcdefghij" for b in "abcdefghij")
    toxic_texts = [f"{benign_text} {'x' * n}" for n in range(12)]
    toxic_texts += [f"{insult} {'y' * n}" for insult in INSULTS[:2] for n in range(8)]
    documents_df = create_texts_df(
        spark, [*toxic_texts, *(generate_text(seed, 20) for seed in range(200))]
    )
    labels_df = create_texts_df(spark, [1] * len(toxic_texts) + [0] * 200, LABEL_SCHEMA)
    assert (
        train_toxicity_model(documents_df, labels_df, max_terms=2).terms == INSULTS[:2]
    )
    with pytest.raises(ValueError, match="has 2 terms"):
        train_toxicity_model(documents_df, labels_df, max_terms=1)


def test_handles_edge_case_rows_labels_and_conflicting_columns(spark):
    long_text = f"{generate_text(0, 300_000)} moron"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        *[(4, "moron idiot")] * 2,
        (None, "'idiiot'"),
    ]
    documents_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, TEXT_SCHEMA), "score", "toxic", "id", "vote"
    )
    label_rows = [(1, 0), (2, None), (3, 0), (4, 1), (4, 1), (None, 1), (99, 1)]
    labels_df = with_conflicting_columns(
        create_local_dataframe(spark, label_rows, LABEL_SCHEMA), "text"
    )
    model = train_toxicity_model(
        documents_df, labels_df, known_terms={"Idiot": 1, "moron": 1}
    )
    columns = "doc_id", "n_hits", "n_misspelt", "n_mentioned", "strongest_term"
    scored_df = score_toxicity(documents_df, model)
    assert collect_sorted_rows(scored_df, *columns) == [
        *[(doc_id, 0, 0, 0, None) for doc_id in (1, 2)],
        (3, 1, 0, 0, "moron"),
        *[(4, 2, 0, 0, "moron")] * 2,
        (None, 1, 1, 1, "idiot"),
    ]
    assert collect_sorted_rows(scored_df.filter("score >= 0.5"), "doc_id") == [
        (4,),
        (4,),
    ]


def test_empty_tables(spark):
    empty_df = create_texts_df(spark, [])
    model = train_toxicity_model(empty_df, create_texts_df(spark, [], LABEL_SCHEMA))
    assert (
        score_toxicity(empty_df, model).collect() == []
        and 0 < score_of("idiot", model) < 0.5
    )


def test_job_has_high_precision_and_recall_on_held_out_labels(spark, large_dir):
    labels_df = read_table(spark, large_dir, "labels")
    held_out_df = (
        toxicity_scores(spark, large_dir).filter("held_out").join(labels_df, "doc_id")
    )
    predicted, toxic = np.array(
        collect_sorted_rows(held_out_df, "predicted", "toxic")
    ).T
    assert predicted[toxic == 1].mean() > 0.9 and toxic[predicted == 1].mean() > 0.95
