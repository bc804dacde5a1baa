"""Tests for the five pipeline stages, with one injected case per stage. The secret is fake."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    apply_random_edits,
    create_texts_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillsight.llm.corpus import DOCUMENT_COLUMNS
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.scratch import materialise

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCUMENTS = {
    n: (generate_text(n, 100, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 30)
}
INJECTED_DOCUMENTS = {
    100: ("Это совсем другой язык", None),
    101: (CLEAN_DOCUMENTS[0][0], "north"),
    102: (apply_random_edits(CLEAN_DOCUMENTS[3][0], 0, 1), "north"),
    103: (
        f"{generate_text('leak', 80)} {apply_random_edits(BENCHMARK_ITEM, 0, 3)}",
        "north",
    ),
    104: (f"{generate_text('secret', 80)} token%3Dmadeup123", None),
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, text, lang, f"site{n % 4}", len(text))
        for n, (text, lang) in (CLEAN_DOCUMENTS | INJECTED_DOCUMENTS).items()
    ]
    create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = create_texts_df(spark, [BENCHMARK_ITEM], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_affects_only_its_injected_documents(spark, corpus_dir):
    docs, dropped_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialise(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_df.dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    input_df.join(docs, "doc_id", "anti"), "doc_id"
                )
            ]
        )
    assert dropped_ids == [[100], [101, 102], [103], []]

    expected_docs = CLEAN_DOCUMENTS | {
        104: (INJECTED_DOCUMENTS[104][0].replace("madeup123", "[REDACTED]"), "north")
    }
    expected = [
        (doc_id, text, lang, len(text))
        for doc_id, (text, lang) in expected_docs.items()
    ]
    assert collect_sorted_rows(docs, "doc_id", "text", "lang", "n_chars") == expected
    sampled_rows = collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "text", "lang", "n_chars"
    )
    assert set(sampled_rows) < set(expected) and 15 < len(sampled_rows) < 45


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 4, 4, None]),
        ("near_duplicates", [1, 2, 3, 4]),
        ("decontamination", [1, 2, 3, 4, 4, None]),
        ("secret_scan", [1, 2, 3, 4, 4, None]),
    ],
)
def test_handles_edge_case_rows_and_conflicting_columns(spark, corpus_dir, name, kept):
    rows = [(1, None, None, None, None), (2, "", "north", "a", 0)]
    rows += [
        (3, generate_text(3, 100_000), "north", None, None),
        (None, generate_text(5, 50), None, "a", 1),
    ]
    rows += [(4, generate_text(4, 50), "north", "a", 1)] * 2
    conflicting_columns = "rejected", "component_id", "contaminated", "redacted"
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA), *conflicting_columns
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    assert tuple(result_df.columns) == DOCUMENT_COLUMNS
    expected = {row[0]: row for row in rows}
    if name == "language_id":
        expected[None] = (None, generate_text(5, 50), "north", "a", 1)
    assert collect_sorted_rows(result_df) == [expected[doc_id] for doc_id in kept]


def test_training_mix_excludes_texts_without_words(spark, corpus_dir):
    rows = [
        (n, (None, "", "some words")[n % 3], None, None, None) for n in range(90)
    ] * 2
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA), "selected", "topic"
    )
    sampled_rows = collect_sorted_rows(
        corpus_pipeline.draw_training_mix(spark, docs, corpus_dir), "doc_id", "text"
    )
    assert {text for _, text in sampled_rows} == {"some words"} and sampled_rows[
        ::2
    ] == sampled_rows[1::2]


def test_every_stage_handles_empty_input(spark, corpus_dir):
    docs = create_local_dataframe(spark, [], DOCUMENT_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, corpus_dir))
    assert docs.collect() == []
