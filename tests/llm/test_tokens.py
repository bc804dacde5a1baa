"""Tests for tokenisation and the utilities shared by all text operators."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, create_map, greatest, lit, unhex, when

from tests.llm.corpora import TEXT_SCHEMA, create_texts_df
from tests.support import get_physical_plan, collect_sorted_rows
from tillsight.llm import corpus
from tillsight.llm.tasks import iter_text_slices, with_text_columns
from tillsight.llm.tokens import words, tokenise_with_symbols
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.scratch import materialise


def get_token_strings(tokens, texts):
    spans = zip(texts, tokens.origins, tokens.offsets, tokens.offsets[1:])
    return [
        [
            text[tokens.starts[i] - origin : tokens.ends[i] - origin]
            for i in range(start, end)
        ]
        for text, origin, start, end in spans
    ]


def test_token_offsets_locate_words_symbols_and_ideographs():
    texts = ["Élan,  vital!! 42", "", "😀漢字 a b"]
    assert get_token_strings(words(texts), texts) == [
        ["Élan", "vital", "42"],
        [],
        ["漢", "字", "a", "b"],
    ]
    assert get_token_strings(tokenise_with_symbols(texts), texts)[0] == [
        "Élan",
        ",",
        "vital",
        "!!",
        "42",
    ]


@given(st.lists(st.text("abAÉé ,", max_size=30), max_size=5))
def test_hashes_match_iff_words_match_ignoring_case(texts):
    tokens = words(texts)
    lowercased = [
        word.lower()
        for doc_words in get_token_strings(tokens, texts)
        for word in doc_words
    ]
    pairs = set(zip(lowercased, tokens.hashes.tolist()))
    assert len(pairs) == len(set(lowercased)) == len(set(tokens.hashes.tolist()))


def test_slices_preserve_whole_texts_and_order():
    texts = ["a" * size for size in (0, 3, 50, 1, 0, 9, 9)]
    slices = list(iter_text_slices(pa.array(texts), 10))
    assert len(slices) > 1 and all(
        texts[row_slice] == batch for row_slice, batch in slices
    )
    assert [text for _, batch in slices for text in batch] == texts


def test_filter_on_result_does_not_evaluate_udf_twice(spark):
    def get_lengths(texts):
        return [(len(text),) for text in texts]

    invalid_utf8 = when(col("doc_id") == 0, unhex(lit("41ff")).cast("string"))
    df = create_texts_df(spark, ["", None, "abc"]).withColumn(
        "text", coalesce(invalid_utf8, "text")
    )
    result_df = with_text_columns(df, "text", "size long", get_lengths).filter(
        "size > 0"
    )
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert collect_sorted_rows(result_df, "doc_id", "size") == [(0, 2), (2, 3)]


def test_lookup_above_row_threshold_is_not_broadcast(cluster_like, monkeypatch):
    df = cluster_like.range(3000).withColumn("key", greatest(col("id") - 2000, lit(0)))
    lookup_df = materialise(
        cluster_like.range(500).select(col("id").alias("key"), lit(1))
    )
    broadcast_join_df = corpus.attach(df, lookup_df, "key", "left", spread_by="id")
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 100)
    shuffle_join_df = corpus.attach(df, lookup_df, "key", "left", spread_by="id")
    assert "Broadcast" in get_physical_plan(
        broadcast_join_df
    ) and "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert collect_sorted_rows(shuffle_join_df) == collect_sorted_rows(
        broadcast_join_df
    )


def test_deduplicate_by_id_keeps_max_row(spark):
    df = create_local_dataframe(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")], TEXT_SCHEMA
    )
    assert collect_sorted_rows(corpus.deduplicate_by_id(df, "doc_id")) == [
        (1, "b"),
        (2, None),
    ]
    with_map_df = df.dropna().withColumn("more", create_map("text", "text"))
    assert collect_sorted_rows(
        corpus.deduplicate_by_id(with_map_df, "doc_id"), "text"
    ) == [("b",)]
