"""Tests for pigeonhole matching against a reference edit distance implementation."""

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    TEXT_SCHEMA,
    collect_by_id,
    edit_distance,
    apply_random_edits,
    create_texts_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tillsight.llm.corpus import read_table
from tillsight.llm.decontamination import (
    ItemSegmentIndex,
    find_closest_passage,
    find_benchmark_items,
)
from tillsight.llm.jobs import benchmark_leaks
from tillsight.sources.literals import create_local_dataframe

BENCHMARK_SCHEMA = "item_id long, text string"
short_word_lists = st.lists(st.sampled_from("abc"), max_size=25)


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    distance, end = find_closest_passage(pattern, text)
    assert distance == edit_distance(pattern, text, True)
    assert distance == edit_distance(pattern, text[:end], True)


@given(
    st.lists(short_word_lists, max_size=4),
    st.lists(short_word_lists, max_size=4),
    st.integers(0, 60),
)
def test_segment_index_finds_all_matches_within_edit_threshold(
    items, word_lists, max_edit_percent
):
    index = ItemSegmentIndex(
        [(n, " ".join(item)) for n, item in enumerate(items)], max_edit_percent, 1
    )
    texts = [" ".join(words) for words in word_lists]
    for words, text, leaks in zip(word_lists, texts, index.search(texts), strict=True):
        distances = {
            n: edit_distance(item, words, True) for n, item in enumerate(items) if item
        }
        expected = {
            n: d
            for n, d in distances.items()
            if 100 * d <= max_edit_percent * len(items[n])
        }
        assert {leak[0]: leak[1] for leak in leaks} == expected
        for item_id, edits, _, start, end in leaks:
            assert edit_distance(items[item_id], text[start:end].split()) == edits


def test_benchmark_split_into_blocks_matches_brute_force(spark):
    items = [generate_text(f"item {item_id}", 30) for item_id in range(12)]
    texts = [
        f"{generate_text(n, 40)} {apply_random_edits(items[n % 12], n, n % 11)} {generate_text(-n, 9)}"
        for n in range(60)
    ]
    texts.append(" ".join(items))
    expected = [
        [
            n
            for n, item in enumerate(items)
            if edit_distance(item.split(), text.split(), True) <= 6
        ]
        for text in texts
    ]
    assert [] in expected
    docs = create_texts_df(spark, texts)
    benchmark_df = create_texts_df(spark, items, BENCHMARK_SCHEMA)
    rows_by_id = collect_by_id(
        find_benchmark_items(docs, benchmark_df, block_bytes=1000)
    )
    assert [
        [leak.item_id for leak in rows_by_id[n].leaks] for n in range(len(texts))
    ] == expected


def test_handles_edge_case_rows_items_and_conflicting_columns(spark):
    question = "Which river flows through the old town of Zürich?"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, ""),
        (4, "the"),
        (None, "no id at all"),
    ]
    variant = "😀 WHICH river\nflows, through the old town of ZÜRICH"
    long_text = f"{generate_text(0, 300_000)} {question}"
    rows = [
        (1, None),
        (2, ""),
        (3, "the end"),
        (4, f"{variant} {question}"),
        (5, long_text),
    ]
    rows += [(None, "No id at all.")] * 2
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, TEXT_SCHEMA),
        "leaks",
        "contaminated",
        "item_id",
    )
    result_df = find_benchmark_items(
        docs, create_local_dataframe(spark, items, BENCHMARK_SCHEMA)
    )
    assert result_df.columns == docs.columns
    assert collect_sorted_rows(result_df, "doc_id", "contaminated", "leaks") == [
        *[(doc_id, False, []) for doc_id in (1, 2, 3)],
        (4, True, [(1, 0, 9, 2, len(variant))]),
        (5, True, [(1, 0, 9, len(long_text) - len(question), len(long_text) - 1)]),
        *[(None, True, [(None, 0, 4, 0, 12)])] * 2,
    ]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    docs = create_texts_df(spark, ["a b c d e"])
    empty_df = create_texts_df(spark, [])
    result_df = find_benchmark_items(docs, create_texts_df(spark, [], BENCHMARK_SCHEMA))
    assert collect_sorted_rows(result_df, "contaminated") == [
        (False,)
    ] and "Exchange" not in get_physical_plan(result_df)
    assert (
        find_benchmark_items(
            empty_df, create_texts_df(spark, ["a b c d e"], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    documents = read_table(spark, sample_dir, "documents").collect()
    exact_match_ids = {
        row.doc_id for row in documents if any(item in row.text for item in items)
    }
    flagged = collect_by_id(benchmark_leaks(spark, sample_dir).filter("contaminated"))
    assert exact_match_ids and all(
        flagged[doc_id].word_edits == 0 for doc_id in exact_match_ids
    )
    assert len(flagged) < 2 * len(exact_match_ids)
