"""Tests that search results are consistent across execution paths."""

import math
import time
from datetime import date

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    stopping_before_commit_of,
)
from tillsight.catalogue import get_reference_sql
from tillsight.operators.matches import AttributeFilter
from tillsight.operators.vector_search import approximate_neighbours, exact_neighbours
from tillsight.plans.search import indexes, saved_searches
from tillsight.plans.search.indexes import StoredIndex, search_index_build
from tillsight.sources.corpora import FEEDBACK
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.raw import open_tables
from tillsight.streaming.search import refresh_on_schedule


@pytest.fixture(scope="module")
def indexed_dir(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("indexed"))
    for _ in range(2):
        search_index_build(spark, odd_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def crowded(spark):
    """Return queries, documents and exact cosine similarities; a third of the vectors are equal."""
    vectors = np.random.default_rng(5).normal(size=(660, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    queries = [
        (i, vector, i % 4 or None) for i, vector in enumerate(vectors[:60].tolist())
    ]
    documents = [
        (i, vector, i % 5 or None) for i, vector in enumerate(vectors[60:].tolist())
    ]
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (
        create_local_dataframe(
            spark, queries, "query_id long, vector array<float>, below long"
        ),
        create_local_dataframe(
            spark, documents, "doc_id long, vector array<float>, stars long"
        ),
        unit_vectors[:60] @ unit_vectors[60:].T,
    )


@pytest.mark.parametrize(
    "job",
    [
        saved_searches.feedback_keyword_search,
        saved_searches.feedback_vector_search,
        saved_searches.case_hybrid_search,
        saved_searches.case_search_by_segment,
    ],
)
def test_stored_index_search_matches_raw_text_search(spark, odd_dir, indexed_dir, job):
    hits_df = job(spark, odd_dir, indexed_dir)
    assert "merchants.parquet" not in "".join(hits_df.inputFiles())
    rows = hits_df.collect()
    assert rows
    assert_matches_sql(rows, odd_dir, get_reference_sql(job))


@pytest.mark.parametrize(
    "max_broadcast, step", [(60, "MapInArrow"), (59, "FlatMapCoGroupsInArrow")]
)
def test_exact_search_equals_brute_force(crowded, max_broadcast, step):
    queries_df, documents_df, similarity = crowded
    expected = []
    for query_id, scores in enumerate(similarity):
        candidate_ids = [
            i for i in range(600) if not query_id % 4 or 0 < i % 5 < query_id % 4
        ]
        top_k_ids = sorted(candidate_ids, key=lambda i: (-round(scores[i], 6), i))[:5]
        expected += [
            (query_id, i, scores[i], rank) for rank, i in enumerate(top_k_ids, start=1)
        ]
    filters = [AttributeFilter("below", "stars", "less")]
    neighbours_df = exact_neighbours(
        queries_df, documents_df, 5, 6, filters, [], max_broadcast, tile_rows=25
    )
    assert step in get_physical_plan(neighbours_df)
    assert_same_rows(neighbours_df.collect(), expected)


def test_tiling_skewed_cells_preserves_neighbours(crowded):
    queries_df, documents_df, similarity = crowded
    untiled, tiled = (
        collect_sorted_rows(
            approximate_neighbours(queries_df, documents_df, 5, tile_rows=size)
        )
        for size in (999, 20)
    )
    assert untiled == tiled
    fifth_best = np.sort(similarity)[:, -5]
    assert (
        sum(score >= fifth_best[query_id] - 1e-9 for query_id, _, score, _ in tiled)
        >= 0.9 * 300
    )


def make_comment_tables(texts: dict, segment: str = "SMB") -> dict:
    """Build merchant and feedback rows, with comment n written by merchant n on day n."""
    merchants = [
        {"merchant_id": i, "merchant_segment": segment * (i == 1)} for i in range(9)
    ]
    feedback = [
        dict(
            feedback_id=str(n),
            merchant_id=n,
            feedback_text=text,
            feedback_date=date(2025, 7, n),
        )
        for n, text in texts.items()
    ]
    return {"merchants": merchants, "merchant_feedback": feedback}


def test_bm25_matches_hand_calculated_scores(spark, tables_of):
    texts = {1: "late late payout", 2: "late", 3: "all is well, truly fine", 4: "?"}
    request = {"request_id": 1, "corpus": "FEEDBACK", "query_text": "LATE payout late"}
    data_dir = tables_of(**make_comment_tables(texts), search_requests=[request])
    # Three documents of mean length 3; "late" is in two of them and "payout" in one.
    late_idf = math.log(1 + 1.5 / 2.5)
    payout_idf = math.log(1 + 2.5 / 1.5)
    expected = [("1", late_idf * 4.4 / 3.2 + payout_idf), ("2", late_idf * 2.2 / 1.6)]
    hits_df = saved_searches.feedback_keyword_search(spark, data_dir)
    assert_same_rows(collect_sorted_rows(hits_df, "feedback_id", "score"), expected)


def test_incremental_index_refresh_matches_full_rebuild(
    spark, warehouse, tables_of, monkeypatch
):
    monkeypatch.setattr(indexes, "FOLD_EVERY", 3)
    snapshots = [
        make_comment_tables({1: "late", 2: "fine", 3: "slow", 5: "late late"}),
        make_comment_tables({1: "late", 2: "fine", 3: "quick", 4: "new"}, "Enterprise"),
        make_comment_tables({1: "late", 2: "fine", 3: "slow", 4: None}, "Enterprise"),
    ]
    first, second, third = (
        open_tables(spark, tables_of(**snapshot)) for snapshot in snapshots
    )
    index = StoredIndex(warehouse, FEEDBACK)
    rebuilt = StoredIndex(warehouse, FEEDBACK, "new_")
    streaming_query = refresh_on_schedule(index, first)
    while streaming_query.isActive and not streaming_query.lastProgress:
        time.sleep(0.1)
    streaming_query.stop()
    with stopping_before_commit_of(index.terms.name):
        index.refresh(second)
    assert collect_sorted_rows(index.search("late"), "feedback_id") == [("1",), ("5",)]
    for _ in range(2):
        index.refresh(third)
    rebuilt.rebuild(third)
    refreshed, expected = (
        collect_sorted_rows(idx.entries().drop("indexed_by"))
        for idx in (index, rebuilt)
    )
    assert refreshed == expected
    assert collect_sorted_rows(index.statistics()) == collect_sorted_rows(
        rebuilt.statistics()
    )
    assert collect_sorted_rows(index.search("late")) == collect_sorted_rows(
        rebuilt.search("late")
    )
    assert index.terms.version == 3
    assert collect_sorted_rows(index.read().documents, "doc_id", "indexed_by")[:2] == [
        ("1", 2),
        ("2", 1),
    ]
