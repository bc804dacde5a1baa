"""Tests for the Voronoi join, compared with brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    assert_job_matches_sql,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillsight.llm.jobs import nearest_embeddings
from tillsight.llm.voronoi_join import (
    partition_into_blocks,
    quantise_vector,
    top_inner_products,
)
from tillsight.sources.literals import create_local_dataframe

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_knn(queries: dict, data: dict, k: int):
    def get_top_k(query_id, query):
        scores = {
            n: sum(x * y for x, y in zip(query, data[n])) for n in data if n != query_id
        }
        return sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:k]

    return [
        (query_id, rank, *neighbour)
        for query_id, query in sorted(queries.items())
        for rank, neighbour in enumerate(get_top_k(query_id, query), 1)
    ]


def clustered(count=1500):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 8))
    points = centres[rng.integers(12, size=count)] + rng.normal(0, 0.03, (count, 8))
    return (
        (10_000 * points / np.linalg.norm(points, axis=1, keepdims=True))
        .astype(int)
        .tolist()
    )


def uneven(count=900):
    """Generate low-cardinality vectors with widely varying norms, a third of them identical."""
    rng = np.random.default_rng(1)
    points = rng.integers(-2, 3, (count, 3)) * rng.choice([1, 1, 5, 40], (count, 1))
    points[::3] = [80, 80, 0]
    return points.tolist()


@pytest.mark.parametrize(
    "vectors", [clustered(), uneven()], ids=["clustered", "uneven"]
)
def test_matches_brute_force_with_small_blocks(spark, vectors):
    df = create_texts_df(spark, vectors, VECTOR_SCHEMA)
    result_df = top_inner_products(df.filter("vec_id % 5 = 0"), df, 5, block_rows=50)
    vectors_by_id = dict(enumerate(vectors))
    assert collect_sorted_rows(result_df) == brute_force_knn(
        {n: vectors_by_id[n] for n in vectors_by_id if n % 5 == 0}, vectors_by_id, 5
    )


def test_clustered_vectors_are_replicated_to_few_groups(spark):
    df = create_texts_df(spark, clustered(), "id long, vector array<long>")
    queries_df, candidates_df = partition_into_blocks(
        df, df, 6, max_pivots=100, block_rows=150
    )
    group_count = queries_df.select("group").distinct().count()
    assert group_count >= 10 and candidates_df.count() < group_count * 1500 / 3


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid = {
        1: [1, 2],
        2: [],
        3: [0, 0],
        4: [5],
        5: [-1, 1, 9],
        6: [2**31 + 1],
        7: [2**31 + 3, 1],
    }
    rows = [
        *valid.items(),
        (1, [1, 2]),
        (4, [3]),
        (8, None),
        (9, [1, None]),
        (None, [7, 7]),
    ]
    df = with_conflicting_columns(
        create_local_dataframe(spark, rows, VECTOR_SCHEMA),
        "id",
        "vector",
        "score",
        "rank",
    )
    assert collect_sorted_rows(top_inner_products(df, df, 9)) == brute_force_knn(
        valid, valid, 9
    )
    assert top_inner_products(df.limit(0), df, 3).collect() == []
    assert top_inner_products(df, df.limit(0), 3).collect() == []


def test_quantisation_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [], [math.nan], [1.0, -math.inf], [None], None]
    df = create_texts_df(spark, vectors, "vec_id long, embedding array<float>")
    actual = df.orderBy("vec_id").select(quantise_vector(col("embedding"))).collect()
    assert [row[0] for row in actual] == [[128, -1], [], None, None, None, None]
    with pytest.raises(TypeError, match="integers"):
        top_inner_products(df, df, 1)


def test_job_matches_reference_sql(spark, large_dir):
    assert_job_matches_sql(spark, nearest_embeddings, large_dir, "embeddings")
