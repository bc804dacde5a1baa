"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    TEXT_SCHEMA,
    assert_job_matches_sql,
    apply_random_edits,
    create_texts_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillsight.llm import corpus, jaccard_join, signature_tree
from tillsight.llm.components import find_connected_components
from tillsight.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    link_documents,
)
from tillsight.llm.jobs import near_duplicate_groups
from tillsight.llm.signature_tree import (
    SignatureTree,
    build_shared_token_bitmaps,
    find_similar_pairs,
)
from tillsight.sources.literals import create_local_dataframe


def shingles(text, shingle_size):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_pairs(token_sets, threshold_percent):
    return {
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(enumerate(token_sets), 2)
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    }


def brute_force_link_documents(texts, similarity=SimilarityConfig()):
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    edges, component_ids = brute_force_pairs(shingle_sets, similarity.percent), list(
        range(len(texts))
    )
    for left_id, right_id in edges:
        min_id, max_id = sorted((component_ids[left_id], component_ids[right_id]))
        component_ids = [
            min_id if label == max_id else label for label in component_ids
        ]
    return [
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]


def build_signature_trees(token_sets, *index_groups):
    sizes = np.array([len(tokens) for tokens in token_sets])
    bitmaps = build_shared_token_bitmaps(
        np.array([token for tokens in token_sets for token in tokens]), sizes
    )
    return [
        SignatureTree(bitmaps, sizes, np.array(indices)) for indices in index_groups
    ]


def collect_similar_pairs(left, right, threshold_percent):
    batches = find_similar_pairs(left, right, threshold_percent)
    return [tuple(sorted(pair)) for batch in batches for pair in zip(*batch)]


@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=70),
    st.sampled_from([30, 75, 100]),
)
def test_tree_traversal_finds_each_similar_pair_once(token_sets, threshold_percent):
    split_index = len(token_sets) // 5 + 1
    left, right = build_signature_trees(
        token_sets, range(split_index), range(split_index, len(token_sets))
    )
    tree_pairs = ((left, left), (left, right), (right, right))
    actual = [
        pair
        for trees in tree_pairs
        for pair in collect_similar_pairs(*trees, threshold_percent)
    ]
    assert sorted(actual) == sorted(brute_force_pairs(token_sets, threshold_percent))


def test_tree_traversal_prunes_most_pairs(monkeypatch):
    token_sets = [
        set(range(cluster * 40, cluster * 40 + 40))
        for _ in range(4)
        for cluster in range(100)
    ]
    comparison_counts = []
    original_common_bits = signature_tree.common_bits

    def spy_common_bits(left, left_indices, right, right_indices):
        comparison_counts.append(len(left_indices))
        return original_common_bits(left, left_indices, right, right_indices)

    monkeypatch.setattr(signature_tree, "common_bits", spy_common_bits)
    (tree,) = build_signature_trees(token_sets, range(len(token_sets)))
    assert len(collect_similar_pairs(tree, tree, 75)) == 600
    assert sum(comparison_counts) < 0.05 * len(token_sets) ** 2 / 2


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(words=2, percent=50)]
)
def test_clusters_spanning_shards_match_brute_force(
    cluster_like, monkeypatch, similarity
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 0)
    passage = generate_text("passage", 80)
    texts = [
        apply_random_edits(generate_text("hot", 120), seed, seed % 7)
        for seed in range(100)
    ]
    texts += [
        apply_random_edits(generate_text(seed // 4, 30 + seed // 4 * 9), seed, seed % 4)
        for seed in range(80)
    ]
    texts += [f"{passage} {generate_text(seed, seed % 40)}" for seed in range(60)]
    texts += [
        " ".join(generate_text("chain", 400).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    random.Random(0).shuffle(texts)
    result_df = link_documents(
        create_texts_df(cluster_like, texts), similarity, shard_shingles=4000
    )
    assert collect_sorted_rows(result_df) == brute_force_link_documents(
        texts, similarity
    )


@pytest.mark.parametrize("broadcast_rows", [0, corpus.BROADCAST_ROWS])
def test_pages_sharing_a_template_are_compared_once(
    cluster_like, monkeypatch, broadcast_rows
):
    input_counts = []
    original_tiles = jaccard_join._tiles

    def spy_tiles(sets_df, shard_shingles):
        input_counts.append(sets_df.count())
        return original_tiles(sets_df, shard_shingles)

    def generate_pages(name, num_pages, num_unique_words):
        suffixes = (
            [f"{name}{page}x{word}" for word in range(num_unique_words)]
            for page in range(num_pages)
        )
        return [" ".join([generate_text(name, 44), *suffix]) for suffix in suffixes]

    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    clique = generate_pages("clique", 300, 2)
    star = generate_pages("star", 50, 10)
    isolated = generate_pages("apart", 50, 10)
    texts = [
        *clique,
        *clique[:7],
        *star,
        *star[:3],
        generate_text("star", 44),
        *isolated,
        *isolated[:2],
    ]
    random.Random(0).shuffle(texts)
    assert collect_sorted_rows(
        link_documents(create_texts_df(cluster_like, texts))
    ) == brute_force_link_documents(texts)
    assert input_counts == [4]


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    long_text = generate_text("long", 200_000)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "One two",
        "one\vTWO ",
        "one two three",
        "É",
        "é",
        "a b",
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "b c d e f g h i j",
        "x " * 50,
        "x x x x x",
    ]
    texts += [long_text, f"{long_text} end"]
    docs = with_conflicting_columns(
        create_texts_df(spark, texts), "id", "size", "component_id", "digest"
    )
    expected = brute_force_link_documents(texts)
    assert expected[11] == (11, 4, 10, 1)
    assert collect_sorted_rows(link_documents(docs)) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [(5, "a b"), (5, "a b"), (3, "A b"), (7, None), (8, None)]
    rows += [(9, "c"), (9, "c"), (None, "d")]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, TEXT_SCHEMA), "component_id", "greatest"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (3, "A b"),
        (7, None),
        (8, None),
        (9, "c"),
    ]


def test_empty_input_produces_no_groups(spark):
    assert link_documents(create_texts_df(spark, [])).collect() == []


def test_long_path_forms_one_connected_component(spark):
    ids = random.Random(1).sample(range(-50, 150), 200)
    edges_df = create_local_dataframe(
        spark, [*zip(ids, ids[1:]), (500, 501), (600, 600)], "a long, b long"
    )
    expected = dict.fromkeys(ids, -50) | {500: 500, 501: 500}
    assert dict(collect_sorted_rows(find_connected_components(edges_df))) == expected


def test_job_matches_reference_sql(spark, sample_dir):
    assert_job_matches_sql(spark, near_duplicate_groups, sample_dir, "documents")
