"""Masked language model tests: normalised probabilities and bidirectional held-out prediction."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import udf

from tests.llm.corpora import (
    TEXT_SCHEMA,
    collect_by_id,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, watching_writes
from tillsight.llm.corpus import read_table
from tillsight.llm.jobs import pseudo_likelihood_scores
from tillsight.llm.pseudo_likelihood import (
    _count_tokens,
    score_pseudo_likelihood,
    train_masked_model,
)
from tillsight.llm.tokens import tokenise_with_symbols
from tillsight.llm.window_network import PADDING_TOKEN, VOCABULARY_SIZE, WindowNetwork
from tillsight.sources.literals import create_local_dataframe


def phrases(seed, count=30):
    """Generate word pairs in which each word uniquely determines the other."""
    return " ".join(
        f"open{n} close{n}" for n in random.Random(seed).choices(range(20), k=count)
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(create_texts_df(spark, map(phrases, range(2000))))


def test_token_probabilities_sum_to_one(model):
    sequence = np.tile([3, 7, 0, 9, 4], VOCABULARY_SIZE)
    positions = np.arange(VOCABULARY_SIZE) * 5 + 2
    sequence[positions] = np.arange(VOCABULARY_SIZE)
    assert np.exp(
        model.network.log_probabilities(sequence, positions)
    ).sum() == pytest.approx(1, abs=1e-4)


def test_predictions_use_left_and_right_context(model):
    sequence, positions, _ = model.encode([phrases("held out", 200)])
    probabilities = np.exp(model.network.log_probabilities(sequence, positions))
    assert probabilities[0::2].mean() > 0.8 and probabilities[1::2].mean() > 0.8


def test_untrained_model_predicts_unigram_frequencies(spark):
    unigram_model = train_masked_model(
        create_texts_df(spark, ["a a a b", "A, b"]), epochs=0
    )
    ((count, score),) = unigram_model.score(["a b unseen"])
    assert (count, score) == (
        3,
        pytest.approx(math.log(4 / 8 * 2 / 8 * 1 / 8), abs=1e-4),
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_rare_tokens_are_scored_by_their_own_counts(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("tillsight.llm.corpus.BROADCAST_ROWS", broadcast_rows)
    common_text = " ".join(f"word{n}" for n in range(VOCABULARY_SIZE - 1))
    corpus_df = create_texts_df(spark, [*[common_text] * 11, "seldom " * 10, "once"])
    unigram_model = train_masked_model(corpus_df, epochs=0)
    counts_by_text = {
        "seldom": [10],
        "once": [1],
        "": [],
        "seldom word7 unseen seldom": [10, 11, 1, 10],
    }
    rows_by_text = collect_by_id(
        score_pseudo_likelihood(create_texts_df(spark, counts_by_text), unigram_model),
        "text",
    )
    total = 11 * (VOCABULARY_SIZE - 1) + 10 + 1 + 1
    for text, counts in counts_by_text.items():
        expected = sum(math.log(count / total) for count in counts)
        assert rows_by_text[text].pseudo_log_likelihood == pytest.approx(
            expected, abs=1e-4
        )


@pytest.mark.parametrize("broadcast_rows, left", [(0, 17), (1, 7), (2, 7), (3, 1)])
def test_stores_only_rare_tokens_beyond_broadcast_limit(
    spark, monkeypatch, broadcast_rows, left
):
    monkeypatch.setattr("tillsight.llm.corpus.BROADCAST_ROWS", broadcast_rows)
    common_text = " ".join(f"word{n}" for n in range(VOCABULARY_SIZE - 1))
    rare_counts = {"seldom": 10, "hardly": 3, "barely": 3, "once": 1}
    text = "".join(f"{word} " * count for word, count in rare_counts.items())
    unigram_model = train_masked_model(
        create_texts_df(spark, [*[common_text] * 11, text]), epochs=0
    )
    stored_counts = []

    def record_token_counts(df):
        array_columns = [name for name, dtype in df.dtypes if dtype == "array<bigint>"]
        stored_counts.extend(len(df.first()[name]) for name in array_columns)

    with watching_writes(record_token_counts):
        ((_, score),) = unigram_model.score([text])
    total = 11 * (VOCABULARY_SIZE - 1) + 17 + 1
    assert score == pytest.approx(
        sum(n * math.log(n / total) for n in rare_counts.values()), abs=1e-4
    )
    assert stored_counts == [left]


def test_rare_token_arrays_are_not_shuffled_with_rows(spark, monkeypatch, model):
    monkeypatch.setattr("tillsight.llm.corpus.BROADCAST_BYTES", -1)
    assert "rare_" not in get_physical_plan(
        score_pseudo_likelihood(create_texts_df(spark, ["odd"]), model)
    )


def test_each_epoch_masks_every_token_in_large_corpus(spark, monkeypatch):
    target_counts = []

    def count_targets(_, replicas_df):
        target_counts.append(
            sum(row.masked for row in replicas_df.filter("block = 0").collect())
        )

    monkeypatch.setattr("tillsight.llm.pseudo_likelihood._average_into", count_targets)
    train_masked_model(
        create_texts_df(spark, [phrases(seed, 500) for seed in range(600)]), epochs=2
    )
    assert target_counts == [600_000] * 2


def test_shuffled_and_out_of_vocabulary_texts_have_higher_perplexity(spark, model):
    fluent = phrases("new")
    shuffled = " ".join(random.Random(0).sample(fluent.split(), 60))
    docs = create_texts_df(spark, [fluent, shuffled, "so odd " * 30])
    rows_by_id = collect_by_id(score_pseudo_likelihood(docs, model))
    assert (
        10 * rows_by_id[0].pseudo_perplexity
        < rows_by_id[1].pseudo_perplexity
        < rows_by_id[2].pseudo_perplexity
    )
    ((_, standalone_score),) = model.score([shuffled])
    assert rows_by_id[1].pseudo_log_likelihood == pytest.approx(
        standalone_score, rel=1e-4
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, " "),
        (3, phrases(0, 150_000)),
        *[(None, "open1 close1!")] * 2,
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, TEXT_SCHEMA), "n_tokens", "token", "block"
    )
    result_df = score_pseudo_likelihood(docs, train_masked_model(docs, epochs=1))
    columns = "doc_id", "n_tokens", "pseudo_log_likelihood", "pseudo_perplexity"
    null_row, blank_row, long_row, duplicate_a, duplicate_b = collect_sorted_rows(
        result_df, *columns
    )
    assert (null_row, blank_row) == ((1, 0, 0.0, None), (2, 0, 0.0, None))
    assert long_row[1] == 300_000 and long_row[3] < 2
    assert duplicate_a[1] == 3 and duplicate_a[1:] == pytest.approx(duplicate_b[1:])


def test_handles_empty_input(spark):
    empty_df = create_texts_df(spark, [])
    assert (
        score_pseudo_likelihood(empty_df, train_masked_model(empty_df)).collect() == []
    )


def test_job_scores_every_document(spark, small_dir):
    rows_by_id = collect_by_id(pseudo_likelihood_scores(spark, small_dir))
    assert len(rows_by_id) == read_table(spark, small_dir, "documents").count()
    assert all(1 < row.pseudo_perplexity < math.inf for row in rows_by_id.values())


def test_job_does_not_materialise_text_column(spark, tmp_path):
    create_texts_df(spark, ["a b", "b c"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    written_columns = set()
    with watching_writes(lambda df: written_columns.update(df.columns)):
        assert collect_sorted_rows(
            pseudo_likelihood_scores(spark, str(tmp_path)), "n_tokens"
        ) == [(2,), (2,)]
    assert "n_tokens" in written_columns and "text" not in written_columns


def test_gradients_match_finite_differences():
    network = WindowNetwork(np.ones(VOCABULARY_SIZE), reach=2, seed=0)
    sequence, positions = network.lay_out(
        np.array([5, 1061, 5, 5, 37, 1061, 9]), np.array([4, 3])
    )
    initial_params = (
        np.random.default_rng(0)
        .normal(0, 0.2, len(network.parameters))
        .astype(np.float32)
    )
    network.parameters[:], squared_gradients = initial_params, np.zeros_like(
        initial_params
    )
    network.learn(sequence, positions, squared_gradients)
    gradients = np.sign(network.parameters - initial_params) * np.sqrt(
        squared_gradients
    )

    def compute_log_likelihood(index, delta):
        network.parameters[:] = initial_params
        network.parameters[index] += delta
        return network.log_probabilities(sequence, positions).sum()

    for index in np.flatnonzero(squared_gradients)[::23]:
        numerical_gradient = (
            compute_log_likelihood(index, 0.01) - compute_log_likelihood(index, -0.01)
        ) / 0.02
        assert gradients[index] == pytest.approx(numerical_gradient, abs=2e-3)


def test_single_training_call_matches_sequential_minibatches():
    single_call_network, batched_network = (
        WindowNetwork(np.ones(VOCABULARY_SIZE), reach=2, seed=0) for _ in range(2)
    )
    tokens = np.random.default_rng(0).zipf(1.2, 9000) % VOCABULARY_SIZE
    sequence, positions = single_call_network.lay_out(tokens, np.array([5000, 4000]))
    single_call_network.learn(
        sequence, positions, np.zeros_like(single_call_network.parameters)
    )
    squared_gradients = np.zeros_like(batched_network.parameters)
    for start in range(0, len(positions), 512):
        batched_network.learn(
            sequence, positions[start : start + 512], squared_gradients
        )
    assert np.array_equal(single_call_network.parameters, batched_network.parameters)


def test_prediction_does_not_copy_weight_matrices():
    network = WindowNetwork(np.ones(VOCABULARY_SIZE), reach=2, seed=0)
    sequence, positions = network.lay_out(np.array([5, 1061]), np.array([2]))
    tracemalloc.start()
    try:
        network.log_probabilities(sequence, positions)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2**15


def test_padded_sequence_stores_token_ids_in_two_bytes():
    network = WindowNetwork(np.ones(VOCABULARY_SIZE), reach=1, seed=0)
    sequence, _ = network.lay_out(np.array([0, VOCABULARY_SIZE - 1]), np.array([2]))
    assert (
        sequence.tolist() == [PADDING_TOKEN, 0, VOCABULARY_SIZE - 1, PADDING_TOKEN]
        and sequence.itemsize == 2
    )


def test_token_counting_is_exact_with_bounded_memory():
    texts = ["", *(phrases(seed, 100) for seed in range(1001)), " "]
    batch = pa.record_batch({"text": texts})
    tracemalloc.start()
    try:
        (counts_batch,) = _count_tokens([batch])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = Counter(tokenise_with_symbols(texts).hashes.view(np.int64).tolist())
    assert dict(zip(*counts_batch.to_pydict().values())) == expected
    assert peak_bytes < 10 * batch.nbytes


def test_additional_epochs_do_not_rescan_texts(spark):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    train_masked_model(
        create_texts_df(spark, map(phrases, range(10))).withColumn(
            "text", count_reads("text")
        )
    )
    assert read_count.value == 2 * 10


def test_training_leaves_nothing_cached(spark):
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persistent_rdds())
    train_masked_model(create_texts_df(spark, ["a b", "b c"]), epochs=1)
    assert set(get_persistent_rdds()) <= initial_rdd_ids


def test_training_on_cached_token_ids_matches_training_on_texts(spark):
    texts = ["", *map(phrases, range(20)), " ", "alone"]
    docs = create_texts_df(spark, texts).coalesce(1)
    reference_model = train_masked_model(docs, epochs=0)
    network, (sequence, positions, _) = reference_model.network, reference_model.encode(
        texts
    )
    for epoch in range(2):
        shuffled_positions = np.random.default_rng((0, epoch, 0)).permutation(positions)
        network.learn(sequence, shuffled_positions, np.zeros_like(network.parameters))
    trained_network = train_masked_model(docs, epochs=2).network
    np.testing.assert_allclose(
        trained_network.parameters, network.parameters, atol=1e-5
    )


@pytest.mark.parametrize("reach, spread", [(1, 0.01), (2, 0.3), (3, 0.7)])
def test_predictions_match_reference_tanh_layer(reach, spread):
    network = WindowNetwork(np.ones(VOCABULARY_SIZE), reach, seed=0)
    rng = np.random.default_rng(0)
    network.parameters[:] = rng.normal(0, spread, len(network.parameters))
    sequence, positions = network.lay_out(
        rng.integers(VOCABULARY_SIZE, size=600), np.array([599, 1])
    )
    split_indices = np.cumsum(
        [(PADDING_TOKEN + 1) * 16, 2 * reach * 16 * 32, 1057 * 32]
    )
    embeddings, hidden_weights, node_biases, output_weights = np.split(
        network.parameters.astype(float), split_indices
    )
    expected = np.zeros(len(positions))
    for i, position in enumerate(positions):
        token = int(sequence[position])
        context = np.delete(sequence[position - reach :], reach)[: 2 * reach]
        projection = embeddings.reshape(-1, 16)[
            context
        ].ravel() @ hidden_weights.reshape(-1, 32)
        for level, node in enumerate([0, 1 + token % 32, 33 + token % 1024]):
            hidden = np.tanh(projection + node_biases.reshape(-1, 32)[node])
            exp_logits = np.exp(hidden @ output_weights.reshape(3, 32, 32)[level])
            expected[i] += math.log(
                exp_logits[token // 32**level % 32] / exp_logits.sum()
            )
    np.testing.assert_allclose(
        network.log_probabilities(sequence, positions), expected, atol=1e-4
    )
