"""Pseudo-log-likelihood document scoring with a masked language model (Salazar et al., 2020).

The model is trained on the corpus itself. Spark counts all tokens to build the vocabulary. In each
epoch, every task trains a replica of the network on its own partition, and the replicas are
averaged through a shuffle into one network of about 3 MB. The first epoch caches the token IDs on
executor disks for later epochs, at two bytes per token.

The network predicts frequent tokens individually and all others as a single rare class. Rare token
counts are kept in a table that grows with the corpus and gives each token's probability within
that class. The most frequent rare tokens, up to a fixed limit, are broadcast; the rest are joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    try_divide,
    zeroifnull,
)

from tillsight.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from tillsight.llm.corpus import attach, materialise_and_release, split_hot_keys
from tillsight.llm.tasks import (
    BroadcastModel,
    sanitise_utf8,
    iter_text_slices,
    with_text_columns,
)
from tillsight.llm.tokens import Tokens, tokenise_with_symbols
from tillsight.llm.window_network import (
    VOCABULARY_SIZE,
    WindowNetwork,
    decode_token_sequence,
)
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.scratch import materialise
from tillsight.sources.sizing import repartition_for_parallelism

RARE_TOKEN_ID = 0

_SHUFFLE_BUFFER_BYTES = 2**21
_CHUNKS_PER_SLICE = 16
_PARAMETERS_PER_BLOCK = 512
_TASKS_PER_GROUP = 256
_BLOCKS_SCHEMA = "block long, task_group long, masked long, total array<float>"


@dataclass
class RareTokenDistribution:
    """Log-probabilities of ``tokens`` within the rare class, then a fallback for a count of 1."""

    tokens: pd.Index
    log_shares: np.ndarray


@dataclass
class TokenPredictor:
    """A network over the most frequent tokens; all other tokens map to ``RARE_TOKEN_ID``."""

    vocabulary: pd.Index
    network: WindowNetwork

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, Tokens]:
        """Return the texts as one token ID sequence, the token positions in it, and the tokens."""
        tokens = tokenise_with_symbols(texts)
        return *self.lay_out(tokens.hashes.view(np.int64), tokens.counts), tokens

    def lay_out(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the token ID sequence and positions from token hashes and per-text ``counts``."""
        return self.network.lay_out(self.vocabulary.get_indexer(hashes) + 1, counts)

    def predict(
        self, texts: list[str], rare_dist: RareTokenDistribution
    ) -> Iterator[tuple[int, float, np.ndarray]]:
        """Return each text's token count, log-likelihood and rare tokens not in ``rare_dist``.

        The log-likelihood treats each missing token as having a corpus frequency of 1.
        """
        token_ids, positions, tokens = self.encode(texts)
        text_idx = lengths_to_parent_indices(tokens.counts)
        hashes = tokens.hashes.view(np.int64)
        log_probs = self.network.log_probabilities(token_ids, positions)
        rare_idx = np.flatnonzero(token_ids[positions] == RARE_TOKEN_ID)
        lookup_idx = rare_dist.tokens.get_indexer(hashes[rare_idx])
        log_probs[rare_idx] += rare_dist.log_shares[lookup_idx]
        sums = np.bincount(text_idx, log_probs, len(texts))
        missing_idx = rare_idx[lookup_idx < 0]
        splits = lengths_to_offsets(
            np.bincount(text_idx[missing_idx], minlength=len(texts))
        )[1:-1]
        return zip(
            tokens.counts.tolist(), sums.tolist(), np.split(hashes[missing_idx], splits)
        )


@dataclass
class MaskedLanguageModel(TokenPredictor):
    """A predictor plus a materialised table of the count (``uses``) of each rare ``token``.

    A rare token's probability is the class probability times ``uses / rare_uses``. ``rare_uses``
    is the table's total count plus one, which is reserved for an unseen token.
    """

    rare_counts: DataFrame
    rare_uses: int

    def share(self) -> BroadcastModel:
        """Broadcast a snapshot of the predictor, without the rare token table."""
        return BroadcastModel(
            self.rare_counts.sparkSession, TokenPredictor(self.vocabulary, self.network)
        )

    def score(self, texts: list[str]) -> Iterator[tuple[int, float]]:
        """Return each text's token count and pseudo-log-likelihood. Runs a Spark job."""
        spark = self.rare_counts.sparkSession
        texts_df = create_local_dataframe(
            spark, enumerate(texts), "number long, text string"
        )
        scored = score_pseudo_likelihood(texts_df, self).orderBy("number")
        return map(tuple, scored.select("n_tokens", "pseudo_log_likelihood").collect())


def train_masked_model(
    documents: DataFrame,
    *,
    text_column: str = "text",
    window_radius: int = 2,
    epochs: int = 3,
    seed: int = 0,
) -> MaskedLanguageModel:
    """Train on all untruncated texts to predict a token from ``window_radius`` tokens per side.

    Every token is masked and predicted once per epoch, regardless of corpus size. ``seed`` sets
    the training order, so task retries are deterministic; a different partitioning gives a
    slightly different model. Null and empty texts are ignored, duplicate rows count each time, and
    token frequency ties are broken by hash. Empty input gives an empty vocabulary.
    """
    texts = repartition_for_parallelism(
        documents.select(sanitise_utf8(text_column).alias("text"))
    )
    token_counts = materialise_and_release(
        texts.mapInArrow(_count_tokens, "token long, uses long")
        .groupBy("token")
        .agg(F.sum("uses").alias("uses"))
    )
    (total_tokens,) = token_counts.agg(coalesce(F.sum("uses"), lit(0))).first()
    top_tokens = token_counts.orderBy(desc("uses"), "token").limit(VOCABULARY_SIZE - 1)
    rare_counts = materialise(
        token_counts.join(broadcast(top_tokens), "token", "left_anti")
    )
    vocab_table = top_tokens.toArrow()
    frequencies = np.zeros(VOCABULARY_SIZE)
    frequencies[1 : len(vocab_table) + 1] = vocab_table["uses"].to_numpy()
    frequencies[RARE_TOKEN_ID] = total_tokens - frequencies.sum() + 1
    vocabulary = pd.Index(vocab_table["token"].to_numpy())
    network = WindowNetwork(frequencies, window_radius, seed)
    model = MaskedLanguageModel(
        vocabulary, network, rare_counts, int(frequencies[RARE_TOKEN_ID])
    )

    # Unlike writing to files, caching preserves the partitions and order that training depends on.
    sequences = _encode_lines(texts, model.share()).persist(StorageLevel.DISK_ONLY)
    try:
        for epoch in range(epochs if total_tokens else 0):
            replica_blocks = _train_replicas(sequences, model.share(), (seed, epoch))
            _average_into(network.parameters, replica_blocks)
    finally:
        sequences.unpersist()
    return model


def score_pseudo_likelihood(
    documents: DataFrame,
    model: MaskedLanguageModel,
    *,
    text_column: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity``.

    Tokens are lower-cased words and runs of punctuation. The log-likelihood sums the natural
    log-probability of every token given its context; the perplexity is ``exp(-mean)`` of those
    terms. Garbled or foreign text has high perplexity, while repetitive text, such as rows of
    separators, has unusually low perplexity, so filters should trim both tails.

    Every row, including duplicates, is kept and scored independently on its full text. A null or
    blank text has no tokens, log-likelihood 0 and null perplexity. Empty input gives empty output,
    and existing output columns are overwritten. Rows are materialised once in the shared
    directory; if ``keep_text`` is false, the text column is neither written nor returned.
    """
    # Tokens missing from the lookups default to a count of 1, so singletons can be skipped.
    hot_counts, tail_counts = split_hot_keys(
        model.rare_counts.where("uses > 1"), "uses"
    )
    model_bc = model.share()
    rare_bc = _broadcast_rare_distribution(hot_counts, model.rare_uses)
    id_col, rare_col, correction_col = (
        f"{name}_{uuid4().hex}" for name in ("row", "rare", "gain")
    )
    schema = f"n_tokens long, pseudo_log_likelihood double, {rare_col} array<long>"
    predicted = with_text_columns(
        documents,
        text_column,
        schema,
        lambda texts: model_bc.value.predict(texts, rare_bc.value),
    )
    predicted = predicted if keep_text else predicted.drop(text_column)
    predicted = materialise(predicted.withColumn(id_col, monotonically_increasing_id()))

    rare_tokens = predicted.select(id_col, explode(rare_col).alias("token"))
    with_counts = attach(
        rare_tokens, materialise(tail_counts), "token", spread_by=id_col
    )
    corrections = materialise_and_release(
        with_counts.groupBy(id_col).agg(F.sum(log("uses")).alias(correction_col))
    )
    scored = (
        attach(predicted.drop(rare_col), corrections, id_col, "left")
        .withColumn(
            "pseudo_log_likelihood",
            col("pseudo_log_likelihood") + zeroifnull(correction_col),
        )
        .drop(id_col, correction_col)
    )
    mean_log_prob = try_divide("pseudo_log_likelihood", "n_tokens")
    return scored.withColumn("pseudo_perplexity", exp(-mean_log_prob))


def _broadcast_rare_distribution(counts: DataFrame, rare_total: int) -> BroadcastModel:
    table = counts.toArrow()
    log_probs = np.log(np.append(table["uses"].to_numpy(), 1) / rare_total)
    return BroadcastModel(
        counts.sparkSession,
        RareTokenDistribution(pd.Index(table["token"].to_numpy()), log_probs),
    )


def _hash_text_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the token hashes and per-text token counts for each slice of texts.

    Each slice is tokenised in chunks so that the character arrays fit in the CPU cache.
    """
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"], _SHUFFLE_BUFFER_BYTES):
            chunk_size = math.ceil(len(texts) / _CHUNKS_PER_SLICE)
            hashes = []
            counts = []
            for start in range(0, len(texts), chunk_size):
                tokens = tokenise_with_symbols(texts[start : start + chunk_size])
                hashes.append(tokens.hashes)
                counts.append(tokens.counts)
            yield np.concatenate(hashes).view(np.int64), np.concatenate(counts)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for hashes, _ in _hash_text_slices(batches):
        tokens, counts = np.unique(hashes, return_counts=True)
        yield pa.record_batch({"token": tokens, "uses": counts})


def _encode_lines(texts: DataFrame, model_bc: BroadcastModel) -> DataFrame:
    """Encode each slice of texts as one serialised token ID sequence."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, counts in _hash_text_slices(batches):
            token_ids, _ = model_bc.value.lay_out(hashes, counts)
            yield pa.record_batch({"line": [token_ids.tobytes()]})

    return texts.mapInArrow(encode_partition, "line binary")


def _train_replicas(
    sequences: DataFrame, model_bc: BroadcastModel, seed: tuple
) -> DataFrame:
    """Train one replica per partition; return parameter blocks weighted by masked token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_bc.value
        partition_id = TaskContext.get().partitionId()
        rng = np.random.default_rng((*seed, partition_id))
        parameters, n_masked = model.network.parameters, 0
        optimiser_state = np.zeros_like(parameters)
        for encoded in (encoded for batch in batches for encoded in batch["line"]):
            token_ids, positions = decode_token_sequence(encoded.as_py())
            model.network.learn(token_ids, rng.permutation(positions), optimiser_state)
            n_masked += len(positions)
        if n_masked:
            splits = range(
                _PARAMETERS_PER_BLOCK, len(parameters), _PARAMETERS_PER_BLOCK
            )
            blocks = enumerate(np.split(parameters * n_masked, splits))
            yield _blocks_to_batch(
                {block_id: (n_masked, total) for block_id, total in blocks},
                partition_id // _TASKS_PER_GROUP,
            )

    return sequences.mapInArrow(train_partition, _BLOCKS_SCHEMA)


def _average_into(parameters: np.ndarray, replica_blocks: DataFrame) -> None:
    """Sum blocks within and then across task groups; write the weighted means to ``parameters``."""
    for keys in (["block", "task_group"], ["block"]):
        replica_blocks = replica_blocks.repartition(*keys).mapInArrow(
            _sum_blocks, _BLOCKS_SCHEMA
        )
    for block_id, n_masked, total in _iter_blocks(
        materialise_and_release(replica_blocks).toArrow()
    ):
        start = block_id * _PARAMETERS_PER_BLOCK
        parameters[start : start + len(total)] = total / n_masked


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        for block_id, n_masked, total in _iter_blocks(batch):
            acc_masked, acc_total = sums.get(block_id, (0, 0))
            sums[block_id] = acc_masked + n_masked, acc_total + total.astype(np.float64)
    if sums:
        yield _blocks_to_batch(sums, 0)


def _iter_blocks(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, int, np.ndarray]]:
    totals = (total.values.to_numpy() for total in batch["total"])
    return zip(batch["block"].to_pylist(), batch["masked"].to_pylist(), totals)


def _blocks_to_batch(
    blocks: dict[int, tuple[int, np.ndarray]], task_group: int
) -> pa.RecordBatch:
    totals = [total.astype(np.float32) for _, total in blocks.values()]
    return pa.record_batch(
        {
            "block": list(blocks),
            "task_group": [task_group] * len(blocks),
            "masked": [n_masked for n_masked, _ in blocks.values()],
            "total": pa.array(totals, pa.list_(pa.float32())),
        }
    )
