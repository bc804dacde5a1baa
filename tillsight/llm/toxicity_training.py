"""Train a toxicity model's lexicon and logistic regression on labelled documents."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    length,
    log,
    monotonically_increasing_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.llm.arrays import (
    flatten_list_column,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from tillsight.llm.corpus import attach, deduplicate_by_id
from tillsight.llm.lexicon_trie import MAX_TERM_LENGTH
from tillsight.llm.tasks import BroadcastModel, sanitise_utf8, iter_text_slices
from tillsight.llm.tokens import Tokens
from tillsight.llm.toxicity import (
    DEFAULT_COEFFICIENTS,
    DEFAULT_TOLERANCE,
    SLICE_BYTES,
    ToxicityModel,
    factorise_tokens,
    sigmoid,
    tokens_to_strings,
    tokenise_deobfuscated,
)
from tillsight.sources.scratch import materialise
from tillsight.sources.sizing import repartition_for_parallelism

_ATTRIBUTION_PASSES = 2
_MIN_ATTRIBUTION = 0.15
_NEWTON_STEPS = 50


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    known_terms: Mapping[str, float] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    min_evidence: float = 7.5,
    max_terms: int = 50_000,
    max_rows: int = 20_000,
) -> ToxicityModel:
    """Train a model on the documents labelled 1 (toxic) or 0 in ``labels``.

    The lexicon is built from document frequencies over all labelled texts. A word is included if
    the texts containing it are mostly toxic, its log-likelihood ratio against the base rate is at
    least ``min_evidence``, and other candidate words do not already explain those texts. Raises
    ``ValueError`` if more than ``max_terms`` words qualify; ``known_terms`` are then added with
    their weights. Tolerances and coefficients are fitted on a hash-based sample of at most
    ``max_rows`` labelled texts.

    Rows without an id or label are ignored, and null texts are treated as empty. Duplicate texts
    count once, as toxic if at least half of their labels are toxic. If either class is missing,
    training is skipped and the model is built from ``known_terms`` alone.
    """
    join_key = col(id_column).alias("id")
    texts = deduplicate_by_id(
        documents.select(join_key, sanitise_utf8(text_column).alias("text")), "id"
    )
    votes = labels.select(
        join_key, (col(label_column).cast("int") == 1).cast("int").alias("vote")
    )
    votes = materialise(votes.dropna().groupBy("id").agg(avg("vote").alias("vote")))
    deduped_labels = materialise(
        attach(texts, votes, "id")
        .groupBy(xxhash64("text").alias("digest"))
        .agg(F.min("id").alias("id"), (avg("vote") >= 0.5).alias("toxic"))
    )
    n_total, n_toxic = deduped_labels.agg(count("*"), count_if("toxic")).first()
    if not 0 < n_toxic < n_total:
        return ToxicityModel.from_terms(known_terms or {})

    labelled = repartition_for_parallelism(
        attach(texts, deduped_labels, "id").select("text", "toxic")
    )
    candidates = materialise(
        _find_candidate_terms(labelled, n_toxic / n_total, min_evidence)
    )
    learnt_terms = _select_terms_by_attribution(
        labelled.where("toxic"), candidates, max_terms
    )
    model = ToxicityModel.from_terms({**learnt_terms, **(known_terms or {})})

    sampled_labels = materialise(deduped_labels.orderBy("digest").limit(max_rows))
    sample = materialise(
        repartition_for_parallelism(
            attach(texts, sampled_labels, "id").select("text", "toxic")
        )
    )
    model = replace(
        model,
        tolerances=_estimate_tolerances(sample, model, n_toxic / (n_total - n_toxic)),
    )
    return replace(model, coefficients=_fit_coefficients(sample, model))


def _map_labelled(
    labelled: DataFrame,
    schema: str,
    map_fn: Callable[[list[str], Tokens, np.ndarray], tuple],
) -> DataFrame:
    """Build a DataFrame from the columns ``map_fn`` returns for each slice of texts and labels."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"], SLICE_BYTES):
                columns = map_fn(
                    texts,
                    tokenise_deobfuscated(texts),
                    np.asarray(batch["toxic"][row_slice]),
                )
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return labelled.mapInArrow(map_batches, schema)


def _distinct_pairs(
    text_idx: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed_pairs = pd.unique(text_idx << 32 | word_ids)
    return packed_pairs >> 32, packed_pairs & (2**32 - 1)


def _find_candidate_terms(
    labelled: DataFrame, base_rate: float, min_evidence: float
) -> DataFrame:
    """Find words that occur mostly in toxic texts.

    ``evidence`` is the log-likelihood ratio and ``weight`` is the smoothed toxic rate.
    """

    def count_doc_frequencies(
        texts: list[str], tokens: Tokens, is_toxic: np.ndarray
    ) -> tuple:
        token_word_ids, vocab_token_idx = factorise_tokens(tokens)
        text_idx, word_ids = _distinct_pairs(
            lengths_to_parent_indices(tokens.counts), token_word_ids
        )
        counts = (
            np.bincount(ids, minlength=len(vocab_token_idx))
            for ids in (word_ids, word_ids[is_toxic[text_idx]])
        )
        return tokens_to_strings(tokens, vocab_token_idx), *counts

    def llr_term(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (rate * col("texts")))
        ).otherwise(0)

    n_toxic, n_texts = col("toxic"), col("texts")
    return (
        _map_labelled(
            labelled, "word string, texts long, toxic long", count_doc_frequencies
        )
        .where(length("word") <= MAX_TERM_LENGTH)
        .groupBy("word")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .withColumn(
            "evidence",
            llr_term(n_toxic, base_rate) + llr_term(n_texts - n_toxic, 1 - base_rate),
        )
        .where(
            (n_toxic / n_texts >= (1 + base_rate) / 2)
            & (col("evidence") >= min_evidence)
        )
        .select("word", "evidence", (n_toxic / (n_texts + 1)).alias("weight"))
    )


def _select_terms_by_attribution(
    toxic_texts: DataFrame, candidates: DataFrame, max_terms: int
) -> dict[str, float]:
    """Return the weights of candidates that meet the attribution threshold, by descending evidence.

    Harmless words in a text with many near-duplicates always co-occur with many other candidates,
    so they get little attribution. A second pass, weighted by the first, widens that gap.
    """
    if candidates.isEmpty():
        return {}
    text_words = _explode_distinct_words(toxic_texts)
    attribution = candidates.withColumn("mean", col("weight"))
    for _ in range(_ATTRIBUTION_PASSES):
        attribution = materialise(_update_attribution(text_words, attribution))
    (weighted_mean,) = attribution.agg(
        F.sum(col("mean") * col("total")) / F.sum("total")
    ).first()
    selected = attribution.where(col("mean") >= _MIN_ATTRIBUTION * weighted_mean)
    if (n_terms := selected.count()) > max_terms:
        raise ValueError(
            f"the lexicon has {n_terms} terms, but max_terms is {max_terms}"
        )
    return dict(
        selected.orderBy(desc("evidence"), "word").select("word", "weight").collect()
    )


def _explode_distinct_words(labelled: DataFrame) -> DataFrame:
    """Return one row per distinct ``word`` in each text, with a surrogate id in ``text``."""

    def list_words(texts: list[str], tokens: Tokens, _: np.ndarray) -> tuple:
        token_word_ids, vocab_token_idx = factorise_tokens(tokens)
        text_idx, word_ids = _distinct_pairs(
            lengths_to_parent_indices(tokens.counts), token_word_ids
        )
        offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
        words = pa.array(tokens_to_strings(tokens, vocab_token_idx), pa.string()).take(
            word_ids
        )
        return (pa.ListArray.from_arrays(offsets, words),)

    word_lists = _map_labelled(labelled, "words array<string>", list_words)
    with_ids = materialise(word_lists.withColumn("text", monotonically_increasing_id()))
    return with_ids.select("text", explode("words").alias("word"))


def _update_attribution(text_words: DataFrame, attribution: DataFrame) -> DataFrame:
    """Recompute each word's mean and total attribution.

    Each text splits one unit among its candidate words in proportion to their previous means.
    """
    share = col("mean") / F.sum("mean").over(Window.partitionBy("text"))
    return (
        attach(text_words, attribution, "word", spread_by="text")
        .withColumn("share", share)
        .groupBy("word", "evidence", "weight")
        .agg(avg("share").alias("mean"), F.sum("share").alias("total"))
    )


def _estimate_tolerances(
    sample: DataFrame, model: ToxicityModel, base_odds: float
) -> np.ndarray:
    """Estimate each term's tolerance from how well its fuzzy matches predict toxicity.

    Estimates are smoothed with one pseudo-observation at the default tolerance.
    """
    broadcast_model = BroadcastModel(sample.sparkSession, model)

    def find_fuzzy_hits(
        texts: list[str], tokens: Tokens, is_toxic: np.ndarray
    ) -> tuple:
        hits = broadcast_model.value.hits(texts, tokens)
        is_direct_fuzzy_hit = (hits.edits > 0) & (hits.context >= 1)
        return hits.term[is_direct_fuzzy_hit], is_toxic[hits.text[is_direct_fuzzy_hit]]

    fuzzy_hits = _map_labelled(sample, "term long, toxic boolean", find_fuzzy_hits)
    tolerances = model.tolerances.copy()
    for term_id, n_toxic, n_total in (
        fuzzy_hits.groupBy("term").agg(count_if("toxic"), count("*")).collect()
    ):
        excess_toxic = max(n_toxic - base_odds * (n_total - n_toxic), 0)
        tolerances[term_id] = (DEFAULT_TOLERANCE + excess_toxic) / (1 + n_total)
    return tolerances


def _fit_coefficients(sample: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    """Fit logistic regression by Newton's method, with a unit normal prior around the defaults."""
    broadcast_model = BroadcastModel(sample.sparkSession, model)

    def extract_features(
        texts: list[str], tokens: Tokens, is_toxic: np.ndarray
    ) -> tuple:
        return (
            list(
                broadcast_model.value.features(
                    tokens, broadcast_model.value.hits(texts, tokens)
                )
            ),
            is_toxic,
        )

    table = _map_labelled(
        sample, "features array<double>, toxic boolean", extract_features
    ).toArrow()
    features = flatten_list_column(table["features"])[0].reshape(len(table), -1)
    is_toxic = np.asarray(table["toxic"])
    coefficients = np.array(DEFAULT_COEFFICIENTS)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (probs - is_toxic) + coefficients - DEFAULT_COEFFICIENTS
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return tuple(coefficients.tolist())
