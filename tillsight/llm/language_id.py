"""Language identification from averaged embeddings of hashed character n-grams.

Each text is represented by the mean of its subword embeddings and classified by a linear softmax
layer (Joulin et al., 2017). A holdout set calibrates two rejection criteria: the predicted
probability is too low, or the text is out of distribution for every training language.
"""

from collections import defaultdict
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from tillsight.llm.corpus import attach
from tillsight.llm.tasks import BroadcastModel, sanitise_utf8, with_text_columns
from tillsight.llm.tokens import MARK, SPACE, to_code_points, classify_chars, lower_case
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.scratch import materialise

UNDETERMINED = "und"

_BUCKET_BITS = 17
_DIMENSIONS = 16
_MAX_SUBWORD_LENGTH = 4
_SPACE_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_PER_CHUNK = 2**12

_PASSAGE_CHARACTERS = 128
_BATCH_PASSAGES = 32
_MIN_TRAINING_STEPS = 500
_EMBEDDING_RATE, _SOFTMAX_RATE = 4.0, 0.02
_HOLDOUT_INTERVAL = 5
_EXCERPT_CHARACTERS = (8, 16, 32, 64, 256)
_COMMON_SUBWORD_COVERAGE = 0.98


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier, about 9 MB regardless of training set size.

    The last column of ``embeddings`` is 1 for subwords that are common in at least one language,
    so its mean is a text's familiarity: the fraction of its subwords that are common. A mean over
    few subwords is noisy, so the logits for ``n`` subwords are scaled by
    ``sharpness * n / (n + half_trust)``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    softmax: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0
    min_familiarity: float = 0.0

    def identify(self, text: str, min_probability: float) -> tuple[str, float, bool]:
        """Return the most likely language, its calibrated probability and a rejection flag."""
        has_letter = any(map(str.isalpha, text))
        if not has_letter or not self.languages:
            return UNDETERMINED, 0.0, not has_letter
        logits, n_subwords, familiarity = self.measure(_extract_letters(text))
        probs = _softmax(
            logits * self.sharpness * n_subwords / (n_subwords + self.half_trust)
        )
        best = int(probs.argmax())
        rejected = probs[best] < min_probability or familiarity < self.min_familiarity
        return self.languages[best], float(probs[best]), bool(rejected)

    def measure(self, letters: np.ndarray) -> tuple[np.ndarray, int, float]:
        """Return a text's raw logits, subword count and fraction of common subwords."""
        total = np.zeros(self.embeddings.shape[1])
        n_subwords = 0
        for start in range(0, len(letters), _CHARACTERS_PER_CHUNK):
            window = letters[
                start : start + _CHARACTERS_PER_CHUNK + _MAX_SUBWORD_LENGTH - 1
            ]
            buckets = _hash_subwords(window)[:, :_CHARACTERS_PER_CHUNK].ravel()
            total += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            n_subwords += np.count_nonzero(buckets)
        n_subwords = max(n_subwords, 1)
        return (
            total[:-1] @ self.softmax / n_subwords,
            n_subwords,
            total[-1] / n_subwords,
        )


def train_language_identifier(
    labelled: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    max_rows: int = 20_000,
    max_bytes: int = 8 * 2**20,
    seed: int = 0,
) -> LanguageIdentifier:
    """Fit an identifier by stochastic gradient descent on a bounded sample of labelled texts.

    The sample contains at most ``max_rows`` distinct, untruncated texts and ``max_bytes`` of text,
    roughly balanced across languages. Sampling is by content hash, so the model is independent of
    ids, duplicates and partitioning. Rows with a null language or no letters are ignored; if no
    rows remain, the model has no languages.
    """
    labelled_texts = labelled.where(col(language_column).isNotNull()).select(
        col(language_column).cast("string").alias("language"),
        sanitise_utf8(text_column).alias("text"),
    )
    texts_by_language = defaultdict(list)
    for language, text in _collect_balanced_sample(
        labelled_texts, max_rows, max_bytes, seed
    ):
        texts_by_language[language].append(_extract_letters(text))
    languages = tuple(sorted(texts_by_language))
    if not languages:
        return LanguageIdentifier((), np.zeros((0, 0)), np.zeros((0, 0)))

    # A language with too few texts for a holdout set is calibrated on its training texts.
    train = [list(texts_by_language[language]) for language in languages]
    holdout_slice = slice(_HOLDOUT_INTERVAL - 1, None, _HOLDOUT_INTERVAL)
    holdout = [texts[holdout_slice] or texts for texts in train]
    for texts in train:
        del texts[holdout_slice]
    rng = np.random.default_rng(seed)
    return _calibrate_model(
        LanguageIdentifier(languages, *_fit_sgd(train, rng)), holdout, rng
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageIdentifier,
    *,
    text_column: str = "text",
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    A prediction is rejected if its probability is below ``min_probability``, or the text has a much
    lower fraction of common subwords than the holdout texts. Ties are broken by language name.

    All rows are preserved, including duplicates, and each is classified independently on its full
    text. A text that is null or has no letters is labelled ``und`` with score 0 and rejected. A
    model with no languages also labels all other texts ``und``, but does not reject them. Empty
    input produces empty output, and existing columns with the three output names are overwritten.
    """
    broadcast_model = BroadcastModel(documents.sparkSession, model)
    return with_text_columns(
        documents,
        text_column,
        "lang_pred string, score double, rejected boolean",
        lambda texts: [
            broadcast_model.value.identify(text, min_probability) for text in texts
        ],
    )


def _collect_balanced_sample(
    df: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> list[tuple]:
    """Sample on hashes and sizes first, so only the selected texts are collected to the driver."""
    keyed = df.where(col("text").rlike(r"\p{L}"))
    keyed = keyed.withColumn("key", xxhash64(lit(seed), "language", "text"))
    sizes = materialise(
        keyed.select("key", "language", octet_length("text").alias("bytes")).distinct()
    )
    totals = materialise(sizes.groupBy("language").agg(F.sum("bytes").alias("total")))
    # Estimate the cumulative bytes preceding each text within its language, in hash order.
    bytes_before = (col("key") / 2.0**64 + 0.5) * col("total")
    candidates = attach(sizes, totals, "language", spread_by="key").orderBy(
        bytes_before, "key"
    )
    selected_keys = []
    for key, size in candidates.select("key", "bytes").take(max_rows):
        if size <= max_bytes:
            max_bytes -= size
            selected_keys.append((key,))
    keys_df = broadcast(
        create_local_dataframe(df.sparkSession, selected_keys, "key long")
    )
    sample = (
        keyed.join(keys_df, "key")
        .select("key", "language", "text")
        .distinct()
        .collect()
    )
    return [(language, text) for _, language, text in sorted(sample)]


def _extract_letters(text: str) -> np.ndarray:
    """Return lower-cased letter and mark code points, with words delimited by single spaces."""
    codes, _ = to_code_points([text])
    char_classes = classify_chars(codes)
    in_word = (char_classes != SPACE) & (char_classes <= MARK)
    keep_mask = in_word | np.append(True, in_word[:-1])
    return np.where(in_word, lower_case(codes), _SPACE_CODE_POINT)[keep_mask]


def _hash_subwords(letters: np.ndarray) -> np.ndarray:
    """Hash subwords into buckets, indexed by length (new first axis) and position (last axis).

    Spaces mark word boundaries and never occur in a subword's interior. Bucket 0 means no subword.
    """
    buckets = np.zeros((_MAX_SUBWORD_LENGTH, *letters.shape), np.uint32)
    in_word = letters != _SPACE_CODE_POINT
    hashes = letters * _HASH_MULTIPLIER
    valid = in_word
    for offset in range(_MAX_SUBWORD_LENGTH):
        if offset:
            hashes = (
                (hashes ^ (hashes >> 15))[..., :-1] + letters[..., offset:]
            ) * _HASH_MULTIPLIER
            if offset == 1:
                valid = in_word[..., :-1] | in_word[..., 1:]
            else:
                valid = valid[..., :-1] & in_word[..., offset - 1 : -1]
        buckets[offset, ..., : hashes.shape[-1]] = (
            (hashes >> (32 - _BUCKET_BITS)) + 1
        ) * valid
    return buckets


def _fit_sgd(texts: list[list[np.ndarray]], rng: np.random.Generator):
    """Fit embeddings and softmax weights, oversampling passages to balance the languages."""
    passages = [_split_passages(lang_texts) for lang_texts in texts]
    labels = np.repeat(
        np.arange(len(texts)), [len(lang_passages) for lang_passages in passages]
    )
    n_examples = max(len(labels), _MIN_TRAINING_STEPS * _BATCH_PASSAGES)
    per_class = max(n_examples // len(texts), *map(len, passages))
    indices = [
        np.resize(np.flatnonzero(labels == label), per_class)
        for label in range(len(texts))
    ]
    order = rng.permutation(np.concatenate(indices))
    letters = np.concatenate(passages)

    embeddings = np.zeros((2**_BUCKET_BITS + 1, _DIMENSIONS), np.float32)
    weights = rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, len(texts))).astype(
        np.float32
    )
    for start in range(0, len(order), _BATCH_PASSAGES):
        batch = order[start : start + _BATCH_PASSAGES]
        lr_decay = 1 - start / len(order)
        buckets, frequencies = _compute_subword_frequencies(letters[batch])
        means = frequencies @ embeddings[buckets]
        errors = _softmax(means @ weights)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        embeddings[buckets] -= (
            lr_decay * _EMBEDDING_RATE * (frequencies.T @ (errors @ weights.T))
        )
        weights -= lr_decay * _SOFTMAX_RATE * (means.T @ errors)
    return np.column_stack((embeddings, _find_common_buckets(passages))), weights


def _split_passages(texts: list[np.ndarray]) -> np.ndarray:
    letters = np.concatenate(texts)
    padded = np.pad(
        letters,
        (0, -len(letters) % _PASSAGE_CHARACTERS),
        constant_values=_SPACE_CODE_POINT,
    )
    return padded.reshape(-1, _PASSAGE_CHARACTERS)


def _compute_subword_frequencies(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct subword buckets and their relative frequencies in each passage."""
    buckets = _hash_subwords(passages)
    _, passage_idx, _ = nonzero = buckets.nonzero()
    column, uniques = pd.factorize(buckets[nonzero])
    counts = np.bincount(
        passage_idx * len(uniques) + column, minlength=len(passages) * len(uniques)
    )
    counts = counts.reshape(len(passages), len(uniques)).astype(np.float32)
    return uniques, counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _find_common_buckets(passages: list[np.ndarray]) -> np.ndarray:
    """Flag the most frequent buckets that together cover nearly all subwords of each language."""
    is_common = np.zeros(2**_BUCKET_BITS + 1, bool)
    for lang_passages in passages:
        chunks = np.array_split(lang_passages, len(lang_passages) // 1024 + 1)
        counts = sum(
            np.bincount(_hash_subwords(x).ravel(), minlength=len(is_common))
            for x in chunks
        )
        counts[0] = 0
        counts_desc = np.sort(counts)[::-1]
        min_count = counts_desc[
            np.searchsorted(
                np.cumsum(counts_desc), _COMMON_SUBWORD_COVERAGE * counts.sum()
            )
        ]
        is_common |= counts >= max(min_count, 1)
    return is_common


def _calibrate_model(
    model: LanguageIdentifier, holdout: list[list[np.ndarray]], rng: np.random.Generator
) -> LanguageIdentifier:
    """Fit the logit scale on holdout texts and short excerpts, and set ``min_familiarity``."""
    measurements, familiarities = [], []
    for label, texts in enumerate(holdout):
        for letters in texts:
            starts = rng.integers(
                np.maximum(len(letters) - np.array(_EXCERPT_CHARACTERS), 1)
            )
            excerpts = [
                letters[i : i + size] for i, size in zip(starts, _EXCERPT_CHARACTERS)
            ]
            measurements += [
                (label, *model.measure(sample)) for sample in (*excerpts, letters)
            ]
            familiarities.append(measurements[-1][-1])
    labels, logits, n_subwords, _ = map(np.array, zip(*measurements))
    # As in Platt scaling, label smoothing keeps the scale finite when every prediction is correct.
    smoothing = 1 / (len(labels) + 2)
    true_logit = logits[np.arange(len(labels)), labels]
    target = (
        (1 - smoothing) * true_logit
        + smoothing * logits.mean(axis=1)
        - logits.max(axis=1)
    )
    shifted_logits = np.ascontiguousarray(
        (logits - logits.max(axis=1, keepdims=True)).T
    )

    def log_loss(params: tuple[float, float]) -> float:
        scale = params[0] * n_subwords / (n_subwords + params[1])
        return (
            np.log(np.exp(scale * shifted_logits).sum(axis=0)) - scale * target
        ).mean()

    grid = product(np.geomspace(0.1, 10, 17), np.geomspace(1, 1000, 7))
    sharpness, half_trust = min(grid, key=log_loss)
    threshold = np.quantile(familiarities, 0.05) / 2
    return replace(
        model, sharpness=sharpness, half_trust=half_trust, min_familiarity=threshold
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
