"""Sample a corpus to target proportions on several attributes, using only DataFrame operations.

Documents with the same attribute values form a cell, and each cell has a sampling probability.
Iterative proportional fitting (raking) scales these probabilities one attribute at a time, until
the expected token counts of every source, language and topic meet their targets simultaneously.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    col,
    create_map,
    explode,
    getbit,
    greatest,
    least,
    length,
    lit,
    lower,
    nvl,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tillsight.llm.corpus import attach
from tillsight.sources.scratch import materialise

_CONTENT_WORD_LENGTH = 6
_TOPIC_BITS = 3
_MIN_IMPROVEMENT = 0.02


@dataclass(frozen=True)
class TemperedTarget:
    """Weights proportional to ``tokens ** exponent``: 1 keeps the current mix, 0 is uniform.

    Weights are capped at ``max_boost`` times a value's current proportion, so that the target for
    a tiny source does not exceed its available tokens.
    """

    exponent: float = 0.5
    max_boost: float = 2.0


Target = TemperedTarget | Mapping[str | None, float]


def with_tokens_and_topic(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``n_tokens``, the whitespace-delimited word count, and ``topic``, for unlabelled corpora.

    The topic is one of eight buckets, given by a 3-bit SimHash of the longer words, so texts with
    similar vocabulary tend to share a topic. A null or blank text has no tokens, and a text
    without longer words has topic 0. Existing output columns are overwritten.
    """
    text = lower(coalesce(col(text_column).cast("string"), lit("")))
    words = array_remove(split(text, r"\s+"), "")

    def extract_features(doc_words: Column) -> Column:
        content_words = F.filter(
            doc_words, lambda word: length(word) >= _CONTENT_WORD_LENGTH
        )
        hashes = transform(
            content_words, lambda word: xxhash64(btrim(word, lit(".,;:!?\"'()")))
        )
        topic = transform(array(hashes), _simhash_bits)[0]
        return struct(
            size(doc_words).cast("long").alias("n_tokens"), topic.alias("topic")
        )

    # explode evaluates its argument once, however many columns are extracted from the result.
    with_features = documents.withColumn(
        "topic", explode(transform(array(words), extract_features))
    )
    return with_features.withColumns(
        {name: col("topic")[name] for name in ("n_tokens", "topic")}
    )


def rake_and_sample(
    documents: DataFrame,
    targets: Mapping[str, Target],
    *,
    budget: float = 1 / 3,
    tokens_column: str = "n_tokens",
    id_column: str = "doc_id",
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 30,
) -> DataFrame:
    """Add each document's sampling ``probability``, ``selected`` flag and ``margin_error``.

    ``targets`` maps each attribute column to a ``TemperedTarget`` or to per-value weights. Weights
    are normalised over the values present, and values without a weight are never sampled.
    ``budget`` is the expected fraction of all tokens in the sample.

    Sampling is without replacement, so some targets are infeasible. Fitting stops when every
    marginal is within ``tolerance`` of its target, when the error plateaus, or after
    ``max_sweeps``. ``margin_error`` is the largest relative error among the document's marginals.

    Sampling uses a hash of ``seed`` and the ID, so it is reproducible, and rows with equal or null
    IDs get the same random value. Null is a regular attribute value. Documents without tokens have
    probability 0, and long documents count in full. Every row is kept, empty input gives empty
    output, and existing output columns are overwritten.
    """
    if not targets or not 0 < budget <= 1:
        raise ValueError(
            "name at least one attribute, and a budget above 0 and at most 1"
        )
    keyed_docs = documents.select(
        struct("*").alias("document"),
        array(*(col(name).cast("string") for name in targets)).alias("cell"),
        greatest(col(tokens_column).cast("long"), lit(0)).alias("tokens"),
        (shiftrightunsigned(xxhash64(lit(seed), id_column), 11) / 2.0**53).alias(
            "draw"
        ),
    )
    cells = (
        keyed_docs.groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    fitted = _rake(
        materialise(cells), list(targets.values()), budget, tolerance, max_sweeps
    )

    probability = coalesce(when(col("tokens") > 0, col("probability")), lit(0.0))
    output_struct = (
        col("document")
        .withField("probability", probability)
        .withField("selected", col("draw") < probability)
        .withField("margin_error", coalesce("miss", lit(0.0)))
    )
    cell_probabilities = fitted.select("cell", "probability", "miss")
    joined = attach(keyed_docs, cell_probabilities, "cell", "left", spread_by="draw")
    return joined.select(output_struct.alias("document")).select("document.*")


def _simhash_bits(hashes: Column) -> Column:
    def count_with_bit_set(bit: int) -> Column:
        return size(
            F.filter(hashes, lambda word_hash: getbit(word_hash, lit(bit)) == 1)
        )

    return sum(
        (2 * count_with_bit_set(bit) > size(hashes)).cast("int") * 2**bit
        for bit in range(_TOPIC_BITS)
    )


def _rake(
    cells: DataFrame,
    targets: list[Target],
    budget: float,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Add each cell's fitted ``probability`` and error (``miss``). Only scalars are collected.

    Each step joins the cells to one of their own marginals, which doubles the query plan, so the
    result is materialised to truncate the lineage.
    """
    axes = range(len(targets))
    cells = cells.withColumn("probability", lit(float(budget)))
    for axis in axes:
        cells = materialise(_with_target_tokens(cells, axis, targets[axis], budget))
    max_error = math.inf
    for _ in range(max_sweeps):
        cells = cells.withColumn("miss", lit(0.0))
        for axis in axes:
            factor = coalesce(try_divide(f"goal_{axis}", "reached"), lit(0.0))
            scaled = least(col("probability") * factor, lit(1.0))
            cells = materialise(
                _with_margin_error(cells, axis).withColumn("probability", scaled)
            )
        prev_error = max_error
        max_error = cells.agg(F.max("miss")).first()[0] or 0.0
        if (
            max_error * len(targets) <= tolerance
            or abs(prev_error - max_error) < _MIN_IMPROVEMENT * max_error
        ):
            break
    cells = cells.withColumn("miss", lit(0.0))
    for axis in axes:
        cells = materialise(_with_margin_error(cells, axis))
    return cells


def _with_target_tokens(
    cells: DataFrame, axis: int, target: Target, budget: float
) -> DataFrame:
    """Add each cell's attribute value on ``axis`` and the target token count for that value."""
    # Wrap the join key in an array to make the join null-safe.
    value_col = f"value_{axis}"
    cells = cells.withColumn(value_col, F.slice("cell", axis + 1, 1))
    marginal = cells.groupBy(value_col).agg(F.sum("tokens").alias("tokens"))
    marginal = marginal.withColumn(
        "weight", _target_weight(target, marginal, col(value_col)[0])
    )
    total_tokens, total_weight = marginal.agg(F.sum("tokens"), F.sum("weight")).first()
    target_tokens = col("weight") * (
        budget * total_tokens / total_weight if total_weight else 0.0
    )
    return cells.join(
        marginal.select(value_col, target_tokens.alias(f"goal_{axis}")), value_col
    )


def _target_weight(target: Target, marginal: DataFrame, value: Column) -> Column:
    if isinstance(target, TemperedTarget):
        raw_weight = F.pow("tokens", lit(target.exponent))
        total_weight, total_tokens = marginal.agg(
            F.sum(raw_weight), F.sum("tokens")
        ).first()
        return least(
            raw_weight / (total_weight or 1),
            target.max_boost * col("tokens") / (total_tokens or 1),
        )
    if any(weight < 0 for weight in target.values()):
        raise ValueError("target weights cannot be negative")
    weights = {
        str(name): float(weight) for name, weight in target.items() if name is not None
    }
    weight_map = create_map(*(lit(part) for entry in weights.items() for part in entry))
    matched_weight = try_element_at(weight_map.cast("map<string, double>"), value)
    return when(value.isNull(), float(target.get(None, 0))).otherwise(
        nvl(matched_weight, lit(0.0))
    )


def _with_margin_error(cells: DataFrame, axis: int) -> DataFrame:
    """Add the marginal's expected tokens (``reached``) and update the maximum error (``miss``)."""
    value_col = f"value_{axis}"
    target_tokens = col(f"goal_{axis}")
    expected = F.sum(col("tokens") * col("probability")).alias("reached")
    relative_error = try_divide(
        F.abs(col("reached") - target_tokens), greatest("reached", target_tokens)
    )
    joined = cells.drop("reached").join(
        cells.groupBy(value_col).agg(expected), value_col
    )
    return joined.withColumn("miss", greatest("miss", relative_error))
