"""Multiclass Naive Bayes text classification.

The model consists of two tables: one with a row per label, and one with a row per observed
(term, label) pair. It grows only with the training data and is never collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    lit,
    log,
    log1p,
    struct,
    zeroifnull,
)

from tillsight.functions.text import extract_unigrams_and_bigrams
from tillsight.operators.joins import lookup_join
from tillsight.sources.scratch import materialise
from tillsight.sources.sizing import repartition_for_parallelism

SMOOTHING = 0.5
# Zero-weight sentinel term added to every text, so the most frequent label is always a candidate.
_FALLBACK = ""


@dataclass(frozen=True)
class NaiveBayes:
    """A trained model: ``weights`` per (term, label), and ``labels`` with a prior and term cost."""

    weights: DataFrame
    labels: DataFrame

    def predict(self, df: DataFrame, key: str, text_col: str) -> DataFrame:
        """Return the most likely ``label`` and its probability (``chance``) for each ``key``.

        Only the most frequent label and labels that share a term with the text are scored. Ties go
        to the greater label. A model trained on no examples returns no rows.
        """
        term_expr = explode(
            array_append(
                array_distinct(extract_unigrams_and_bigrams(text_col)), _FALLBACK
            )
        )
        matched_df = (
            repartition_for_parallelism(df)
            .select(key, term_expr.alias("term"))
            .join(self.weights, "term")
        )
        candidates_df = matched_df.groupBy(key, "label").agg(
            F.sum("weight").alias("weight"), F.sum("share").alias("share")
        )
        key_window = Window.partitionBy(key)
        num_known_terms = F.sum("share").over(key_window)
        score = F.round(
            col("prior") + col("weight") - num_known_terms * col("term_cost"), 6
        )
        return (
            lookup_join(
                candidates_df,
                self.labels,
                "label",
                spread_by=key,
                skew_like=self.weights,
            )
            .withColumn("merit", score)
            .withColumn("odds", exp(col("merit") - F.max("merit").over(key_window)))
            .groupBy(key)
            .agg(
                F.max(struct("merit", "label")).label.alias("label"),
                F.round(1 / F.sum("odds"), 9).alias("chance"),
            )
        )


def train_naive_bayes(train_df: DataFrame, text_col: str, label_col: str) -> NaiveBayes:
    """Train a model to predict ``label_col`` from ``text_col``, skipping rows missing either."""
    train_df = train_df.select(text_col, col(label_col).alias("label")).dropna()
    counts_df = materialise(
        repartition_for_parallelism(train_df)
        .select(
            "label",
            explode(array_distinct(extract_unigrams_and_bigrams(text_col))).alias(
                "term"
            ),
        )
        .groupBy("term", "label")
        .count()
    )
    smoothing_mass = SMOOTHING * (counts_df.select("term").distinct().count() + 1)
    term_cost = log((zeroifnull("total") + smoothing_mass) / SMOOTHING)
    labels_df = materialise(
        train_df.groupBy("label")
        .agg(log(count("*")).alias("prior"))
        .join(
            counts_df.groupBy("label").agg(F.sum("count").alias("total")),
            "label",
            "left",
        )
        .select("label", "prior", term_cost.alias("term_cost"))
    )
    # Each term's shares sum to 1, so summing them over a text counts its in-vocabulary terms.
    weights_df = counts_df.select(
        "term",
        "label",
        log1p(col("count") / SMOOTHING).alias("weight"),
        (1 / count("*").over(Window.partitionBy("term"))).alias("share"),
    )
    majority_label_df = labels_df.orderBy(desc("prior"), "label").limit(1)
    fallback_df = majority_label_df.select(lit(_FALLBACK), "label", lit(0.0), lit(0.0))
    return NaiveBayes(materialise(weights_df.union(fallback_df)), labels_df)


def predict_with_confidence(
    train_df: DataFrame, df: DataFrame, key: str, text_col: str, label_col: str
) -> DataFrame:
    """Train on ``train_df`` and return a ``label`` and ``confidence`` for each ``key`` in ``df``.

    Naive Bayes is overconfident, so each probability is scaled by the predicted label's precision
    on the training data.
    """
    train_df = train_df.select(key, text_col, col(label_col).alias("truth")).dropna()
    combined_df = train_df.unionByName(
        df.select(key, text_col), allowMissingColumns=True
    )
    model = train_naive_bayes(train_df, text_col, "truth")
    keyed_df = combined_df.withColumn("row", struct(key, "truth"))
    predictions_df = materialise(model.predict(keyed_df, "row", text_col))
    correct = count_if(col("label") == col("row.truth"))
    total = count("row.truth")
    precision_df = materialise(
        predictions_df.groupBy("label").agg(
            ((correct + 1) / (total + 1)).alias("trust")
        )
    )
    inference_df = predictions_df.filter("row.truth IS NULL").select(
        f"row.{key}", "label", "chance"
    )
    return lookup_join(inference_df, precision_df, "label", spread_by=key).select(
        key, "label", (col("chance") * col("trust")).alias("confidence")
    )
