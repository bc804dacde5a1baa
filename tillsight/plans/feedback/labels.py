"""Sentiment and theme classifiers that need no training.

A labeller is any function from a text column to a label column. The defaults match keywords in
the JVM; a ``pandas_udf`` wrapping a language model is a drop-in replacement.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from tillsight.functions import evaluate_once
from tillsight.functions.arithmetic import rounded_ratio, sum_as_decimal
from tillsight.functions.text import count_matching_keywords, terms
from tillsight.sources.raw import open_tables
from tillsight.sources.warehouse import Warehouse

Labeller = Callable[[Column], Column]

NEGATIVE_TERMS = """
    late delay delayed missing broken failed slow wrong confusing unclear rude useless poor
    frustrating froze lost""".split()
POSITIVE_TERMS = """
    reliable fast quick clear easy smooth helpful friendly excellent great happy thanks
    recommend""".split()

# Keywords for each theme. Ties resolve to the theme listed first.
THEME_KEYWORDS = {
    "settlement_delay": ("settlement", "payout", "deposit", "transfer"),
    "fees_transparency": ("fee", "pricing", "statement", "interchange"),
    "terminal_reliability": ("terminal", "reader", "printer", "firmware"),
    "support_responsiveness": ("support", "help", "agent", "callback"),
    "onboarding": ("application", "underwriting", "paperwork", "identity"),
    "reporting": ("dashboard", "export", "report", "chart"),
    "general_positive": ("excellent", "great", "happy", "service"),
}


def word_list_sentiment(text: Column) -> Column:
    """Label text negative, positive, mixed or neutral by whole-term match, ignoring negation."""

    def classify(tokens: Column) -> Column:
        has_negative, has_positive = (
            arrays_overlap(tokens, lit(words))
            for words in (NEGATIVE_TERMS, POSITIVE_TERMS)
        )
        return (
            when(has_negative, when(has_positive, "mixed").otherwise("negative"))
            .when(has_positive, "positive")
            .when(tokens.isNotNull(), "neutral")
        )

    return evaluate_once(terms(text), classify)


def make_keyword_classifier(
    keywords: Mapping[str, Sequence[str]] = THEME_KEYWORDS,
) -> Labeller:
    """Build a labeller that picks the label matching the most distinct keywords (null if none)."""

    def pick_label(tokens: Column) -> Column:
        scores = [
            struct(
                count_matching_keywords(tokens, words).alias("score"),
                lit(-index).alias("precedence"),
                lit(label).alias("label"),
            )
            for index, (label, words) in enumerate(keywords.items())
        ]
        no_label = expr("struct(0 AS score, 1 AS precedence, string(NULL) AS label)")
        return greatest(no_label, *scores).label

    all_keywords = sorted({word for words in keywords.values() for word in words})
    return lambda text: evaluate_once(
        array_intersect(terms(text), lit(all_keywords)), pick_label
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count rows for each pair of ``recorded_theme`` and ``model_theme``."""
    is_match = (col("recorded_theme") == col("model_theme")).eqNullSafe(True)
    return (
        predictions.groupBy("recorded_theme", "model_theme")
        .agg(count("*").alias("feedback_count"))
        .withColumn("agrees", is_match)
    )


def sentiment_vs_rating(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    scorer: Labeller = word_list_sentiment,
) -> DataFrame:
    """Store each comment's sentiment and return the count and average rating per sentiment."""
    scored = open_tables(spark, data_dir)["merchant_feedback"].select(
        "feedback_id", "rating", scorer(col("feedback_text")).alias("sentiment")
    )
    mean_rating = rounded_ratio(
        sum_as_decimal("rating"), count("rating"), 2, precision=28
    )
    return (
        Warehouse(spark, warehouse_dir)
        .store("feedback_sentiment", scored)
        .groupBy("sentiment")
        .agg(count("*").alias("feedback_count"), mean_rating.alias("avg_rating"))
    )


def theme_zero_shot_confusion(
    spark: SparkSession, data_dir: str, classifier: Labeller | None = None
) -> DataFrame:
    """Return the confusion matrix of themes predicted from text against manually assigned ones."""
    classify = classifier or make_keyword_classifier()
    return confusion_matrix(
        open_tables(spark, data_dir)["merchant_feedback"].select(
            col("feedback_theme").alias("recorded_theme"),
            classify(col("feedback_text")).alias("model_theme"),
        )
    )
