"""Sentiment and theme classifiers that use the comment text as their only input feature."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, try_element_at, when

from tillsight.operators.naive_bayes import predict_with_confidence
from tillsight.operators.text_classifier import train_classifier
from tillsight.plans.feedback.labels import confusion_matrix
from tillsight.plans.learning import SCORING_START
from tillsight.sources.raw import open_tables
from tillsight.sources.warehouse import Warehouse


def feedback_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    scoring_start: date = SCORING_START,
) -> DataFrame:
    """Train on rated comments before ``scoring_start``; write sentiment scores for later ones."""
    train_df, scoring_df = _split_feedback(spark, data_dir, scoring_start)
    rating = col("rating")
    probabilities = col("chances")
    label_conditions = {"negative": rating.isin(1, 2), "positive": rating.isin(4, 5)}
    score = coalesce(
        try_element_at(probabilities, lit("positive")),
        1 - try_element_at(probabilities, lit("negative")),
        lit(0.5),
    )
    sentiment = when(col("positive_score") >= 0.5, "positive").otherwise("negative")
    scored = (
        train_classifier(train_df, "feedback_text", **label_conditions)
        .score(scoring_df, "feedback_text")
        .select("feedback_id", "rating", score.alias("positive_score"))
        .withColumn("sentiment", sentiment)
    )
    return Warehouse(spark, warehouse_dir).store("feedback_sentiment_scores", scored)


def feedback_theme_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    scoring_start: date = SCORING_START,
) -> DataFrame:
    """Train on earlier comments and predict themes for later ones to find suspect manual labels.

    The confusion matrix of recorded and predicted themes is stored as ``feedback_theme_confusion``.
    """
    train_df, scoring_df = _split_feedback(spark, data_dir, scoring_start)
    predictions = predict_with_confidence(
        train_df, scoring_df, "feedback_id", "feedback_text", "feedback_theme"
    )
    labelled = scoring_df.join(predictions, "feedback_id", "left").selectExpr(
        "feedback_id",
        "feedback_theme AS recorded_theme",
        "label AS model_theme",
        "confidence",
    )
    warehouse = Warehouse(spark, warehouse_dir)
    written = warehouse.store("feedback_theme_labels", labelled)
    warehouse.store("feedback_theme_confusion", confusion_matrix(written))
    return written


def _split_feedback(
    spark: SparkSession, data_dir: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    feedback = open_tables(spark, data_dir)["merchant_feedback"].dropna(
        subset=["feedback_text"]
    )
    is_before_cutoff = col("feedback_date") < lit(cutoff)
    return feedback.filter(is_before_cutoff), feedback.filter(~is_before_cutoff)
