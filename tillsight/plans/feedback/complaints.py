"""Digests and summaries of low-rated feedback, for language models or human review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    format_number,
    format_string,
    lit,
    min_by,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tillsight.functions.arithmetic import sum_or_zero
from tillsight.functions.text import contains_any, normalise_whitespace
from tillsight.operators.ranking import number_rows
from tillsight.plans.feedback.labels import THEME_KEYWORDS, make_keyword_classifier
from tillsight.sources.raw import RawTables, open_tables
from tillsight.sources.scratch import materialise

LOW_RATING_BELOW = 3
DIGEST_SEPARATOR = "\n---\n"
PROBLEM_KEYWORDS = {
    theme: words
    for theme, words in THEME_KEYWORDS.items()
    if theme != "general_positive"
}
CHURN_KEYWORDS = ("other provider", "cancel", "close our account", "competitor")

_EURO_AMOUNT = r"(?i)(?:EUR|€)\h?([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)"
_SENTENCE_END = r"[.!?]+(?:\s+|\z)"


def get_low_rated_feedback(tables: RawTables) -> DataFrame:
    """Return feedback rated below three stars."""
    return tables["merchant_feedback"].filter(col("rating") < LOW_RATING_BELOW)


def negative_feedback_digest(
    spark: SparkSession, data_dir: str, digest_size: int = 40
) -> DataFrame:
    """Batch low-rated comments into digests per theme, so one model call can process many."""
    comments = (
        get_low_rated_feedback(open_tables(spark, data_dir))
        .filter(col("feedback_text").isNotNull())
        .select("feedback_theme", "feedback_id", "feedback_text")
    )
    sorted_comments = sort_array(collect_list(struct("place", "feedback_text")))
    return (
        number_rows(comments, ["feedback_theme"], ["feedback_id"], "place")
        .groupBy(
            "feedback_theme",
            expr(f"(place - 1) div {digest_size} + 1").alias("digest_no"),
        )
        .agg(
            count("*").cast("int").alias("comment_count"),
            F.min("feedback_id").alias("first_feedback_id"),
            array_join(sorted_comments.feedback_text, DIGEST_SEPARATOR).alias("digest"),
        )
    )


def negative_feedback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the costliest problem in low-rated feedback in at most four sentences.

    A problem's cost is the sum of the largest euro amount in each comment. Ties are broken by
    churn mentions, then comment count. Comments are deduplicated per merchant. The summary is
    built from these aggregates and the most frequent complaint, so each statement is verifiable.
    """
    text = col("feedback_text")
    theme = col("feedback_theme")
    classify_problem = make_keyword_classifier(PROBLEM_KEYWORDS)
    problem = when(theme.isin(*PROBLEM_KEYWORDS), theme).otherwise(
        classify_problem(text)
    )
    comments = materialise(
        get_low_rated_feedback(open_tables(spark, data_dir))
        .filter(text.isNotNull())
        .select(
            coalesce(problem, lit("unclassified")).alias("problem"), "merchant_id", text
        )
        .distinct()
    )
    top_problem = (
        comments.groupBy("problem")
        .agg(
            sum_or_zero(_extract_max_amount(text)).alias("stated_cost_eur"),
            count_if(contains_any(text, *CHURN_KEYWORDS)).alias("threats_to_leave"),
            count("*").alias("comment_count"),
            count_distinct("merchant_id").alias("merchant_count"),
        )
        .orderBy(
            *map(desc, ["stated_cost_eur", "threats_to_leave", "comment_count"]),
            "problem",
        )
        .limit(1)
    )
    sentences = split(normalise_whitespace(text), _SENTENCE_END)
    top_complaint = (
        comments.join(broadcast(top_problem), "problem", "left_semi")
        .select("problem", explode(sentences).alias("sentence"))
        .filter(classify_problem(col("sentence")) == col("problem"))
        .groupBy("problem", "sentence")
        .count()
        .groupBy("problem")
        .agg(min_by("sentence", struct(-col("count"), "sentence")).alias("evidence"))
    )
    summary = concat_ws(
        " ",
        format_string("The most costly problem is %s.", translate("problem", "_", " ")),
        format_string(
            "It drew %d low-rated comments from %d merchants, which name EUR %s in all.",
            "comment_count",
            "merchant_count",
            format_number("stated_cost_eur", 0),
        ),
        format_string(
            "In %d of them the merchant talks of leaving.", "threats_to_leave"
        ),
        concat(lit('The commonest complaint is "'), "evidence", lit('".')),
    )
    return top_problem.join(top_complaint, "problem", "left").withColumn(
        "summary", summary
    )


def _extract_max_amount(text: Column) -> Column:
    amounts = regexp_extract_all(text, lit(_EURO_AMOUNT))
    return array_max(
        transform(
            amounts, lambda amount: translate(amount, ",", "").try_cast("decimal(18,2)")
        )
    )
