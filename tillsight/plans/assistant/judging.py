"""A rule-based answer judge that produces explainable scores."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exists,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DoubleType

from tillsight.functions.text import split_comma_list, contains_any, count_terms
from tillsight.operators.reshape import explode_records
from tillsight.plans.assistant.claims import sentence_scores
from tillsight.plans.assistant.scoring import (
    join_answers_to_questions,
    extract_numbers,
    with_tool_accuracy,
)
from tillsight.sources.raw import open_tables
from tillsight.sources.sizing import repartition_for_parallelism

Judge = Callable[[DataFrame], DataFrame]

PASS_THRESHOLD = 0.5
PASSING_GRADE = 2
ABSTENTIONS = (
    "found nothing",
    "nothing was recorded",
    "no data",
    "cannot answer",
    "i could not",
)
_FLAW_SCORE_MULTIPLIER = 0.25
_RATIO_QUESTION_PATTERN = r"(?i)\b(share|rate|percentage)\b"


@pandas_udf(ArrayType(DoubleType()))
def _claim_scores(
    questions: pd.Series, keys: pd.Series, answers: pd.Series, kinds: pd.Series
) -> pd.Series:
    return pd.Series(
        map(sentence_scores, questions, keys.fillna(""), answers.fillna(""), kinds)
    )


def score_correctness(answer: Column, expected: Column, claim_scores: Column) -> Column:
    """Score correctness from 0 to 1, or return null if there is no expected answer.

    An answer gets its minimum claim score, and an abstention is correct only when expected.
    Numbers must be within tolerance and have the right unit, month and direction. Lists must be
    in the expected order, and free text must restate the expected answer without negating or
    misquoting it.
    """
    abstains, should_abstain = (
        contains_any(text, *ABSTENTIONS) for text in (answer, expected)
    )
    return (
        when(expected.isNull(), lit(None))
        .when(answer.isNull(), 0.0)
        .when(abstains | should_abstain, (abstains & should_abstain).cast("double"))
        .otherwise(zeroifnull(array_min(claim_scores)))
    )


def consistency_checks(
    question: Column,
    answer: Column,
    answer_type: Column,
    tool_calls: Column,
    claim_scores: Column,
) -> dict[str, Column]:
    """Map each consistency flaw to a condition that detects it, even in a partly correct answer."""
    makes_claim = ~contains_any(answer, *ABSTENTIONS)
    has_source = exists(
        tool_calls, lambda call: ~call.failed.eqNullSafe(True)
    ).eqNullSafe(True)
    expects_number = answer_type == "exact_numeric"
    expects_list = answer_type == "ranked_list"
    expects_ratio = expects_number & question.rlike(_RATIO_QUESTION_PATTERN)
    min_number = array_min(extract_numbers(answer).cast("array<double>"))
    ranked_items = _parse_ranked_items(answer)
    return {
        "no tool call supports it": makes_claim & ~has_source,
        "gives no figure": expects_number & makes_claim & min_number.isNull(),
        "gives a share above 100%": expects_ratio & (min_number > 100),
        "ranks an item twice": expects_list
        & (ranked_items != array_distinct(ranked_items)),
        "contradicts itself": array_max(claim_scores) - array_min(claim_scores)
        >= PASS_THRESHOLD,
    }


def rule_judge(answers: DataFrame) -> DataFrame:
    """Add ``answer_correctness``, ``flaws`` and ``logical_consistency`` (penalised per flaw)."""
    answer = col("answer_text")
    answer_type = col("answer_type")
    scores = col("claim_scores")
    checks = consistency_checks(
        col("question"), answer, answer_type, col("tool_calls"), scores
    )
    failed_checks = array_compact(
        array(*[when(condition, flaw) for flaw, condition in checks.items()])
    )
    scores_expr = _claim_scores("question", "expected_answer", answer, answer_type)
    scored_df = answers.withColumn("claim_scores", scores_expr)
    return scored_df.withColumn(
        "flaws", when(count_terms(answer) > 0, failed_checks)
    ).withColumns(
        {
            "answer_correctness": score_correctness(
                answer, col("expected_answer"), scores
            ),
            "logical_consistency": zeroifnull(
                F.pow(_FLAW_SCORE_MULTIPLIER, array_size("flaws"))
            ),
            "flaws": coalesce(array_join("flaws", "; "), lit("says nothing")),
        }
    )


def eval_judged_answers(
    spark: SparkSession, data_dir: str, judge: Judge = rule_judge
) -> DataFrame:
    """Score every answer for correctness and logical consistency, using a pluggable judge."""
    answers = repartition_for_parallelism(
        join_answers_to_questions(open_tables(spark, data_dir))
    )
    return judge(answers).select(
        "answer_id",
        "run_name",
        "question_id",
        "answer_type",
        "answer_correctness",
        "logical_consistency",
        "flaws",
    )


def eval_run_scorecard(
    spark: SparkSession, data_dir: str, judge: Judge = rule_judge
) -> DataFrame:
    """Compute the mean score and number of failing answers per evaluation run and metric."""
    answers = repartition_for_parallelism(
        join_answers_to_questions(open_tables(spark, data_dir))
    )
    scores = {
        "answer_correctness": col("answer_correctness"),
        "logical_consistency": col("logical_consistency"),
        "tool_selection_accuracy": col("accuracy"),
    }
    metric_scores = explode_records(
        {"metric_name": name, "score": score} for name, score in scores.items()
    )
    return (
        with_tool_accuracy(judge(answers))
        .select("run_name", metric_scores)
        .groupBy("run_name", "metric_name")
        .agg(
            count("score").alias("scored_answers"),
            avg("score").alias("mean_score"),
            count_if(col("score") < PASS_THRESHOLD).alias("failing_answers"),
        )
    )


def judge_agreement(
    spark: SparkSession, data_dir: str, judge: Judge = rule_judge
) -> DataFrame:
    """Measure the pass/fail agreement rate between a judge and human grades."""
    # Reviews lack these columns: infer the type from the expected answer and assume a
    # successful tool call.
    default_cols = {
        "answer_type": lit(None).cast("string"),
        "tool_calls": array(struct(lit(False).alias("failed"))),
    }
    reviews = repartition_for_parallelism(
        open_tables(spark, data_dir)["reviewed_answers"]
    ).withColumns(default_cols)
    grade_cols = {
        "answer_correctness": "hand_correctness",
        "logical_consistency": "hand_consistency",
    }
    verdicts = explode_records(
        {
            "metric_name": metric,
            "by_judge": col(metric) >= PASS_THRESHOLD,
            "by_hand": col(grade_col) >= PASSING_GRADE,
        }
        for metric, grade_col in grade_cols.items()
    )
    judge_passed = col("by_judge")
    human_passed = col("by_hand")
    return (
        judge(reviews)
        .select(verdicts)
        .dropna()
        .groupBy("metric_name")
        .agg(
            count("*").alias("graded_answers"),
            count_if(judge_passed & ~human_passed).alias("passed_by_judge_only"),
            count_if(human_passed & ~judge_passed).alias("passed_by_hand_only"),
            (100 * avg((judge_passed == human_passed).cast("int"))).alias(
                "agreement_pct"
            ),
        )
    )


def _parse_ranked_items(text: Column) -> Column:
    return split_comma_list(regexp_replace(lower(text), r"\bthen\b|[;.]", ","))
