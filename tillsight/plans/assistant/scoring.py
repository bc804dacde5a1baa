"""Evaluation metrics for the assistant's answers and tool calls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_extract_all,
    replace,
    struct,
    transform,
    translate,
    when,
)

from tillsight.functions import ColumnOrName
from tillsight.functions.arithmetic import divide_or_zero
from tillsight.functions.text import split_comma_list
from tillsight.operators.joins import lookup_join
from tillsight.sources.raw import RawTables, open_tables

NUMBER_PATTERN = "[0-9]+(?:,[0-9]{3})*(?:[.][0-9]+)?M?"
# A number is correct if its relative error is at most 1 / TOLERANCE_DIVISOR.
TOLERANCE_DIVISOR = 200

_DECIMAL_TYPE = "decimal(33,12)"


def extract_numbers(text: ColumnOrName) -> Column:
    """Extract numbers as castable strings, removing commas and replacing ``M`` with ``E6``."""
    matches = regexp_extract_all(text, lit(NUMBER_PATTERN), 0)
    return transform(
        matches, lambda number: replace(translate(number, ",", ""), lit("M"), lit("E6"))
    )


def contains_number(text: ColumnOrName, expected: Column) -> Column:
    """Check whether the text contains a number within tolerance of ``expected``; never null."""

    def is_close(number: Column) -> Column:
        def within_tolerance(data_type: str) -> Column:
            target = expected.try_cast(data_type)
            return (
                F.abs(number.try_cast(data_type) - target) * TOLERANCE_DIVISOR <= target
            )

        return coalesce(within_tolerance(_DECIMAL_TYPE), within_tolerance("double"))

    return exists(extract_numbers(text), is_close).eqNullSafe(True)


def join_answers_to_questions(tables: RawTables) -> DataFrame:
    """Join answers to questions on ``question_id``, dropping unmatched answers."""
    return lookup_join(
        tables["eval_answers"],
        tables["eval_questions"],
        "question_id",
        spread_by="answer_id",
    )


def with_tool_accuracy(answers: DataFrame) -> DataFrame:
    """Add tool call counts and ``accuracy``, computed as matched / max(expected, actual)."""
    expected = col("expected")
    called = col("called")

    def count_calls(names: Column, name: Column) -> Column:
        return array_size(names) - array_size(array_remove(names, name))

    matched_count = aggregate(
        array_distinct(expected),
        lit(0),
        lambda acc, name: acc
        + least(count_calls(expected, name), count_calls(called, name)),
    )
    return (
        answers.withColumn("expected", split_comma_list("expected_tools"))
        .withColumn("called", coalesce("tool_calls.tool_name", array()))
        .select(
            *answers.columns,
            array_size(expected).alias("expected_count"),
            array_size(called).alias("actual_count"),
            matched_count.alias("matched_count"),
        )
        .withColumn(
            "accuracy",
            divide_or_zero("matched_count", greatest("expected_count", "actual_count")),
        )
    )


def tool_selection_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each answer's tool calls against the expected calls, penalising extra calls too."""
    return with_tool_accuracy(
        join_answers_to_questions(open_tables(spark, data_dir))
    ).select(
        "answer_id",
        "run_name",
        "question_id",
        "expected_count",
        "actual_count",
        "matched_count",
        "accuracy",
    )


def agent_tool_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call counts, failures, token usage and latency by run and tool."""
    return (
        open_tables(spark, data_dir)["eval_answers"]
        .select("answer_id", "run_name", explode("tool_calls").alias("call"))
        .groupBy("run_name", "call.tool_name")
        .agg(
            count("*").alias("call_count"),
            count_distinct("answer_id").alias("answer_count"),
            count_if("call.failed").alias("failed_calls"),
            F.sum("call.tokens").alias("total_tokens"),
            avg("call.latency_ms").alias("avg_latency_ms"),
            F.max("call.latency_ms").alias("max_latency_ms"),
        )
    )


def eval_run_comparison(
    spark: SparkSession,
    data_dir: str,
    baseline: str = "baseline",
    candidate: str = "candidate",
) -> DataFrame:
    """Compare two runs by checking their latest answer to each numeric question."""
    tables = open_tables(spark, data_dir)
    runs = {"baseline_correct": baseline, "candidate_correct": candidate}
    answer = struct("answered_at", "answer_id", "answer_text")
    latest = [
        F.max(when(col("run_name") == runs[name], answer)).alias(name) for name in runs
    ]
    latest_answers = (
        tables["eval_answers"]
        .filter(col("run_name").isin(baseline, candidate))
        .groupBy("question_id")
        .agg(*latest)
    )
    expected = col("expected")
    correctness_cols = [
        when(isnotnull(name), contains_number(f"{name}.answer_text", expected)).alias(
            name
        )
        for name in runs
    ]
    baseline_correct, candidate_correct = map(col, runs)
    verdict = (
        when(baseline_correct.isNull() | candidate_correct.isNull(), "incomplete")
        .when(baseline_correct == candidate_correct, "same")
        .when(candidate_correct, "improved")
        .otherwise("regressed")
    )
    return (
        tables["eval_questions"]
        .filter(col("answer_type") == "exact_numeric")
        .filter(col("expected_answer").rlike(NUMBER_PATTERN))
        .select("question_id", extract_numbers("expected_answer")[0].alias("expected"))
        .join(latest_answers, "question_id", "left")
        .select(
            "question_id",
            expected.cast("double").alias("expected_value"),
            *correctness_cols,
        )
        .withColumn("verdict", verdict)
    )
