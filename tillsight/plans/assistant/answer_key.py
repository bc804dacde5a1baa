"""Evaluation inputs: questions and ground-truth answers derived from the data."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    get_json_object,
    lit,
    min_by,
    struct,
    substring,
    to_json,
    transform,
)

from tillsight.functions.arithmetic import percent, rounded_percent, sum_or_zero
from tillsight.functions.payments import attempt_aggregates, auth_month, retained_fee
from tillsight.functions.text import split_comma_list, contains_any
from tillsight.operators.incremental import combine_partials
from tillsight.operators.joins import union_all
from tillsight.plans.feedback.complaints import get_low_rated_feedback
from tillsight.sources.raw import RawTables, open_tables
from tillsight.sources.scratch import materialise
from tillsight.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

KNOWN_MISTAKE_PREFIX = " The response must not make this mistake: "


def eval_input_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each question with a JSON document of its expected answer and expected tool calls."""
    tools = split_comma_list("expected_tools")
    invocations = transform(tools, lambda name: struct(name.alias("tool_name")))
    ground_truth = struct(
        concat("expected_answer", lit(KNOWN_MISTAKE_PREFIX), "trap").alias(
            "ground_truth_output"
        ),
        invocations.alias("ground_truth_invocations"),
    )
    inputs_df = (
        open_tables(spark, data_dir)["eval_questions"]
        .filter(col("expected_tools").isNotNull())
        .select(
            "question_id",
            col("question").alias("input_query"),
            to_json(ground_truth, {"ignoreNullFields": "true"}).alias("ground_truth"),
        )
    )
    stored_df = Warehouse(spark, warehouse_dir).store("eval_input", inputs_df)
    json_paths = ("$.ground_truth_output", "$.ground_truth_invocations[0]")
    non_null_counts = [
        count(get_json_object("ground_truth", path)) for path in json_paths
    ]
    counts = stored_df.agg(count("*"), *non_null_counts).first()
    log.info("evaluation input: %d rows, %d with an answer, %d with tools", *counts)
    return stored_df


def eval_ground_truth(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute ground-truth answers to the standard questions from the data and write them."""
    tables = open_tables(spark, data_dir)
    cube = materialise(_build_authorisation_cube(tables))
    known_merchant_approvals = cube.filter("is_known AND approved_count > 0")
    volume = sum_or_zero("processed_volume_eur")
    settlement_complaints = get_low_rated_feedback(tables).filter(
        contains_any("feedback_text", "settlement")
    )
    answers = {
        "lowest_approval_month": _lowest_approval_month(cube),
        "net_fee_revenue": tables["fee_lines"].agg(
            lit("all"), sum_or_zero(retained_fee())
        ),
        "low_rated_settlement_feedback": settlement_complaints.agg(
            lit("all"), count("*")
        ),
        "volume_by_region": known_merchant_approvals.groupBy("acquiring_region").agg(
            volume
        ),
        "volume_by_segment": known_merchant_approvals.groupBy("merchant_segment").agg(
            volume
        ),
        "top_august_decline_reason": _top_decline_reason(cube, date(2025, 8, 1)),
    }
    answer_key = union_all(
        df.toDF("item", "value").select(
            lit(question).alias("question"),
            "item",
            col("value").cast("decimal(28,2)").alias("answer_value"),
        )
        for question, df in answers.items()
    )
    return Warehouse(spark, warehouse_dir).store("eval_answer_key", answer_key)


def _build_authorisation_cube(tables: RawTables) -> DataFrame:
    """Build a small aggregate cube in one pass, shared by all authorisation answers."""
    dimensions = [
        "auth_month",
        "decline_reason",
        "acquiring_region",
        "merchant_segment",
        "is_known",
    ]
    merchant_totals = (
        tables.attempts()
        .groupBy("merchant_id", auth_month(), "decline_reason")
        .agg(*attempt_aggregates())
        .join(
            tables["merchants"].withColumn("is_known", lit(True)), "merchant_id", "left"
        )
    )
    measures = ["auth_attempts", "approved_count", "processed_volume_eur"]
    return combine_partials(merchant_totals.select(*dimensions, *measures), dimensions)


def _lowest_approval_month(cube: DataFrame) -> DataFrame:
    return (
        combine_partials(
            cube.select("auth_month", "approved_count", "auth_attempts"), ["auth_month"]
        )
        .orderBy(percent("approved_count", "auth_attempts"), "auth_month")
        .limit(1)
        .select(
            substring(col("auth_month").cast("string"), 1, 7),
            rounded_percent("approved_count", "auth_attempts", 2),
        )
    )


def _top_decline_reason(cube: DataFrame, month: date) -> DataFrame:
    declines = col("declines")
    return (
        cube.filter(
            (col("auth_month") == lit(month)) & col("decline_reason").isNotNull()
        )
        .groupBy("auth_month", "decline_reason")
        .agg(F.sum("auth_attempts").alias("declines"))
        .groupBy("auth_month")
        .agg(
            min_by("decline_reason", struct(-declines, "decline_reason")),
            rounded_percent(F.max(declines), F.sum(declines), 2),
        )
        .drop("auth_month")
    )
