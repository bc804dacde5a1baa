"""Batch question answering with role-based access control for each caller."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    left,
    lit,
    nullif,
    size,
    transform,
    try_element_at,
    when,
)

from tillsight.functions.payments import auth_month
from tillsight.functions.text import terms
from tillsight.operators.joins import lookup_join, union_all
from tillsight.operators.keyword_search import ALL_SCOPES
from tillsight.operators.ranking import number_rows
from tillsight.plans.assistant.routing import (
    MONTH,
    NOT_UNDERSTOOD,
    REQUEST_SCHEMA,
    with_requests,
)
from tillsight.plans.assistant.tools import ANSWER_SCHEMA, tool_calls
from tillsight.plans.assistant.vocabulary import read_vocabulary
from tillsight.plans.governance.access import standard_policies
from tillsight.session import run_concurrently
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.policies import PUBLIC, PolicyRegistry
from tillsight.sources.raw import RawTables, open_tables
from tillsight.sources.scratch import materialise
from tillsight.sources.warehouse import Warehouse


def answer_questions(
    questions: DataFrame, tables: RawTables, policies: PolicyRegistry
) -> DataFrame:
    """Answer each ``question`` from the data its ``role_name`` can access, or report why not.

    An answer has one row per metric value, including every group of a breakdown, and one per
    top-ranked document. ``subject`` is the metric or corpus, ``label`` the group or document id,
    and ``position`` the rank. A comparison has two values of ``period``.

    An unanswered question has one row, whose ``status`` is ``not_understood`` (unparsed words
    match no merchant group visible to the caller), ``fan_out``, ``not_applicable``,
    ``outside_period``, ``no_data`` or ``no_access``. ``detail`` gives the reason or a caveat.
    """
    effective_role = lit(PUBLIC)
    for role, representative_role in policies.stand_ins().items():
        effective_role = when(col("role_name") == role, representative_role).otherwise(
            effective_role
        )
    vocabulary = read_vocabulary(tables["glossary"])
    routed_df = materialise(
        with_requests(questions, vocabulary).withColumn("audience", effective_role)
    )
    month_range = (
        tables["authorisations"].agg(F.min(auth_month()), F.max(auth_month())).first()
    )

    def answer_for_role(role: str) -> DataFrame:
        role_questions = routed_df.filter(col("audience") == role)
        replies = _build_replies(
            role_questions.select("request").distinct(),
            policies.as_role(tables, role),
            month_range,
        )
        return lookup_join(role_questions, replies, "request", spread_by="question_id")

    roles = [role for (role,) in routed_df.select("audience").distinct().collect()] or [
        PUBLIC
    ]
    return union_all(
        run_concurrently(
            tables.spark, *[partial(answer_for_role, role) for role in roles]
        )
    ).select(
        *(
            "question_id",
            "role_name",
            "question",
            "status",
            "detail",
            "tool_name",
            "subject",
        ),
        *("period", "label", "position", "answer_value", "answer_text"),
    )


def natural_language_questions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    role: str = "ACCOUNTADMIN",
) -> DataFrame:
    """Answer the evaluation questions as ``role``, using metrics, documents or both."""
    tables = open_tables(spark, data_dir)
    expects_number = col("answer_type").eqNullSafe("cross_modal").alias("wants_figure")
    questions = tables["eval_questions"].select(
        "question_id", lit(role).alias("role_name"), "question", expects_number
    )
    return answer_questions(
        questions, tables, standard_policies(Warehouse(spark, warehouse_dir))
    )


def assistant_answers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Answer the questions users submitted to the assistant, each under its caller's role."""
    tables = open_tables(spark, data_dir)
    questions = tables["assistant_questions"].withColumn("wants_figure", lit(False))
    return answer_questions(
        questions, tables, standard_policies(Warehouse(spark, warehouse_dir))
    )


def _build_replies(
    distinct_requests: DataFrame, tables: RawTables, month_range: tuple
) -> DataFrame:
    """Build the reply rows for each distinct request from the data visible in ``tables``."""
    requests = (
        distinct_requests.withColumn("parts", from_json("request", REQUEST_SCHEMA))
        .select("request", "parts.*")
        .withColumn("scope", coalesce("name", lit(ALL_SCOPES)))
    )
    group_members = materialise(
        tables["merchant_groups"]
        .select(array_join(terms("group_name"), " ").alias("scope"), "merchant_id")
        .join(requests, "scope", "left_semi")
        .distinct()
        .join(tables["merchants"], "merchant_id", "left_semi")
    )
    visible_groups = group_members.select(
        "scope", lit(True).alias("is_group")
    ).distinct()
    has_unknown_words = col("name").isNotNull() & col("is_group").isNull()
    access_denied = lit(
        tables.hides_rows_of("merchants") and tables["merchants"].isEmpty()
    )
    refusal_cols = {
        "refusal": when(access_denied, "no_access").when(
            has_unknown_words, NOT_UNDERSTOOD
        ),
        "detail": when(access_denied, "the role may see no merchant").when(
            has_unknown_words, concat(lit("unknown words: "), "name")
        ),
    }
    refusal_cols = {
        name: override.otherwise(col(name)) for name, override in refusal_cols.items()
    }
    requests = materialise(
        requests.join(visible_groups, "scope", "left").withColumns(refusal_cols)
    )

    answers = _ranked_answers(requests.filter("refusal IS NULL"), tables, group_members)
    months = try_element_at("filters", lit(MONTH))
    out_of_range = _months_out_of_range(months, *month_range)
    status = coalesce(
        "refusal",
        when(col("position").isNotNull(), "answered"),
        when(size(out_of_range) == size(months), "outside_period").otherwise("no_data"),
    )
    caveat = concat(lit("no data for "), array_join(out_of_range, ", "))
    detail = nullif(
        concat_ws("; ", "detail", when(size(out_of_range) > 0, caveat)), lit("")
    )
    status_cols = status.alias("status"), detail.alias("detail")
    return materialise(
        requests.join(answers, "request", "left").select(*status_cols, *answers.columns)
    )


def _ranked_answers(
    requests: DataFrame, tables: RawTables, group_members: DataFrame
) -> DataFrame:
    def run_tool(call: Callable[[], DataFrame]) -> DataFrame:
        return materialise(call())

    calls = [
        partial(run_tool, call) for call in tool_calls(requests, tables, group_members)
    ]
    empty_df = create_local_dataframe(tables.spark, [], ANSWER_SCHEMA)
    answers = union_all([empty_df, *run_concurrently(tables.spark, *calls)])
    order_cols = ["is_blank", "merit", "label"]
    return number_rows(
        answers, ["request", "subject", "period"], order_cols, "position"
    )


def _months_out_of_range(months: Column, first_month, last_month) -> Column:
    """Return the months outside the authorisations' date range, formatted as yyyy-MM."""
    out_of_range = F.filter(
        months, lambda month: ~month.between(str(first_month), str(last_month))
    )
    return transform(out_of_range, lambda month: left(month, lit(7)))
