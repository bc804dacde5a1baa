"""Test question answering, answer evaluation and summaries against manually computed results.

The questions, answers and comments are synthetic test data.
"""

import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import product

import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf

from tests.support import (
    assert_same_rows,
    attempt,
    make_fee_line,
    collect_sorted_rows,
    run_sql,
)
from tillsight.plans.assistant.judging import (
    eval_judged_answers,
    eval_run_scorecard,
    judge_agreement,
)
from tillsight.plans.assistant.questions import (
    assistant_answers,
    natural_language_questions,
)
from tillsight.plans.assistant.scoring import tool_selection_accuracy
from tillsight.plans.feedback.complaints import negative_feedback_summary
from tillsight.plans.feedback.labels import (
    make_keyword_classifier,
    sentiment_vs_rating,
    theme_zero_shot_confusion,
)

MANAGER = "SOUTHERN_EUROPE_MANAGER"
MONTHS = {"May": 5, "June": 6, "July": 7, "August": 8}
GLOSSARY = [
    *(
        (name, "filter", "month", [f"2025-{number:02d}"])
        for name, number in MONTHS.items()
    ),
    *(
        (name, "filter", "acquiring_region", [name])
        for name in ("DACH", "Southern Europe")
    ),
    ("Nuvrand", "filter", "card_scheme", ["Nuvrand"]),
    ("rated below 3", "filter", "rating", ["0", "1", "2"]),
    ("segment", "dimension", "merchant_segment", []),
    ("date", "dimension", "date", []),
    ("take by card", "metric", "processed_volume", []),
    ("pay in fees", "metric", "total_fees", []),
]
# Expected answer or status per question, as (administrator, regional manager).
QUESTIONS = {
    "May I see the processed volume?": ("177", "140"),
    "What was processed volume in DACH?": ("37", "no_data"),
    "what was processed volume in august?": ("7", "0"),
    "What was processed volume from June to August?": ("177", "140"),
    "What was processed volume in June and August?": ("47", "40"),
    "Volume for DACH or Southern Europe, for Nuvrand, please.": ("107", "100"),
    "Show volume by region and segment.": (
        "Southern Europe / SMB 140; DACH / SMB 30; DACH / (none) 7",
        "Southern Europe / SMB 140",
    ),
    "Give me total fees and merchant count.": ("3; 3", "1; 1"),
    "How much did Olá Holdings take by card in July?": ("130", "100"),
    "How much did Olá Holdings pay in fees in July?": ("3", "1"),
    "How much did Nord Holdings lose to disputes in August?": ("7", "not_understood"),
    "What was our net fee revenue across the whole period?": ("1", "1"),
    "Which month had the lowest approval rate?": (
        "2025-08-01 50; 2025-06-01 100; 2025-07-01 100",
        "2025-08-01 0; 2025-06-01 100; 2025-07-01 100",
    ),
    "The most common decline reason in August, compared with the other months?": (
        "named months Expired 1; named months (none) 1; other months (none) 3",
        "named months Expired 1; other months (none) 2",
    ),
    "Approval rates dipped in August. What happened, and why?": ("C2; 50", "C2; 0"),
    "What did Olá Holdings tell us about the late payout in July?": ("F2; F1", "F1"),
    "Find feedback rated below 3 mentioning payout.": ("F3; F1", "F1"),
    "Show support cases about the printer.": ("C1", "no_data"),
    "What was the volume in May?": ("outside_period",) * 2,
    "What was the approval rate for Visa?": ("not_understood",) * 2,
    "Show volume except for DACH.": ("not_understood",) * 2,
    "Show cases about the printer in Narnia.": ("not_understood",) * 2,
    "Find cases rated below 3 about the printer.": ("not_applicable",) * 2,
    "Show volume by fee type.": ("fan_out",) * 2,
    "How many merchants in July?": ("fan_out",) * 2,
    "Will it rain?": ("not_understood",) * 2,
    None: ("not_understood",) * 2,
}


def comment(feedback_id, text, rating=1, merchant_id=1, **extra_fields):
    base_fields = {"feedback_id": feedback_id, "feedback_text": text, "rating": rating}
    return {**base_fields, "merchant_id": merchant_id, **extra_fields}


def asked(questions, roles):
    pairs = enumerate(product(questions, roles))
    rows = [
        dict(question_id=i, question=text, role_name=role) for i, (text, role) in pairs
    ]
    columns = "phrase", "kind", "target", "allowed_values"
    return {
        "assistant_questions": rows,
        "glossary": [dict(zip(columns, entry)) for entry in GLOSSARY],
    }


def summarise_answer(row):
    metric_value = f"{row.answer_value:g}" if row.tool_name == "metric_lookup" else None
    return " ".join(filter(None, (row.period, row.label, metric_value))) or row.status


def test_questions_return_expected_answer_or_status_per_role(spark, tables_of):
    july, august = date(2025, 7, 9), date(2025, 8, 2)
    profiles = [(1, "Southern Europe", "SMB"), (2, "DACH", "SMB"), (3, "DACH", None)]
    members = [
        ("Olá Holdings", 1),
        ("Olá Holdings", 1),
        (" olá holdings", 2),
        ("Nord Holdings", 3),
    ]
    cases = [
        (3, july, "Printer jams"),
        (1, august, "Issuer down"),
        (1, july, "Issuer down"),
    ]
    data_dir = tables_of(
        **asked(QUESTIONS, ["SYSADMIN", MANAGER, None]),
        merchants=[
            dict(
                merchant_id=merchant, acquiring_region=region, merchant_segment=segment
            )
            for merchant, region, segment in profiles
        ],
        merchant_groups=[
            dict(group_name=name, merchant_id=merchant) for name, merchant in members
        ],
        authorisations=[
            attempt("a", 1, amount="100", card_scheme="Nuvrand"),
            attempt("b", 2, amount="30"),
            attempt("c", 1, "2025-08-01", result="Declined", decline_reason="Expired"),
            attempt(
                "d", 3, "2025-08-01", "7", chargeback_flag=True, card_scheme="Nuvrand"
            ),
            attempt("e", 1, "2025-06-30", "40"),
        ],
        fee_lines=[
            make_fee_line("1", "a", "1"),
            make_fee_line("2", "b", "2", "Pass-through"),
        ],
        merchant_feedback=[
            comment("F1", "The payout is short", feedback_date=july),
            comment("F2", "Late payout", 4, 2, feedback_date=july),
            comment("F3", "Late payout", 1, 3, feedback_date=july),
        ],
        support_cases=[
            dict(case_id=f"C{i}", merchant_id=merchant, opened_date=day, case_text=text)
            for i, (merchant, day, text) in enumerate(cases, 1)
        ],
    )
    answers_df = assistant_answers(spark, data_dir)
    summaries = defaultdict(list)
    for row in answers_df.orderBy("subject", "period", "position").collect():
        summaries[row.question, row.role_name].append(summarise_answer(row))
    for question, expected in QUESTIONS.items():
        actual = [
            "; ".join(summaries[question, role]) for role in ("SYSADMIN", MANAGER, None)
        ]
        assert actual == [*expected, "no_access"], question


def test_breakdown_includes_all_groups(spark, tables_of):
    days = [str(date(2025, 6, 1) + timedelta(days=i)) for i in range(120)]
    attempts = [
        attempt(day, day=day, amount=str(200 - i)) for i, day in enumerate(days)
    ]
    data_dir = tables_of(
        **asked(["Show volume by date."], ["SYSADMIN"]), authorisations=attempts
    )
    actual = collect_sorted_rows(
        assistant_answers(spark, data_dir), "position", "label", "answer_value"
    )
    assert actual == [(i + 1, day, 200 - i) for i, day in enumerate(days)]


def test_sample_questions_are_answered_and_processed_volume_matches_sql(
    spark, large_dir
):
    answers = natural_language_questions(spark, large_dir).collect()
    rejected = [row for row in answers if row.status not in ("answered", "no_data")]
    assert len(rejected) < 0.1 * len({row.question_id for row in answers})
    assert all(re.match(r"unknown words: \w+ holdings", row.detail) for row in rejected)
    _, expected = run_sql(
        large_dir,
        """
        SELECT question_id, sum(auth_amount * if(auth_result = 'Approved', 1, 0))::DOUBLE
        FROM (SELECT DISTINCT * FROM authorisations) JOIN merchants USING (merchant_id)
        JOIN (SELECT DISTINCT lower(trim(group_name)) AS name, merchant_id FROM merchant_groups)
            USING (merchant_id)
        JOIN eval_questions ON lower(question) = lower(
            printf('How much did %s take by card in %s?', name, monthname(auth_timestamp)))
        GROUP BY ALL""",
    )
    volume_rows = [
        row for row in answers if "take by card" in row.question and row.position
    ]
    assert expected and {
        row.question_id: row.answer_value for row in volume_rows
    } == dict(expected)


def test_judge_returns_scores_with_explanations(spark, tables_of):
    success = [{"tool_name": "lookup"}]
    failure = [{"tool_name": "lookup", "failed": True}]
    combined_reasons = "no tool call supports it; gives no figure"
    cases = [
        ("exact_numeric", "90% of them", "In 2025: 90.4", success, (1, 1, "")),
        (
            "exact_numeric",
            "90% of them",
            "137",
            success,
            (0, 0.25, "gives a share above 100%"),
        ),
        (
            "exact_numeric",
            "90% of them",
            "Most",
            failure,
            (0, 0.0625, combined_reasons),
        ),
        (
            "exact_numeric",
            "90% of them",
            "90%. Or 80%.",
            success,
            (0, 0.25, "contradicts itself"),
        ),
        (
            "exact_numeric",
            "Nothing was recorded.",
            "I found nothing.",
            None,
            (1, 1, ""),
        ),
        (
            "ranked_list",
            "A, then B, then C, then D.",
            "a, b, d, c",
            success,
            (0.25, 1, ""),
        ),
        (
            "ranked_list",
            "A, then B.",
            "A, then A.",
            success,
            (0.25, 0.25, "ranks an item twice"),
        ),
        (
            "qualitative",
            "the reader froze",
            "The printer froze.",
            success,
            (0.25, 1, ""),
        ),
        (
            "qualitative",
            "the reader froze",
            "I found nothing on the reader.",
            success,
            (0, 1, ""),
        ),
        ("qualitative", "the reader froze", None, success, (0, 0, "says nothing")),
        ("qualitative", None, "Anything", success, (None, 1, "")),
    ]
    questions, answers = [], []
    for i, (kind, expected, text, calls, _) in enumerate(cases):
        join_key = {"question_id": str(i)}
        questions.append(
            join_key
            | dict(question="What share?", answer_type=kind, expected_answer=expected)
        )
        metadata = dict(answer_id=i, run_name="trial", answered_at=datetime(2025, 9, 1))
        answers.append(join_key | metadata | dict(answer_text=text, tool_calls=calls))
    judged_df = eval_judged_answers(
        spark, tables_of(eval_questions=questions, eval_answers=answers)
    )
    assert [row[4:] for row in collect_sorted_rows(judged_df)] == [
        case[-1] for case in cases
    ]


def test_judge_agrees_with_human_grades(spark, large_dir):
    agreement = dict(
        collect_sorted_rows(
            judge_agreement(spark, large_dir), "metric_name", "agreement_pct"
        )
    )
    assert (
        agreement["answer_correctness"] > 95 and agreement["logical_consistency"] > 95
    )


def test_scorecard_aggregates_individual_scores(spark, odd_dir):
    scores = defaultdict(list)
    for row in tool_selection_accuracy(spark, odd_dir).collect():
        scores[row.run_name, "tool_selection_accuracy"].append(row.accuracy)
    for row in eval_judged_answers(spark, odd_dir).collect():
        for metric in ("answer_correctness", "logical_consistency"):
            if row[metric] is not None:
                scores[row.run_name, metric].append(row[metric])
    expected = [
        (
            *key,
            len(values),
            sum(values) / len(values),
            sum(value < 0.5 for value in values),
        )
        for key, values in scores.items()
    ]
    assert_same_rows(eval_run_scorecard(spark, odd_dir).collect(), expected)


def test_summary_selects_top_issue_by_cost_not_frequency(spark, tables_of):
    payout_complaint = (
        "The payout is late! It cost EUR 1,200.50, or €3 a day. We may cancel."
    )
    comments = [comment(f"T{i}", f"The reader froze, case {i}.") for i in range(5)]
    comments += [comment("S1", payout_complaint), comment("S2", payout_complaint)]
    comments += [comment("S3", "The payout is late", rating=2, merchant_id=2)]
    comments += [
        comment("happy", "The printer saved EUR 9,000.", 5),
        comment("blank", None),
    ]
    (summary,) = negative_feedback_summary(
        spark, tables_of(merchant_feedback=comments)
    ).collect()
    assert summary[:-1] == ("settlement_delay", 1200.5, 1, 2, 2, "The payout is late")
    assert "settlement delay" in summary.summary and summary.evidence in summary.summary
    assert len(re.findall(r"[.!?](?: |$)", summary.summary)) == 4


def test_accepts_custom_classifiers(spark, tables_of):
    @pandas_udf("string")
    def classify_by_uppercase(texts: pd.Series) -> pd.Series:
        return texts.str.isupper().map({True: "negative", False: "neutral"})

    data_dir = tables_of(
        merchant_feedback=[comment("1", "NO TEA"), comment("2", "fine", 4)]
    )
    scored_df = sentiment_vs_rating(spark, data_dir, scorer=classify_by_uppercase)
    assert collect_sorted_rows(scored_df) == [("negative", 1, 1), ("neutral", 1, 4)]
    confusion_df = theme_zero_shot_confusion(
        spark, data_dir, make_keyword_classifier({"drinks": ["tea"]})
    )
    assert collect_sorted_rows(confusion_df, "model_theme") == [("drinks",), (None,)]
