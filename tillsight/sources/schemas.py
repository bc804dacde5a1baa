"""Schema definitions for the raw tables. The first column of each table is its key."""

from typing import NamedTuple

SCHEMAS = {
    "merchants": """
        merchant_id bigint, dba_name string, mcc string, mcc_description string,
        merchant_segment string, risk_tier string, country_code string, acquiring_region string,
        onboarded_date date, terminal_count bigint""",
    "payment_products": """
        product_id bigint, product_name string, channel string, product_family string,
        launched_year bigint""",
    "authorisations": """
        auth_id string, merchant_id bigint, auth_timestamp timestamp_ntz,
        auth_amount decimal(18,2), currency_code string, entry_mode string, auth_result string,
        decline_reason string, card_bin string, card_scheme string, payment_product_id bigint,
        chargeback_flag boolean, chargeback_reason string, posted_at timestamp_ntz""",
    "fee_lines": """
        fee_line_id string, auth_id string, merchant_id bigint, fee_type string,
        fee_category string, fee_amount_eur decimal(18,4), fee_basis_points bigint,
        calculated_on_amount decimal(18,2), posted_at timestamp_ntz""",
    "merchant_feedback": """
        feedback_id string, merchant_id bigint, feedback_date date, rating bigint,
        feedback_theme string, feedback_text string, contact_email string,
        text_vector array<float>""",
    "support_cases": """
        case_id string, merchant_id bigint, opened_date date, case_category string,
        priority string, case_theme string, case_text string, text_vector array<float>""",
    "search_requests": """
        request_id bigint, corpus string, query_text string, query_vector array<float>,
        rating_below bigint, acquiring_region string, priority string, opened_month date""",
    "terminal_telemetry": "report_id bigint, received_at timestamp_ntz, payload string",
    "text_batches": """
        batch_id bigint, job_id bigint, corpus string, theme string, rating_band string,
        target_count bigint, batch_no bigint, response_text string""",
    "eval_questions": """
        question_id string, question string, expected_answer string, expected_tools string,
        answer_type string, trap string""",
    "eval_answers": """
        answer_id bigint, run_name string, question_id string, answered_at timestamp_ntz,
        answer_text string,
        tool_calls array<
            struct<tool_name: string, latency_ms: bigint, tokens: bigint, failed: boolean>
        >""",
    "query_history": """
        query_id string, session_id bigint, warehouse_name string, warehouse_size string,
        query_text string, start_time timestamp_ntz, execution_time bigint,
        compilation_time bigint, queued_overload_time bigint, total_elapsed_time bigint,
        bytes_scanned bigint""",
    "glossary": "phrase string, kind string, target string, allowed_values array<string>",
    "assistant_questions": "question_id bigint, role_name string, question string",
    "merchant_groups": "membership_id bigint, group_name string, merchant_id bigint",
    "reviewed_answers": """
        answer_id bigint, reviewed_date date, question string, expected_answer string,
        answer_text string, hand_correctness bigint, hand_consistency bigint""",
}

LEDGER_TABLES = ("merchants", "authorisations", "fee_lines", "payment_products")
SOURCE_TABLES = (*LEDGER_TABLES, "merchant_feedback", "support_cases")


class FeedSpec(NamedTuple):
    """A feed's key column, arrival time column, and whether a batch may contain duplicates."""

    key: str
    arrival: str
    has_copies: bool = False


FEEDS = {
    "authorisations": FeedSpec("auth_id", "posted_at", has_copies=True),
    "fee_lines": FeedSpec("fee_line_id", "posted_at"),
    "terminal_telemetry": FeedSpec("report_id", "received_at"),
    "support_cases": FeedSpec("case_id", "opened_date"),
}
