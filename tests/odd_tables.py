"""Small tables of mostly edge-case values, skewed so that one key has a third of the rows.

All data is synthetic, including the email addresses and corrupted payloads.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

MERCHANT_IDS = [1] * 8 + [2, 3, 4, 5, 6, 7, 8, 9, 10, -11, 2**40, 404, None, None]
REGIONS = [
    "DACH",
    "dach",
    "Benelux",
    "Southern Europe",
    "Ireland & France",
    "Ωmega",
    "",
    None,
]
PRIORITIES = ["P1 Urgent", "P4 Backlog", None]
EMAIL_ADDRESSES = [
    None,
    "",
    "@x.example",
    "no address",
    " a\nb@x.example",
    "a@b@x.example",
]
TIMESTAMPS = [
    datetime(2024, 8, 15, 12),
    datetime(2025, 6, 29, 23, 59, 59, 999_999),
    datetime(2025, 6, 30),
    *(datetime(2025, 7, 1) + timedelta(weeks=week) for week in range(8)),
    datetime(2025, 8, 31, 23, 59, 59, 999_999),
    datetime(2025, 9, 1),
    datetime(2025, 9, 28, 2, 30),
    datetime(2025, 9, 30),
]
DELAYS = [timedelta(0)] * 4 + [timedelta(days=14), timedelta(days=40, microseconds=1)]
DATES = [timestamp.date() for timestamp in TIMESTAMPS] + [None]
TEXTS = [
    None,
    "",
    "  \t",
    "NULL",
    "?!",
    'They said "wait", then \\"retry\\", twice\\',
    "Settlement LATE,\r\nlate again;\npayout missing\x0b(about EUR 1,250).",
    "Great, fast terminal; the READER froze in March since the Tervano X-2/b came.",
    "Issuer declined: Déjà vu, ΕΥΧΑΡΙΣΤΏ 🙂 ٤٢ x_y\xa0z",
    "ſettlement and iſſuer only look like the cues. Qorb A123, zintap, Q4, april.",
    "fee report agent, easy",
    "terminal " * 3000 + "printer broken",
]
GLOSSARY = [
    ("pay in fees", "metric", "total_fees", []),
    ("July", "filter", "month", ["2025-07", None]),
    ("never", "filter", "month", []),
    ("profit", "metric", "no such metric", []),
    ("shoe size", "dimension", "no such column", []),
    ("", "filler", "none", []),
]
QUESTIONS = [
    "volume by shoe size",
    "volume in never",
    "cases of Twin Holdings about the reader",
]
PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    '"text"',
    "503 busy",
    '{"terminal_id": "cut off',
    '{"terminal_id": "T1"} trailing',
    '{"terminal_id": "T1"}{"terminal_id": "T2"}',
    '{"terminal_id": "T1"}, 7',
    "{'terminal_id': 'T1'}",
    "{}",
    ' {"Events": [{"type": "x"}], "terminal_id": 17, "device": "none"} ',
    '{"events": {"type": "x"}, "reported_at": "2025-02-30", "merchant_id": "-1"}',
    '{"events": [null, 3, "x", [], {}], "reported_at": "2025-7-1", "merchant_id": 1.0}',
    '{"terminal_id": "é/\\"\\n",\n "events": null, "device": {"model": true, "connectivity": [1]}}',
    '{"merchant_id": 99999999999999999999, "device": {"battery_percent": "007"}}',
]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every raw table."""
    rng = random.Random(7)

    def generate_rows(id_column: str, ids, **choices) -> list[dict]:
        samples = (
            {name: rng.choice(values) for name, values in choices.items()} for _ in ids
        )
        return [{id_column: row_id, **sample} for row_id, sample in zip(ids, samples)]

    def generate_ids(prefix: str, count: int) -> list[str]:
        return [
            f"{prefix}{rng.choice(['', 'Z', 'é', '～', '🙂'])}{i}" for i in range(count)
        ]

    def make_nullable_decimals(*values) -> list:
        return [None, *map(Decimal, values)]

    base_vectors = [[rng.gauss(0, 1) for _ in range(32)] for _ in range(30)]
    invalid_vectors = [None, [], [0.0] * 32, [1.0] * 31]
    invalid_vectors += [[1.0] * 31 + [value] for value in (None, math.nan, math.inf)]
    vectors = [
        *base_vectors,
        *[base_vectors[0]] * 15,
        [2 * x for x in base_vectors[1]],
        *invalid_vectors,
    ]

    authorisations = generate_rows(
        "auth_id",
        generate_ids("a", 500),
        merchant_id=MERCHANT_IDS,
        auth_timestamp=TIMESTAMPS,
        auth_amount=make_nullable_decimals(
            "0", "0.01", "0.25", "10", "19.99", "-5", "99999999.99"
        ),
        currency_code=["EUR", None],
        entry_mode=["Online", "", None],
        auth_result=["Approved"] * 6
        + ["approved", "Approved ", "Declined", "Referred", None],
        decline_reason=[
            None,
            None,
            "",
            "Issuer Unavailable",
            "issuer unavailable",
            "Éxpired",
        ],
        card_bin=["001234", None],
        card_scheme=["North", "South", None],
        payment_product_id=[1, 1, 2, 3, 4, 99, None],
        chargeback_flag=[False, False, True, None],
        chargeback_reason=["Fraud", None],
    )
    for row in authorisations:
        row["posted_at"] = row["auth_timestamp"] + rng.choice(DELAYS)
    auth_ids = [row["auth_id"] for row in authorisations]
    skewed_auth_ids = auth_ids + auth_ids[:1] * 250 + [None, "unknown"] * 10

    def generate_payload() -> str:
        events = generate_rows(
            "no",
            range(rng.choice([0, 1, 2, 9])),
            type=["heartbeat", "", None, 5],
            severity=["error", "ERROR", "info", None],
            latency_ms=[1, 2, -7, "12", "n/a", " 3", 1.5, True, None],
        )
        device = dict(
            model=rng.choice(["A", None]), firmware_version=rng.choice(["1", 2, None])
        )
        merchant_id = rng.choice([*MERCHANT_IDS, "1", "02"])
        day = str(rng.choice(DATES))
        return json.dumps(
            dict(events=events, device=device, merchant_id=merchant_id, reported_at=day)
        )

    def generate_response() -> str:
        long_text = "A text that is long enough to be worth keeping"
        segments = [
            "short",
            f" 1) {long_text} ",
            f"\n-\t{long_text},\n twice\n",
            "1." * 25,
            "é" * 39,
            "🙂" * 40,
        ]
        return rng.choice(["|||", "||||", " ||| "]).join(rng.choices(segments, k=12))

    queries = generate_rows(
        "query_id",
        generate_ids("q", 150),
        session_id=[1, 1, 2, 3],
        warehouse_name=["adhoc", "ADHOC", None],
        warehouse_size=["S", None],
        query_text=[
            None,
            "SELECT Count(Distinct x)",
            "select count(distinct y)",
            " select count(distinct x)",
            f"x\nAUTH_ID = '{auth_ids[0]}' or auth_id = 'second'",
            "auth_id = '' or auth_id = 'unknown'",
            "auth_id='tight'",
        ],
        start_time=TIMESTAMPS[:4],
        execution_time=[None, 0, 5, 5, 5, 6, 17, 250, 2**40],
        compilation_time=[3, None],
        queued_overload_time=[0, 9, None],
        bytes_scanned=[1, None],
    )
    question_ids = generate_ids("Q", 40)
    numeric_answers = [
        None,
        "none",
        "EUR 1,000.00",
        "1,005",
        "1005.01 or 995",
        "0.001M",
    ]
    numeric_answers += ["0", "12,34", '"é"\\']
    calls = generate_rows(
        "tool_name",
        ["a", "a", "b", "A", None],
        latency_ms=[5, None],
        tokens=[7, None],
        failed=[True, None],
    )
    return {
        "merchants": generate_rows(
            "merchant_id",
            [*range(1, 14), -11, 2**40],
            dba_name=["Twin Shop", " Twin Café ", '"Quoted"', None],
            mcc=["0742", None],
            mcc_description=["Bakers", "bakers", "Cafés", "Vets", None],
            merchant_segment=["SMB", "smb", "Enterprise", None],
            risk_tier=["Low", "Elevated", None],
            country_code=["DE", None],
            acquiring_region=REGIONS,
            onboarded_date=[
                date(2024, 12, 31),
                date(2025, 1, 1),
                date(2026, 2, 28),
                None,
            ],
            terminal_count=[0, 3, None],
        ),
        "payment_products": [
            {"product_id": 1, "product_name": "Web", "channel": "E-commerce"},
            {"product_id": 2, "product_name": "Web", "channel": "E-commerce"},
            {"product_id": 3, "product_name": "Till", "channel": "moto"},
            {"product_id": 4},
            {"product_id": 5, "product_name": "Unsold", "channel": "MOTO"},
        ],
        "authorisations": authorisations
        + authorisations[:1] * 250
        + authorisations[:20],
        "fee_lines": generate_rows(
            "fee_line_id",
            generate_ids("f", 900),
            auth_id=skewed_auth_ids,
            merchant_id=MERCHANT_IDS,
            fee_type=["Interchange", "Scheme Fee", "Gateway Fee", "Unclassified", None],
            fee_category=["Pass-through", "Acquirer Revenue", "Adjustment", None],
            fee_amount_eur=make_nullable_decimals(
                "0", "0.0001", "0.02", "0.05", "0.0501", "-0.0125", "-3"
            ),
            fee_basis_points=[20, None],
            calculated_on_amount=make_nullable_decimals("0", "10"),
            posted_at=[*TIMESTAMPS, datetime(2025, 10, 1)],
        ),
        "merchant_feedback": generate_rows(
            "feedback_id",
            generate_ids('F,"', 330),
            merchant_id=MERCHANT_IDS,
            feedback_date=DATES,
            rating=[None, 0, 1, 1, 2, 2, 3, 4, 5, 10],
            feedback_theme=["settlement_delay"] * 3 + ["general_positive", "", None],
            feedback_text=TEXTS,
            contact_email=EMAIL_ADDRESSES,
            text_vector=vectors,
        ),
        "support_cases": generate_rows(
            "case_id",
            generate_ids("C", 200),
            merchant_id=MERCHANT_IDS,
            opened_date=DATES,
            case_category=["Payouts", "", None],
            priority=PRIORITIES,
            case_theme=["device_trouble", None],
            case_text=TEXTS,
            text_vector=vectors,
        ),
        "search_requests": generate_rows(
            "request_id",
            range(50),
            corpus=["FEEDBACK", "FEEDBACK", "CASES", "CASES", "cases"],
            query_text=[
                None,
                "",
                "?",
                "late LATE payout",
                "terminal",
                "DÉJÀ ٤٢",
                "deja fee",
            ],
            query_vector=vectors,
            rating_below=[None, 3],
            acquiring_region=[None, None, "DACH", ""],
            priority=PRIORITIES,
            opened_month=[None, date(2025, 8, 1)],
        ),
        "terminal_telemetry": [
            {"report_id": i, "received_at": rng.choice(TIMESTAMPS), "payload": payload}
            for i, payload in enumerate(
                [*PAYLOADS * 2, *(generate_payload() for _ in range(150))], start=-3
            )
        ],
        "text_batches": generate_rows(
            "batch_id",
            range(90, 0, -1),
            job_id=[1, 1, 1, 2, 10],
            corpus=["FEEDBACK", "FEEDBACK", "CASES", "other"],
            theme=["b", "b", "B", "100%s"],
            rating_band=["low", "high", None],
            target_count=[-1, 0, 3, 25, 26, 230],
            batch_no=[1, 1, 2, 10],
            response_text=[None, "", *(generate_response() for _ in range(9))],
        ),
        "eval_questions": generate_rows(
            "question_id",
            question_ids,
            question=[
                None,
                "",
                "Why?",
                "How much did Twin Holdings pay in fees in July?",
            ],
            expected_answer=numeric_answers,
            expected_tools=[None, "", " , ", "a", "a,a", " a , b,", "A"],
            answer_type=["exact_numeric"] * 3 + ["ranked_list", "qualitative", None],
            trap=["Tab\tand /.", None],
        ),
        "eval_answers": generate_rows(
            "answer_id",
            range(300),
            run_name=["baseline", "candidate", "Baseline"],
            question_id=[*question_ids, *question_ids[:1] * 20, "unknown"],
            answered_at=TIMESTAMPS[:2],
            answer_text=numeric_answers,
            tool_calls=[None, [], [None], calls, calls[:1], calls[:2], calls[2:]],
        ),
        "query_history": queries + queries[:1] * 75,
        "glossary": [
            {"phrase": phrase, "kind": kind, "target": target, "allowed_values": values}
            for phrase, kind, target, values in GLOSSARY
        ],
        "merchant_groups": generate_rows(
            "membership_id",
            range(30),
            group_name=["Twin Holdings", " twin holdings", "", None],
            merchant_id=MERCHANT_IDS,
        ),
        "assistant_questions": generate_rows(
            "question_id",
            range(60),
            role_name=["SYSADMIN", "sysadmin", None],
            question=[
                None,
                "?",
                *(f"{phrase} by region" for phrase, *_ in GLOSSARY),
                *QUESTIONS,
            ],
        ),
        "reviewed_answers": generate_rows(
            "answer_id",
            range(100),
            reviewed_date=DATES[:1],
            question=[None, "Why?"],
            expected_answer=numeric_answers + TEXTS,
            answer_text=numeric_answers + TEXTS,
            hand_correctness=[0, 3, None],
            hand_consistency=[0, 3, None],
        ),
    }
