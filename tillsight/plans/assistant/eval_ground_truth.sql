WITH attempts AS (
    SELECT DISTINCT *, strftime(auth_timestamp, '%Y-%m') AS month FROM authorisations
),
approvals AS (FROM attempts JOIN merchants USING (merchant_id) WHERE auth_result = 'Approved'),
answers(question, item, cents) AS (
    (
        SELECT
            'lowest_approval_month', month,
            round(1e4 * count(*) FILTER (auth_result = 'Approved') / count(*))::HUGEINT
        FROM attempts GROUP BY month
        ORDER BY count(*) FILTER (auth_result = 'Approved') / count(*), month LIMIT 1
    )
    UNION ALL
    SELECT 'net_fee_revenue', 'all', round(100 * sum(fee_amount_eur))::HUGEINT
    FROM fee_lines WHERE fee_category IS DISTINCT FROM 'Pass-through'
    UNION ALL
    SELECT 'low_rated_settlement_feedback', 'all', 100 * count(*)
    FROM merchant_feedback
    WHERE rating < 3 AND contains(translate(feedback_text, 'SETLMN', 'setlmn'), 'settlement')
    UNION ALL
    SELECT 'volume_by_region', acquiring_region, (100 * sum(auth_amount))::HUGEINT
    FROM approvals GROUP BY ALL
    UNION ALL
    SELECT 'volume_by_segment', merchant_segment, (100 * sum(auth_amount))::HUGEINT
    FROM approvals GROUP BY ALL
    UNION ALL
    (
        SELECT
            'top_august_decline_reason', decline_reason,
            round(1e4 * count(*) / sum(count(*)) OVER ())::HUGEINT
        FROM attempts WHERE month = '2025-08' AND decline_reason IS NOT NULL
        GROUP BY decline_reason ORDER BY count(*) DESC, decline_reason LIMIT 1
    )
)
SELECT question, item, coalesce(cents, 0)::DECIMAL(28, 0) * 0.01 AS answer_value FROM answers
