WITH rates AS (
    SELECT round(1e2 * count(*) FILTER (auth_result = 'Approved') / count(*)) AS rate
    FROM authorisations GROUP BY month(auth_timestamp)
),
counts(check_name, actual, expected) AS (
    VALUES
        ('merchants_rows', (SELECT count(*) FROM merchants), 2000000),
        ('authorisations_rows', (SELECT count(*) FROM authorisations), 10000000),
        ('fee_lines_rows', (SELECT count(*) FROM fee_lines), 30253689),
        ('payment_products_rows', (SELECT count(*) FROM payment_products), 10),
        ('merchant_feedback_rows', (SELECT count(*) FROM merchant_feedback), 1200),
        ('support_cases_rows', (SELECT count(*) FROM support_cases), 1200),
        ('auth_amount_nulls', (SELECT count(*) - count(auth_amount) FROM authorisations), 189),
        ('fee_amount_eur_nulls', (SELECT count(*) - count(fee_amount_eur) FROM fee_lines), 215),
        ('fee_type_nulls', (SELECT count(*) - count(fee_type) FROM fee_lines), 152)
),
answers(check_name, actual, expected) AS (
    SELECT check_name, actual::VARCHAR, expected::VARCHAR FROM counts
    UNION ALL
    SELECT 'approval_dip', if([min(rate), max(rate)] = [88, 94], 'yes', 'no'), 'yes' FROM rates
    UNION ALL
    SELECT 'issuer_spike', if(count(*) > 30000, 'yes', 'no'), 'yes'
    FROM authorisations WHERE decline_reason = 'Issuer Unavailable' AND month(auth_timestamp) = 8
)
SELECT *,
    if(actual = expected, 'PASS', 'FAIL') AS status,
    row_number() OVER (ORDER BY actual = expected, check_name) AS position
FROM answers
