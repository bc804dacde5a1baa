WITH stored(table_name, key, day) AS (
    SELECT 'merchants', merchant_id::VARCHAR, onboarded_date FROM merchants
    UNION ALL SELECT 'authorisations', auth_id, auth_timestamp::DATE FROM authorisations
    UNION ALL SELECT 'fee_lines', fee_line_id, NULL FROM fee_lines
    UNION ALL SELECT 'payment_products', product_id::VARCHAR, NULL FROM payment_products
    UNION ALL SELECT 'merchant_feedback', feedback_id, feedback_date FROM merchant_feedback
    UNION ALL SELECT 'support_cases', case_id, opened_date FROM support_cases
)
SELECT
    table_name,
    count(stored.table_name) AS row_count,
    count(DISTINCT key) AS distinct_keys,
    min(day) AS first_day,
    max(day) AS last_day,
    count(DISTINCT date_trunc('month', day)) AS month_count
FROM unnest([
    'merchants', 'authorisations', 'fee_lines', 'payment_products', 'merchant_feedback',
    'support_cases'
]) AS sources(table_name)
LEFT JOIN stored USING (table_name)
GROUP BY ALL
