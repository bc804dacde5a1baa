WITH keys(table_name, column_name, value) AS (
    SELECT 'merchants', 'merchant_id', merchant_id::VARCHAR FROM merchants
    UNION ALL SELECT 'authorisations', 'auth_id', auth_id FROM authorisations
    UNION ALL SELECT 'fee_lines', 'fee_line_id', fee_line_id FROM fee_lines
    UNION ALL SELECT 'payment_products', 'product_id', product_id::VARCHAR FROM payment_products
),
key_columns(table_name, column_name) AS (
    VALUES
        ('merchants', 'merchant_id'), ('authorisations', 'auth_id'),
        ('fee_lines', 'fee_line_id'), ('payment_products', 'product_id')
),
counted AS (
    FROM key_columns
    LEFT JOIN (SELECT *, count(*) AS n FROM keys GROUP BY ALL) USING (table_name, column_name)
),
tests(table_name, column_name, test_name, failures) AS (
    SELECT table_name, column_name, 'unique', count(value) FILTER (n > 1) FROM counted GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'not_null', coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT
    FROM counted GROUP BY ALL
    UNION ALL
    SELECT 'authorisations', 'merchant_id', 'not_null', count(*) - count(merchant_id)
    FROM authorisations
    UNION ALL
    SELECT 'authorisations', 'merchant_id', 'relationships', count(merchant_id)
    FROM authorisations ANTI JOIN merchants USING (merchant_id)
    UNION ALL
    SELECT 'merchants', 'merchant_segment', 'accepted_values', count(DISTINCT merchant_segment)
    FROM merchants WHERE merchant_segment NOT IN ('Enterprise', 'Mid-Market', 'SMB')
    UNION ALL
    SELECT 'authorisations', 'auth_result', 'accepted_values', count(DISTINCT auth_result)
    FROM authorisations WHERE auth_result NOT IN ('Approved', 'Declined', 'Referred')
)
SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status FROM tests
