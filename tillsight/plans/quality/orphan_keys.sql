WITH orphans(child_table, child_column, missing_key) AS (
    SELECT 'authorisations', 'merchant_id', merchant_id::VARCHAR
    FROM authorisations ANTI JOIN merchants USING (merchant_id)
    UNION ALL
    SELECT 'authorisations', 'payment_product_id', payment_product_id::VARCHAR
    FROM authorisations ANTI JOIN payment_products ON product_id = payment_product_id
    UNION ALL
    SELECT 'fee_lines', 'auth_id', auth_id FROM fee_lines ANTI JOIN authorisations USING (auth_id)
    UNION ALL
    SELECT 'fee_lines', 'merchant_id', merchant_id::VARCHAR
    FROM fee_lines ANTI JOIN merchants USING (merchant_id)
    UNION ALL
    SELECT 'merchant_feedback', 'merchant_id', merchant_id::VARCHAR
    FROM merchant_feedback ANTI JOIN merchants USING (merchant_id)
    UNION ALL
    SELECT 'support_cases', 'merchant_id', merchant_id::VARCHAR
    FROM support_cases ANTI JOIN merchants USING (merchant_id)
)
SELECT *, count(*) AS orphan_rows FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
