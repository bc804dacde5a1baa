WITH enriched AS (
    SELECT DISTINCT auth_id, merchant_id, auth_timestamp, product_name, channel
    FROM authorisations
    JOIN merchants USING (merchant_id)
    JOIN payment_products ON product_id = payment_product_id
),
lines AS (
    FROM fee_lines SEMI JOIN merchants USING (merchant_id) SEMI JOIN authorisations USING (auth_id)
)
FROM (
    VALUES
        ('raw', 'merchants', (SELECT count(*) FROM merchants)),
        ('raw', 'authorisations', (SELECT count(*) FROM authorisations)),
        ('raw', 'fee_lines', (SELECT count(*) FROM fee_lines)),
        ('raw', 'payment_products', (SELECT count(*) FROM payment_products)),
        ('raw', 'merchant_feedback', (SELECT count(*) FROM merchant_feedback)),
        ('raw', 'support_cases', (SELECT count(*) FROM support_cases)),
        ('maintained', 'enriched_authorisations', (SELECT count(*) FROM enriched)),
        ('maintained', 'enriched_fee_lines', (SELECT count(*) FROM lines)),
        ('maintained', 'fact_transactions',
            (SELECT count(*) FROM lines JOIN enriched USING (auth_id))),
        ('maintained', 'daily_merchant_metrics',
            (SELECT count(DISTINCT auth_timestamp::DATE) FROM enriched)),
        ('maintained', 'payment_product_performance',
            (SELECT count(DISTINCT (product_name, channel)) FROM enriched)),
        ('search', 'feedback_documents',
            (SELECT count(*) FROM merchant_feedback JOIN merchants USING (merchant_id))),
        ('search', 'case_documents',
            (SELECT count(*) FROM support_cases JOIN merchants USING (merchant_id))),
        ('serving', 'merchant_summary', (SELECT count(DISTINCT merchant_id) FROM enriched)),
        ('serving', 'auth_lookup', (SELECT count(*) FROM enriched))
) AS written(layer, table_name, row_count)
