WITH enriched AS (
    SELECT DISTINCT auth_id, auth_timestamp, product_name, channel
    FROM authorisations
    JOIN merchants USING (merchant_id)
    JOIN payment_products ON product_id = payment_product_id
),
lines AS (
    FROM fee_lines SEMI JOIN merchants USING (merchant_id) SEMI JOIN authorisations USING (auth_id)
),
sizes (table_name, row_count) AS (
    VALUES
        ('enriched_authorisations', (SELECT count(*) FROM enriched)),
        ('enriched_fee_lines', (SELECT count(*) FROM lines)),
        ('fact_transactions', (SELECT count(*) FROM lines JOIN enriched USING (auth_id))),
        ('daily_merchant_metrics', (SELECT count(DISTINCT auth_timestamp::DATE) FROM enriched)),
        ('payment_product_performance',
            (SELECT count(DISTINCT (product_name, channel)) FROM enriched))
),
lineage (table_name, schedule, depends_on) AS (
    VALUES
        ('enriched_authorisations', '1 minute', 'authorisations,merchants,payment_products'),
        ('enriched_fee_lines', '1 minute', 'authorisations,fee_lines,merchants'),
        ('fact_transactions', 'DOWNSTREAM', 'enriched_authorisations,enriched_fee_lines'),
        ('daily_merchant_metrics', 'DOWNSTREAM', 'enriched_authorisations,enriched_fee_lines'),
        ('payment_product_performance', 'DOWNSTREAM', 'enriched_authorisations')
),
controls (object_kind, table_name, column_name, schedule, row_count, null_count) AS (
    SELECT 'null_monitor', 'authorisations', 'auth_amount', '60 minutes',
        count(*), count(*) - count(auth_amount) FROM authorisations
    UNION ALL
    SELECT 'null_monitor', 'fee_lines', 'fee_amount_eur', '60 minutes',
        count(*), count(*) - count(fee_amount_eur) FROM fee_lines
    UNION ALL
    SELECT 'null_monitor', 'fee_lines', 'fee_category', '60 minutes',
        count(*), count(*) - count(fee_category) FROM fee_lines
    UNION ALL
    SELECT 'row_policy', 'merchants', 'acquiring_region', NULL, count(*), NULL FROM merchants
    UNION ALL
    SELECT 'column_mask', 'merchant_feedback', 'contact_email', NULL, count(*), NULL
    FROM merchant_feedback
)
SELECT
    'maintained_table' AS object_kind, table_name, NULL::VARCHAR AS column_name, schedule,
    depends_on, schedule <> 'DOWNSTREAM' AS refreshes_unprompted, 'INCREMENTAL' AS refresh_mode,
    NULL::VARCHAR AS refresh_mode_reason, row_count
FROM sizes JOIN lineage USING (table_name)
UNION ALL BY NAME
FROM controls
