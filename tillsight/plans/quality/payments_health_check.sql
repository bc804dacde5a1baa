WITH attempts AS (
    SELECT DISTINCT *, CASE WHEN auth_result = 'Approved' THEN auth_amount END AS volume
    FROM authorisations
),
nulls AS (
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM authorisations)
        UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM fee_lines) UNPIVOT (n FOR name IN (COLUMNS(*)))
),
figures(check_name, actual, expected) AS (
    SELECT 'volume_reconciles', sum(volume), (SELECT sum(volume) FROM attempts)
    FROM attempts JOIN merchants USING (merchant_id)
    UNION ALL
    SELECT 'enriched_authorisations_rows', count(*), (SELECT count(*) FROM attempts)
    FROM attempts
    JOIN merchants USING (merchant_id)
    JOIN payment_products ON product_id = payment_product_id
    UNION ALL
    SELECT 'enriched_fee_lines_rows', count(*), (SELECT count(*) FROM fee_lines)
    FROM fee_lines JOIN merchants USING (merchant_id) JOIN attempts USING (auth_id)
    UNION ALL
    SELECT name || '_nulls', n, 0
    FROM nulls WHERE name IN ('auth_amount', 'fee_amount_eur', 'fee_type')
    UNION ALL
    SELECT 'unmonitored_null_columns', count(*), 0
    FROM nulls
    WHERE n > 0 AND name NOT IN (
        'auth_amount', 'fee_amount_eur', 'fee_category',
        'decline_reason', 'chargeback_reason', 'fee_basis_points'
    )
)
SELECT *, if(abs(actual - expected) <= 0.01, 'PASS', 'FAIL') AS status
FROM (SELECT check_name, coalesce(COLUMNS('actual|expected'), 0) FROM figures)
