WITH schedule(fee_type, low_rate, high_rate, low_fixed, high_fixed) AS (
    VALUES
        ('Interchange', 0.0020, 0.0030, 0, 0),
        ('Scheme Fee', 0.0002, 0.0005, 0, 0),
        ('Acquirer Margin', 0.0030, 0.0050, 0, 0),
        ('Gateway Fee', 0, 0, 0.02, 0.05)
),
owed AS (
    SELECT DISTINCT
        auth_id, fee_type,
        round(auth_amount::DECIMAL(24, 2) * low_rate + low_fixed, 4) AS low,
        round(auth_amount::DECIMAL(24, 2) * high_rate + high_fixed, 4) AS high
    FROM authorisations
    LEFT JOIN payment_products ON product_id = payment_product_id
    JOIN schedule ON fee_type <> 'Gateway Fee' OR channel IN ('E-commerce', 'MOTO')
    WHERE auth_result = 'Approved' AND auth_amount IS NOT NULL
),
billed AS (
    SELECT auth_id, fee_type, count(*) AS n, sum(fee_amount_eur) AS billed_eur
    FROM fee_lines GROUP BY ALL
)
SELECT
    auth_id, fee_type,
    CASE
        WHEN low IS NULL THEN 'not_due'
        WHEN n IS NULL THEN 'missing'
        WHEN n > 1 THEN 'repeated'
        WHEN billed_eur IS NULL THEN 'no_amount'
        WHEN billed_eur NOT BETWEEN least(low, high) AND greatest(low, high) THEN 'mispriced'
    END AS finding,
    coalesce(n, 0) AS line_count,
    billed_eur
FROM owed FULL JOIN billed USING (auth_id, fee_type)
WHERE finding IS NOT NULL
