WITH schedule(fee_type, fee_category, low_rate, high_rate, low_fixed, high_fixed) AS (
    VALUES
        ('Interchange', 'Pass-through', 0.0020, 0.0030, 0, 0),
        ('Scheme Fee', 'Pass-through', 0.0002, 0.0005, 0, 0),
        ('Acquirer Margin', 'Acquirer Revenue', 0.0030, 0.0050, 0, 0),
        ('Gateway Fee', 'Acquirer Revenue', 0, 0, 0.02, 0.05)
)
SELECT DISTINCT
    auth_id, merchant_id, fee_type, fee_category, auth_amount AS calculated_on_amount,
    round(auth_amount::DECIMAL(24, 2) * low_rate + low_fixed, 4) AS low_fee_eur,
    round(auth_amount::DECIMAL(24, 2) * high_rate + high_fixed, 4) AS high_fee_eur
FROM authorisations
LEFT JOIN payment_products ON product_id = payment_product_id
JOIN schedule ON fee_type <> 'Gateway Fee' OR channel IN ('E-commerce', 'MOTO')
WHERE auth_result = 'Approved' AND auth_amount IS NOT NULL
