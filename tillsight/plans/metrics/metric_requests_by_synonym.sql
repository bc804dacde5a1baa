WITH attempts AS (SELECT DISTINCT * FROM authorisations),
answers(request_no, status, dimension_value, metric_value) AS (
    SELECT 1, 'ok', channel, sum(auth_amount * if(auth_result = 'Approved', 1, 0))::DOUBLE
    FROM attempts LEFT JOIN payment_products ON product_id = payment_product_id GROUP BY channel
    UNION ALL
    SELECT 2, 'ok', card_scheme, sum(if(fee_category = 'Acquirer Revenue', fee_amount_eur, 0))
    FROM fee_lines LEFT JOIN attempts USING (auth_id) GROUP BY card_scheme
    UNION ALL
    SELECT
        3, 'ok', risk_tier,
        1e2 * count(*) FILTER (chargeback_flag)
            / nullif(count(*) FILTER (auth_result = 'Approved'), 0)
    FROM attempts LEFT JOIN merchants USING (merchant_id) GROUP BY risk_tier
    UNION ALL
    SELECT 4, 'ok', fee_type, sum(fee_amount_eur) FROM fee_lines GROUP BY fee_type
    UNION ALL
    VALUES (5, 'fan_out', NULL, NULL), (6, 'fan_out', NULL, NULL), (7, 'unknown', NULL, NULL)
)
FROM answers
