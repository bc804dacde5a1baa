SELECT
    merchant_segment,
    date_trunc('month', auth_timestamp)::DATE AS auth_month,
    count(*) AS auth_attempts,
    count(*) FILTER (auth_result = 'Approved') AS approved_count,
    count(*) FILTER (chargeback_flag) AS chargeback_count,
    round(1e6 * chargeback_count / nullif(approved_count, 0))::BIGINT * 0.0001
        AS chargeback_rate_pct
FROM (SELECT DISTINCT * FROM authorisations)
JOIN merchants USING (merchant_id)
JOIN payment_products ON product_id = payment_product_id
GROUP BY merchant_segment, auth_month
