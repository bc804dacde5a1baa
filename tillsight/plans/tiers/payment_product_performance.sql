SELECT
    product_name AS payment_product_name,
    channel AS payment_channel,
    count(*) AS auth_attempts,
    count(*) FILTER (auth_result = 'Approved') AS approved_count,
    round(1e4 * approved_count / auth_attempts)::BIGINT * 0.01 AS approval_rate_pct,
    sum(auth_amount) FILTER (auth_result = 'Approved') AS processed_volume_eur,
    round((100 * processed_volume_eur)::HUGEINT / nullif(approved_count, 0))::BIGINT * 0.01
        AS average_ticket_eur,
    count(*) FILTER (chargeback_flag) AS chargeback_count,
    round(1e6 * chargeback_count / nullif(approved_count, 0))::BIGINT * 0.0001
        AS chargeback_rate_pct,
    count(DISTINCT merchant_id) AS active_merchants
FROM (SELECT DISTINCT * FROM authorisations)
JOIN merchants USING (merchant_id)
JOIN payment_products ON product_id = payment_product_id
GROUP BY product_name, channel
