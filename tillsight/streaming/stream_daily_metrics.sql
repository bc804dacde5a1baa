SELECT
    auth_timestamp::DATE AS auth_date,
    payment_product_id,
    count(*) AS auth_attempts,
    count(*) FILTER (auth_result = 'Approved') AS approved_count,
    round(1e4 * approved_count / auth_attempts)::BIGINT * 0.01 AS approval_rate_pct,
    sum(auth_amount) FILTER (auth_result = 'Approved') AS processed_volume_eur,
    count(DISTINCT merchant_id) AS active_merchants
FROM (SELECT DISTINCT * FROM authorisations)
GROUP BY auth_date, payment_product_id
