SELECT
    merchant_id, dba_name, merchant_segment, risk_tier, acquiring_region, country_code,
    mcc_description,
    count(*) AS auth_attempts,
    count(*) FILTER (approved) AS approved_count,
    round(1e4 * count(*) FILTER (approved) / count(*))::BIGINT * 0.01 AS approval_rate_pct,
    sum(auth_amount) FILTER (approved) AS processed_volume_eur,
    round((100 * sum(auth_amount) FILTER (approved))::HUGEINT / count(*) FILTER (approved))::BIGINT
        * 0.01 AS average_ticket_eur,
    count(*) FILTER (chargeback_flag) AS chargeback_count,
    min(auth_timestamp)::DATE AS first_auth_date,
    max(auth_timestamp)::DATE AS last_auth_date
FROM (SELECT DISTINCT *, auth_result = 'Approved' AS approved FROM authorisations)
JOIN merchants USING (merchant_id)
JOIN payment_products ON product_id = payment_product_id
GROUP BY ALL
