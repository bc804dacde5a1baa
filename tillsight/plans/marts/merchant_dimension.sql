SELECT
    merchant_id, dba_name AS merchant_name, mcc, mcc_description, merchant_segment, risk_tier,
    country_code, acquiring_region, onboarded_date,
    date_diff('month', onboarded_date, DATE '2025-10-01') AS tenure_months,
    terminal_count,
    count(auth_id) AS lifetime_auth_attempts,
    count(*) FILTER (auth_result = 'Approved') AS lifetime_approved_count,
    coalesce(sum(auth_amount) FILTER (auth_result = 'Approved'), 0) AS lifetime_volume_eur,
    count(*) FILTER (chargeback_flag) AS lifetime_chargeback_count,
    min(auth_timestamp)::DATE AS first_transaction_date,
    max(auth_timestamp)::DATE AS last_transaction_date,
    100.0 * count(*) FILTER (auth_result = 'Approved') / nullif(count(auth_id), 0)
        AS lifetime_approval_rate_pct,
    count(auth_id) > 0 AS has_transacted
FROM merchants LEFT JOIN (SELECT DISTINCT * FROM authorisations) USING (merchant_id)
GROUP BY ALL
