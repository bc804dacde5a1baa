SELECT * EXCLUDE (active_days),
    100.0 * approved_count / auth_attempts AS approval_rate_pct,
    if(approved_count = 0, 0, 100.0 * chargeback_count / approved_count) AS chargeback_rate_pct,
    if(approved_count = 0, 0, processed_volume_eur::DOUBLE / approved_count) AS avg_ticket_eur,
    active_days
FROM (
    SELECT
        merchant_id, dba_name AS merchant_name, merchant_segment, acquiring_region, mcc_description,
        date_trunc('month', auth_timestamp)::DATE AS auth_month,
        count(*) AS auth_attempts,
        count(*) FILTER (auth_result = 'Approved') AS approved_count,
        count(*) FILTER (auth_result = 'Declined') AS declined_count,
        count(*) FILTER (chargeback_flag) AS chargeback_count,
        sum(if(auth_result = 'Approved', auth_amount, 0)) AS processed_volume_eur,
        count(DISTINCT auth_timestamp::DATE) AS active_days
    FROM (SELECT DISTINCT * FROM authorisations) JOIN merchants USING (merchant_id)
    GROUP BY ALL
)
