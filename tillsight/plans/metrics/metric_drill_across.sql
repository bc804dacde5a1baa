WITH attempts AS (
    FROM (SELECT DISTINCT * FROM authorisations) LEFT JOIN merchants USING (merchant_id)
),
measured AS (
    SELECT acquiring_region, merchant_segment, merchant_id AS account FROM merchants
    UNION ALL BY NAME
    SELECT acquiring_region, merchant_segment, auth_id, auth_result, auth_amount, chargeback_flag
    FROM attempts
    UNION ALL BY NAME
    SELECT
        acquiring_region, merchant_segment, fee_amount_eur,
        if(fee_category = 'Acquirer Revenue', fee_amount_eur, 0) AS earned
    FROM fee_lines LEFT JOIN attempts USING (auth_id)
)
SELECT
    acquiring_region, merchant_segment,
    count(account) AS merchant_count,
    count(auth_id) AS auth_attempt_count,
    count(*) FILTER (auth_result = 'Approved') AS transaction_count,
    count(*) FILTER (chargeback_flag) AS chargeback_count,
    sum(auth_amount * if(auth_result = 'Approved', 1, 0)) AS processed_volume,
    1e2 * transaction_count / nullif(auth_attempt_count, 0) AS approval_rate,
    processed_volume::DOUBLE / nullif(transaction_count, 0) AS average_ticket,
    1e2 * chargeback_count / nullif(transaction_count, 0) AS chargeback_rate,
    sum(fee_amount_eur) AS total_fees,
    sum(earned) AS net_fee_revenue
FROM measured
GROUP BY acquiring_region, merchant_segment
