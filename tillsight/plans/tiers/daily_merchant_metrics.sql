WITH attempts AS (SELECT DISTINCT *, auth_timestamp::DATE AS auth_date FROM authorisations),
billed AS (
    SELECT
        auth_date,
        sum(fee_amount_eur) AS total,
        sum(fee_amount_eur) FILTER (fee_category = 'Acquirer Revenue') AS revenue
    FROM fee_lines SEMI JOIN merchants USING (merchant_id) JOIN attempts USING (auth_id)
    GROUP BY ALL
)
SELECT
    auth_date,
    count(*) AS auth_attempts,
    count(*) FILTER (auth_result = 'Approved') AS approved_count,
    count(*) FILTER (auth_result = 'Declined') AS declined_count,
    count(*) FILTER (auth_result = 'Referred') AS referred_count,
    round(1e4 * approved_count / auth_attempts)::BIGINT * 0.01 AS approval_rate_pct,
    sum(auth_amount) FILTER (auth_result = 'Approved') AS processed_volume_eur,
    round((100 * processed_volume_eur)::HUGEINT / nullif(approved_count, 0))::BIGINT * 0.01
        AS average_ticket_eur,
    count(*) FILTER (chargeback_flag) AS chargeback_count,
    round(1e6 * chargeback_count / nullif(approved_count, 0))::BIGINT * 0.0001
        AS chargeback_rate_pct,
    count(DISTINCT merchant_id) AS active_merchants,
    any_value(total) AS total_fees_eur,
    any_value(revenue) AS net_fee_revenue_eur
FROM attempts
SEMI JOIN merchants USING (merchant_id)
SEMI JOIN payment_products ON product_id = payment_product_id
LEFT JOIN billed USING (auth_date)
GROUP BY auth_date
