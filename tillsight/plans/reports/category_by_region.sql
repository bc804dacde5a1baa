SELECT
    acquiring_region,
    mcc_description AS merchant_category,
    count(*) AS approved_transactions,
    count(DISTINCT merchant_id) AS active_merchants,
    sum(auth_amount) AS approved_volume_eur,
    round((100 * sum(auth_amount))::HUGEINT / count(auth_amount))::BIGINT * 0.01
        AS average_ticket_eur
FROM (SELECT DISTINCT * FROM authorisations) JOIN merchants USING (merchant_id)
WHERE auth_result = 'Approved'
GROUP BY ALL
