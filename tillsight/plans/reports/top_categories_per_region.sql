SELECT
    acquiring_region,
    row_number() OVER (
        PARTITION BY acquiring_region
        ORDER BY sum(auth_amount) DESC NULLS LAST, mcc_description NULLS LAST
    ) AS position,
    mcc_description AS merchant_category,
    sum(auth_amount) AS approved_volume_eur,
    round((100 * sum(auth_amount))::HUGEINT / count(auth_amount))::BIGINT * 0.01
        AS average_ticket_eur
FROM (SELECT DISTINCT * FROM authorisations) JOIN merchants USING (merchant_id)
WHERE auth_result = 'Approved'
GROUP BY acquiring_region, mcc_description
QUALIFY position <= 3
