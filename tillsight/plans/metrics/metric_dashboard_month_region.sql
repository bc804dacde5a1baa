SELECT
    date_trunc('month', auth_timestamp)::DATE AS auth_month,
    acquiring_region,
    count(*) AS auth_attempt_count,
    sum(auth_amount * if(auth_result = 'Approved', 1, 0)) AS processed_volume,
    1e2 * count(*) FILTER (auth_result = 'Approved') / count(*) AS approval_rate,
    row_number() OVER (PARTITION BY acquiring_region ORDER BY approval_rate, auth_month) = 1
        AS is_lowest
FROM (SELECT DISTINCT * FROM authorisations) LEFT JOIN merchants USING (merchant_id)
GROUP BY auth_month, acquiring_region
