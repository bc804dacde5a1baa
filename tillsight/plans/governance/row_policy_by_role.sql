SELECT
    role_name, acquiring_region,
    count(DISTINCT merchant_id) AS merchant_count,
    count(auth_id) AS auth_attempts,
    coalesce(sum(auth_amount) FILTER (auth_result = 'Approved'), 0) AS processed_volume_eur
FROM (
    SELECT unnest(['ACCOUNTADMIN', 'SYSADMIN']) AS role_name, * FROM merchants
    UNION ALL
    SELECT 'SOUTHERN_EUROPE_MANAGER', * FROM merchants WHERE acquiring_region = 'Southern Europe'
)
LEFT JOIN (SELECT DISTINCT * FROM authorisations) USING (merchant_id)
GROUP BY ALL
