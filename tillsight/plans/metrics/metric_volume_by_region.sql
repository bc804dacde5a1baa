SELECT
    acquiring_region,
    sum(auth_amount * if(auth_result = 'Approved', 1, 0)) AS processed_volume,
    row_number() OVER (ORDER BY processed_volume DESC NULLS LAST, acquiring_region NULLS LAST)
        AS position
FROM (SELECT DISTINCT * FROM authorisations) LEFT JOIN merchants USING (merchant_id)
GROUP BY acquiring_region
