SELECT
    merchant_segment,
    sum(auth_amount * if(auth_result = 'Approved', 1, 0)) AS processed_volume,
    processed_volume::DOUBLE / nullif(count(*) FILTER (auth_result = 'Approved'), 0)
        AS average_ticket,
    row_number() OVER (ORDER BY processed_volume DESC NULLS LAST, merchant_segment NULLS LAST)
        AS position
FROM (SELECT DISTINCT * FROM authorisations) LEFT JOIN merchants USING (merchant_id)
GROUP BY merchant_segment
