WITH approvals AS (
    SELECT DISTINCT auth_id, auth_amount, acquiring_region
    FROM authorisations JOIN merchants USING (merchant_id)
    WHERE auth_result = 'Approved'
),
joined AS (
    SELECT *, row_number() OVER (PARTITION BY auth_id) = 1 AS is_first
    FROM approvals LEFT JOIN fee_lines USING (auth_id)
)
SELECT
    acquiring_region,
    count(*) FILTER (is_first) AS approved_auths,
    count(fee_line_id) AS fee_line_count,
    count(*) FILTER (fee_line_id IS NULL) AS auths_without_fees,
    sum(auth_amount) FILTER (is_first) AS processed_volume_eur,
    sum(auth_amount) FILTER (fee_line_id IS NOT NULL) AS inflated_volume_eur,
    inflated_volume_eur::DOUBLE / nullif(processed_volume_eur, 0) AS inflation_ratio
FROM joined
GROUP BY acquiring_region
