WITH attempts AS (
    SELECT DISTINCT *, date_trunc('month', auth_timestamp)::DATE AS auth_month FROM authorisations
),
sales AS (
    SELECT
        merchant_id, auth_month,
        sum(auth_amount) FILTER (auth_result = 'Approved') AS volume,
        count(*) FILTER (auth_result = 'Approved' AND auth_amount IS NULL) AS missing
    FROM attempts GROUP BY ALL
),
fees AS (
    SELECT
        line.merchant_id, auth_month,
        sum(fee_amount_eur) AS billed,
        sum(fee_amount_eur) FILTER (fee_category IS DISTINCT FROM 'Pass-through') AS kept,
        count(*) - count(fee_amount_eur) AS missing
    FROM fee_lines line LEFT JOIN attempts USING (auth_id) GROUP BY ALL
)
SELECT
    coalesce(sales.merchant_id, fees.merchant_id) AS merchant_id,
    coalesce(sales.auth_month, fees.auth_month) AS auth_month,
    coalesce(volume, 0) AS processed_volume_eur,
    coalesce(sales.missing, 0) AS missing_auth_amounts,
    coalesce(billed, 0) AS total_fees_eur,
    coalesce(kept, 0) AS net_fee_revenue_eur,
    coalesce(fees.missing, 0) AS missing_fee_amounts,
    missing_auth_amounts + missing_fee_amounts = 0 AS is_complete
FROM sales FULL JOIN fees
    ON sales.merchant_id IS NOT DISTINCT FROM fees.merchant_id
    AND sales.auth_month IS NOT DISTINCT FROM fees.auth_month
