WITH attempts AS (
    SELECT DISTINCT *, date_trunc('week', auth_timestamp)::DATE AS week_start FROM authorisations
),
earned AS (
    SELECT week_start, sum(fee_amount_eur) AS revenue
    FROM fee_lines JOIN attempts USING (auth_id)
    WHERE fee_category = 'Acquirer Revenue' GROUP BY ALL
)
SELECT
    week_start,
    week_start + 7 AS report_date,
    count(*) AS auth_attempts,
    1e2 * count(*) FILTER (auth_result = 'Approved') / count(*) AS approval_rate_pct,
    coalesce(sum(auth_amount) FILTER (auth_result = 'Approved'), 0) AS processed_volume_eur,
    coalesce(any_value(revenue), 0) AS net_fee_revenue_eur
FROM attempts LEFT JOIN earned USING (week_start)
GROUP BY week_start
