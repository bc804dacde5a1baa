SELECT
    date_trunc('month', auth_timestamp)::DATE AS auth_month,
    sum(if(fee_category = 'Acquirer Revenue', fee_amount_eur, 0)) AS net_fee_revenue
FROM fee_lines
LEFT JOIN (SELECT DISTINCT auth_id, auth_timestamp FROM authorisations) USING (auth_id)
GROUP BY ALL
