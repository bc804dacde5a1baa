SELECT
    row_number() OVER (ORDER BY sum(auth_amount) DESC, merchant_id) AS position,
    merchant_id, dba_name, merchant_segment,
    count(*) AS approved_count,
    sum(auth_amount) AS processed_volume_eur,
    1e2 * processed_volume_eur / nullif(sum(processed_volume_eur) OVER (), 0) AS volume_share_pct
FROM (SELECT DISTINCT * FROM authorisations) JOIN merchants USING (merchant_id)
WHERE auth_result = 'Approved' AND auth_amount IS NOT NULL
GROUP BY merchant_id, dba_name, merchant_segment
QUALIFY position <= 10
