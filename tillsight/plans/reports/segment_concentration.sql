SELECT *,
    volume_share_pct / merchant_share_pct AS concentration,
    processed_volume_eur::DOUBLE / merchant_count AS volume_per_merchant_eur
FROM (
    SELECT
        merchant_segment,
        count(DISTINCT merchant_id) AS merchant_count,
        1e2 * merchant_count / sum(merchant_count) OVER () AS merchant_share_pct,
        coalesce(sum(auth_amount) FILTER (auth_result = 'Approved'), 0) AS processed_volume_eur,
        1e2 * processed_volume_eur / nullif(sum(processed_volume_eur) OVER (), 0)
            AS volume_share_pct
    FROM merchants LEFT JOIN (SELECT DISTINCT * FROM authorisations) USING (merchant_id)
    GROUP BY merchant_segment
)
