SELECT
    own.acquiring_region,
    own.mcc_description AS merchant_category,
    count(DISTINCT peer.merchant_id) AS peer_merchants,
    count(DISTINCT auth_id) AS distinct_transactions,
    count(*) AS pair_count
FROM (SELECT DISTINCT auth_id, merchant_id FROM authorisations)
JOIN merchants own USING (merchant_id)
JOIN merchants peer USING (acquiring_region, mcc_description)
GROUP BY ALL
