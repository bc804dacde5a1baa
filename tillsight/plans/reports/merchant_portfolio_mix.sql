SELECT
    merchant_segment, risk_tier,
    count(*) AS merchant_count,
    avg(terminal_count) AS avg_terminals,
    1e2 * count(*) / (SELECT count(*) FROM merchants) AS merchant_share_pct
FROM merchants
GROUP BY merchant_segment, risk_tier
