SELECT
    date_trunc('month', auth_timestamp)::DATE AS auth_month,
    1e2 * count(*) FILTER (auth_result = 'Approved') / count(*) AS approval_rate,
    count(*) AS auth_attempt_count
FROM (SELECT DISTINCT * FROM authorisations)
GROUP BY ALL
