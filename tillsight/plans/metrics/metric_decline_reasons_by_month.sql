SELECT
    date_trunc('month', auth_timestamp)::DATE AS auth_month,
    decline_reason,
    count(DISTINCT auth_id) AS auth_attempt_count,
    row_number() OVER (PARTITION BY auth_month ORDER BY auth_attempt_count DESC, decline_reason)
        AS position
FROM authorisations
WHERE decline_reason IS NOT NULL
GROUP BY auth_month, decline_reason
