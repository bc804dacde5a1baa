WITH asked AS (
    SELECT query_id, regexp_extract(query_text, 'auth_id = ''([^'']+)''', 1, 'i') AS auth_id
    FROM query_history
)
SELECT
    auth_id, count(DISTINCT query_id) AS lookup_count, posted_at IS NOT NULL AS found,
    auth_amount, merchant_id, auth_result
FROM asked LEFT JOIN authorisations USING (auth_id)
WHERE auth_id <> ''
GROUP BY ALL
