WITH documents AS MATERIALIZED (
    SELECT payload::JSON AS doc FROM terminal_telemetry WHERE json_valid(payload)
),
terminal_days AS (
    SELECT
        try_cast(trim(regexp_extract(doc->'merchant_id', '^(-?\d+|"\d+")$'), '"') AS BIGINT)
            AS merchant_id,
        try_cast(regexp_extract(doc->>'reported_at', '^\d{4}-\d\d-\d\d$') AS DATE) AS auth_date,
        bool_or(list_contains(doc->>'$.events[*].severity', 'error')) IS TRUE AS had_error
    FROM documents GROUP BY ALL
)
SELECT
    date_trunc('month', auth_date)::DATE AS auth_month,
    CASE had_error WHEN true THEN 'error' WHEN false THEN 'clean' ELSE 'silent' END
        AS terminal_state,
    count(DISTINCT (merchant_id, auth_date)) FILTER (merchant_id IS NOT NULL) AS merchant_days,
    count(*) AS auth_attempts,
    count(*) FILTER (auth_result = 'Approved') AS approved_count,
    1e2 * approved_count / auth_attempts AS approval_rate_pct
FROM (SELECT DISTINCT *, auth_timestamp::DATE AS auth_date FROM authorisations)
LEFT JOIN terminal_days USING (merchant_id, auth_date)
GROUP BY auth_month, terminal_state
