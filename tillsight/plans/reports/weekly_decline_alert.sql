WITH declines AS (
    SELECT DISTINCT auth_id, decline_reason, date_trunc('week', auth_timestamp) AS monday
    FROM authorisations WHERE decline_reason IS NOT NULL
),
grid AS (
    SELECT decline_reason, unnest(
        (SELECT generate_series(min(monday), max(monday), INTERVAL 7 DAYS) FROM declines)
    ) AS monday
    FROM (SELECT DISTINCT decline_reason FROM declines)
),
shares AS (
    SELECT
        monday::DATE AS week_start, decline_reason, count(auth_id) AS decline_count,
        1e2 * decline_count / nullif(sum(decline_count) OVER (PARTITION BY monday), 0) AS share_pct
    FROM grid LEFT JOIN declines USING (decline_reason, monday)
    GROUP BY monday, decline_reason
)
SELECT *, coalesce(abs(round(share_pct - baseline_pct, 6)) > 5, false) AS is_alert
FROM (
    SELECT *, (
        SELECT CASE WHEN count(share_pct) = 4 THEN avg(share_pct) END
        FROM shares earlier
        WHERE earlier.decline_reason = shares.decline_reason
            AND shares.week_start - earlier.week_start BETWEEN 7 AND 28
    ) AS baseline_pct
    FROM shares
)
