WITH attempts AS (
    SELECT DISTINCT
        auth_id, posted_at, auth_timestamp::DATE AS auth_date,
        coalesce(CASE WHEN auth_result = 'Approved' THEN auth_amount END, 0) AS volume
    FROM authorisations
),
fresh AS (SELECT auth_date, count(*) AS n, sum(volume) AS volume FROM attempts GROUP BY ALL),
stale AS (
    SELECT auth_date, count(*) AS n, sum(volume) AS volume
    FROM attempts WHERE posted_at < '2025-09-15' GROUP BY ALL
)
SELECT
    auth_date,
    if(stale.n IS NULL, 'missing', 'changed') AS status,
    stale.n AS stale_attempts,
    fresh.n AS current_attempts,
    stale.volume AS stale_volume_eur,
    fresh.volume AS current_volume_eur,
    fresh.volume - coalesce(stale.volume, 0) AS volume_change_eur
FROM fresh LEFT JOIN stale USING (auth_date)
WHERE stale.n IS DISTINCT FROM fresh.n
