SELECT *, focus_share_pct - baseline_share_pct AS shift_points
FROM (
    SELECT
        decline_reason,
        count(*) FILTER (strftime(auth_timestamp, '%Y-%m') = '2025-08') AS focus_count,
        count(*) - focus_count AS baseline_count,
        1e2 * focus_count / nullif(sum(focus_count) OVER (), 0) AS focus_share_pct,
        1e2 * baseline_count / nullif(sum(baseline_count) OVER (), 0) AS baseline_share_pct
    FROM (SELECT DISTINCT * FROM authorisations)
    WHERE decline_reason IS NOT NULL
    GROUP BY decline_reason
)
