WITH attempts AS (
    SELECT DISTINCT *, date_trunc('month', auth_timestamp)::DATE AS auth_month FROM authorisations
),
months AS (
    SELECT
        auth_month,
        1e2 * count(*) FILTER (auth_result = 'Approved') / count(*) AS approval_rate_pct,
        row_number() OVER (ORDER BY approval_rate_pct, auth_month) = 1 AS is_dip
    FROM attempts GROUP BY auth_month
),
reasons AS (
    SELECT
        decline_reason,
        count(*) FILTER (is_dip) AS in_dip,
        count(*) FILTER (NOT is_dip) AS elsewhere,
        in_dip / greatest(sum(in_dip) OVER (), 1) - elsewhere / greatest(sum(elsewhere) OVER (), 1)
            AS shift
    FROM attempts JOIN months USING (auth_month)
    WHERE decline_reason IS NOT NULL GROUP BY decline_reason
),
explained AS (
    SELECT *, (
        SELECT decline_reason FROM reasons WHERE in_dip > 0
        ORDER BY round(shift, 14) DESC, decline_reason LIMIT 1
    ) AS driver_reason
    FROM months
)
SELECT
    explained.*,
    CASE WHEN driver_reason IS NOT NULL THEN
        1e2 * count(*) FILTER (decline_reason = driver_reason) / greatest(count(decline_reason), 1)
    END AS reason_share_pct,
    (
        SELECT count(*) FROM support_cases
        WHERE date_trunc('month', opened_date) = explained.auth_month
            AND regexp_matches(case_text, '[iI][sS][sS][uU][eE][rR]|[dD][eE][cC][lL][iI][nN]')
    ) AS matching_cases,
    (
        SELECT count(*) FROM merchant_feedback
        WHERE date_trunc('month', feedback_date) = explained.auth_month
            AND regexp_matches(feedback_text, '[iI][sS][sS][uU][eE][rR]|[dD][eE][cC][lL][iI][nN]')
    ) AS matching_feedback
FROM explained JOIN attempts USING (auth_month)
GROUP BY explained.auth_month, approval_rate_pct, is_dip, driver_reason
