WITH asked AS (
    SELECT *, [lower(t) FOR t IN regexp_extract_all(query_text, '[\p{L}\p{Nd}]+')] AS terms
    FROM search_requests WHERE corpus = 'CASES'
),
cases AS (
    SELECT *, [lower(t) FOR t IN regexp_extract_all(case_text, '[\p{L}\p{Nd}]+')] AS terms
    FROM support_cases JOIN merchants USING (merchant_id)
)
SELECT
    request_id, merchant_segment,
    count(*) AS case_count,
    count(DISTINCT merchant_id) AS merchant_count,
    1e2 * case_count / sum(case_count) OVER (PARTITION BY request_id) AS case_share_pct
FROM asked JOIN cases
    ON len(asked.terms) > 0 AND list_has_all(cases.terms, asked.terms)
    AND (asked.priority IS NULL OR asked.priority = cases.priority)
    AND (opened_month IS NULL OR date_diff('month', opened_month, opened_date) = 0)
GROUP BY request_id, merchant_segment
