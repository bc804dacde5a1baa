SELECT
    term,
    count(DISTINCT case_id) AS doc_frequency,
    count(*) AS occurrences,
    max(opened_date) AS latest_opened_date
FROM (
    SELECT *, lower(unnest(regexp_extract_all(case_text, '[\p{L}\p{Nd}]+'))) AS term
    FROM support_cases SEMI JOIN merchants USING (merchant_id)
)
GROUP BY term
