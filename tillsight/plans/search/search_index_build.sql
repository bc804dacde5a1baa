WITH documents(corpus, doc_id, merchant_id, body) AS (
    SELECT 'FEEDBACK', feedback_id, merchant_id, feedback_text FROM merchant_feedback
    UNION ALL
    SELECT 'CASES', case_id, merchant_id, case_text FROM support_cases
)
SELECT
    corpus, term, doc_id,
    count(*) AS term_count,
    (sum(term_count) OVER (PARTITION BY corpus, doc_id))::BIGINT AS doc_length,
    count(*) OVER (PARTITION BY corpus, term) AS doc_frequency,
    merchant_segment, acquiring_region
FROM (SELECT *, lower(unnest(regexp_extract_all(body, '[\p{L}\p{Nd}]+'))) AS term FROM documents)
JOIN merchants USING (merchant_id)
GROUP BY corpus, term, doc_id, merchant_segment, acquiring_region
