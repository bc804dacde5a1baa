WITH documents AS (
    SELECT 'FEEDBACK' AS corpus, feedback_id AS doc_id, feedback_text AS text, merchant_id, MAP {
        'feedback_id': feedback_id, 'feedback_date': feedback_date::VARCHAR,
        'rating': rating::VARCHAR, 'feedback_theme': feedback_theme
    } AS own
    FROM merchant_feedback
    UNION ALL
    SELECT 'CASES', case_id, case_text, merchant_id, MAP {
        'case_id': case_id, 'opened_date': opened_date::VARCHAR, 'case_category': case_category,
        'priority': priority, 'case_theme': case_theme
    }
    FROM support_cases
),
attributes AS (
    SELECT corpus, doc_id, unnest(map_entries(map_concat(own, MAP {
        'merchant_id': merchant_id::VARCHAR, 'dba_name': dba_name,
        'merchant_segment': merchant_segment, 'acquiring_region': acquiring_region,
        'country_code': country_code, 'mcc_description': mcc_description
    })), recursive := true)
    FROM documents JOIN merchants USING (merchant_id)
),
words AS (
    SELECT corpus, doc_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+'))) AS term
    FROM documents SEMI JOIN merchants USING (merchant_id)
),
postings AS (
    SELECT *,
        count(*) AS tf,
        sum(tf) OVER (PARTITION BY corpus, doc_id) AS doc_length,
        count(*) OVER (PARTITION BY corpus, term) AS df,
        count(DISTINCT doc_id) OVER (PARTITION BY corpus) AS n,
        sum(tf) OVER (PARTITION BY corpus) / n AS mean_length
    FROM words GROUP BY corpus, doc_id, term
),
asked AS (
    SELECT DISTINCT
        request_id, corpus, lower(unnest(regexp_extract_all(query_text, '[\p{L}\p{Nd}]+'))) AS term
    FROM search_requests
),
scored AS (
    SELECT request_id, corpus, doc_id, sum(
        ln(1 + (n - df + 0.5) / (df + 0.5))
            * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * doc_length / mean_length))
    ) AS score
    FROM asked JOIN postings USING (corpus, term)
    GROUP BY ALL
)
SELECT
    request_id, key AS attribute_name, value AS attribute_value,
    count(*) AS match_count,
    first(doc_id ORDER BY round(score, 6) DESC, doc_id) AS best_doc_id,
    first(score ORDER BY round(score, 6) DESC, doc_id) AS best_score
FROM scored JOIN attributes USING (corpus, doc_id)
WHERE value IS NOT NULL
GROUP BY ALL
