WITH cases AS (FROM support_cases SEMI JOIN merchants USING (merchant_id)),
candidates AS (
    SELECT request_id, case_id, query_vector, text_vector
    FROM cases JOIN search_requests request
        ON (request.priority IS NULL OR request.priority = cases.priority)
        AND (opened_month IS NULL OR date_diff('month', opened_month, opened_date) = 0)
    WHERE corpus = 'CASES'
),
postings AS (
    SELECT *,
        count(*) AS tf,
        sum(tf) OVER (PARTITION BY case_id) AS doc_length,
        count(*) OVER (PARTITION BY term) AS df,
        count(DISTINCT case_id) OVER () AS n,
        sum(tf) OVER () / n AS mean_length
    FROM (
        SELECT case_id, lower(unnest(regexp_extract_all(case_text, '[\p{L}\p{Nd}]+'))) AS term
        FROM cases
    )
    GROUP BY case_id, term
),
asked AS (
    SELECT DISTINCT
        request_id, lower(unnest(regexp_extract_all(query_text, '[\p{L}\p{Nd}]+'))) AS term
    FROM search_requests
),
merits(method, request_id, case_id, merit) AS (
    SELECT 'keyword', request_id, case_id, sum(
        ln(1 + (n - df + 0.5) / (df + 0.5))
            * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * doc_length / mean_length))
    )
    FROM asked JOIN postings USING (term) JOIN candidates USING (request_id, case_id)
    GROUP BY ALL
    UNION ALL
    SELECT
        'vector', request_id, case_id,
        try(list_cosine_similarity(query_vector::DOUBLE[], text_vector::DOUBLE[]))
    FROM candidates
    WHERE len(COLUMNS('_vector$')) = 32
        AND list_count(COLUMNS('_vector$')) = 32
        AND isfinite(list_sum(COLUMNS('_vector$')))
        AND list_distinct(COLUMNS('_vector$')) <> [0]
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY method, request_id ORDER BY round(merit, 9) DESC, case_id)
            AS place
    FROM merits QUALIFY place <= 100
),
fused AS (
    SELECT
        request_id, case_id,
        min(place) FILTER (method = 'keyword') AS keyword_rank,
        min(place) FILTER (method = 'vector') AS vector_rank,
        sum(1 / (60 + place)) AS score
    FROM ranked GROUP BY ALL
)
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, case_id) AS position,
    case_id, keyword_rank, vector_rank, score
FROM fused
QUALIFY position <= 15
