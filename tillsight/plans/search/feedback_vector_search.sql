WITH scored AS (
    SELECT
        request_id, feedback_id, feedback_theme,
        try(list_cosine_similarity(query_vector::DOUBLE[], text_vector::DOUBLE[])) AS similarity
    FROM merchant_feedback
    JOIN merchants merchant USING (merchant_id)
    JOIN search_requests request
        ON (rating_below IS NULL OR rating < rating_below)
        AND (request.acquiring_region IS NULL
            OR request.acquiring_region = merchant.acquiring_region)
    WHERE corpus = 'FEEDBACK'
        AND len(COLUMNS('_vector$')) = 32
        AND list_count(COLUMNS('_vector$')) = 32
        AND isfinite(list_sum(COLUMNS('_vector$')))
        AND list_distinct(COLUMNS('_vector$')) <> [0]
)
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 6) DESC, feedback_id)
        AS position,
    feedback_id, feedback_theme, similarity
FROM scored
QUALIFY position <= 15
