SELECT
    feedback_theme, digest_no, count(*) AS comment_count, min(feedback_id) AS first_feedback_id,
    string_agg(feedback_text, E'\n---\n' ORDER BY feedback_id) AS digest
FROM (
    SELECT *,
        (row_number() OVER (PARTITION BY feedback_theme ORDER BY feedback_id) + 39) // 40
            AS digest_no
    FROM merchant_feedback
    WHERE rating < 3 AND feedback_text IS NOT NULL
)
GROUP BY ALL
