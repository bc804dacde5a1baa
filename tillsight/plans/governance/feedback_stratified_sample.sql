SELECT
    feedback_id, feedback_theme,
    row_number() OVER (PARTITION BY feedback_theme ORDER BY feedback_id) AS position,
    rating, feedback_text
FROM merchant_feedback
QUALIFY position <= 6
