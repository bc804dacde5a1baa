SELECT * EXCLUDE (text_vector)
FROM merchant_feedback
ORDER BY md5(feedback_id), feedback_id
LIMIT 300
