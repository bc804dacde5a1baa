WITH feedback AS (
    SELECT
        feedback_id AS record_id, merchant_id, feedback_date, rating,
        '"' || replace(COLUMNS('feedback_(id|theme|text)'), '"', '""') || '"'
    FROM merchant_feedback
),
cases AS (
    SELECT
        case_id AS record_id, merchant_id, opened_date,
        '"' || replace(COLUMNS('case_.*|priority'), '"', '""') || '"'
    FROM support_cases
)
SELECT
    'FEEDBACK' AS corpus, record_id, row_number() OVER (ORDER BY record_id) AS position,
    concat(
        feedback_id, ',', merchant_id, ',', feedback_date, ',', rating, ',', feedback_theme, ',',
        feedback_text
    ) AS csv_record
FROM feedback
UNION ALL
SELECT
    'CASES', record_id, row_number() OVER (ORDER BY record_id),
    concat(
        case_id, ',', merchant_id, ',', opened_date, ',', case_category, ',', priority, ',',
        case_theme, ',', case_text
    )
FROM cases
