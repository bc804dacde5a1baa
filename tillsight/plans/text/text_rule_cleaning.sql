WITH texts(corpus, record_id, body) AS (
    SELECT 'FEEDBACK', feedback_id, feedback_text FROM merchant_feedback
    UNION ALL
    SELECT 'CASES', case_id, case_text FROM support_cases
)
SELECT
    corpus, record_id,
    body.regexp_replace('[Jj]anuary|[Ff]ebruary|[Mm]arch', 'June', 'g')
        .regexp_replace('[Aa]pril', 'July', 'g')
        .regexp_replace('[Oo]ctober|[Nn]ovember|[Dd]ecember', 'September', 'g')
        .regexp_replace('Q1|Q2|Q4', 'Q3', 'g')
        .regexp_replace('[Tt]ervano ?[A-Za-z0-9/-]*', 'Tavmo Desk', 'g')
        .regexp_replace('[Kk]adrixo ?[A-Za-z0-9/-]*', 'Tavmo Roam', 'g')
        .regexp_replace('[Qq]orb ?[A-Z][0-9]{3}', 'Tavmo Nano', 'g')
        .regexp_replace('[Pp]ayvolo|[Zz]intap', 'our previous provider', 'g')
        .regexp_replace('[[:space:]]+', ' ', 'g')
        .trim(' ') AS clean_text,
    clean_text IS DISTINCT FROM body AS changed
FROM texts
