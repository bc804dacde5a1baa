SELECT 'ACCOUNTADMIN' AS role_name, feedback_id, merchant_id, rating, feedback_theme, contact_email
FROM merchant_feedback
UNION ALL
SELECT
    'ANALYST', feedback_id, merchant_id, rating, feedback_theme,
    CASE
        WHEN strpos(contact_email, '@') > 1
            THEN '****' || contact_email[strpos(contact_email, '@'):]
        WHEN strpos(contact_email, '@') = 0 AND contact_email <> '' THEN '****'
        ELSE contact_email
    END
FROM merchant_feedback
