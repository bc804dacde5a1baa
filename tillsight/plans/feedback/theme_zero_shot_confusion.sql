WITH labels(place, label, cues) AS (
    VALUES
        (1, 'settlement_delay', ['settlement', 'payout', 'deposit', 'transfer']),
        (2, 'fees_transparency', ['fee', 'pricing', 'statement', 'interchange']),
        (3, 'terminal_reliability', ['terminal', 'reader', 'printer', 'firmware']),
        (4, 'support_responsiveness', ['support', 'help', 'agent', 'callback']),
        (5, 'onboarding', ['application', 'underwriting', 'paperwork', 'identity']),
        (6, 'reporting', ['dashboard', 'export', 'report', 'chart']),
        (7, 'general_positive', ['excellent', 'great', 'happy', 'service'])
),
words AS (
    SELECT DISTINCT
        feedback_id, lower(unnest(regexp_extract_all(feedback_text, '[\p{L}\p{Nd}]+'))) AS term
    FROM merchant_feedback
),
best AS (
    SELECT feedback_id, label
    FROM words JOIN (SELECT *, unnest(cues) AS term FROM labels) USING (term)
    GROUP BY feedback_id, label, place
    QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY count(*) DESC, place) = 1
)
SELECT
    feedback_theme AS recorded_theme, label AS model_theme, count(*) AS feedback_count,
    coalesce(feedback_theme = label, false) AS agrees
FROM merchant_feedback LEFT JOIN best USING (feedback_id)
GROUP BY ALL
