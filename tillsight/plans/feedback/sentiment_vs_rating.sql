WITH flagged AS (
    SELECT
        rating,
        [lower(t) FOR t IN regexp_extract_all(feedback_text, '[\p{L}\p{Nd}]+')] AS terms,
        list_has_any(terms, [
            'late', 'delay', 'delayed', 'missing', 'broken', 'failed', 'slow', 'wrong',
            'confusing', 'unclear', 'rude', 'useless', 'poor', 'frustrating', 'froze', 'lost'
        ]) AS bad,
        list_has_any(terms, [
            'reliable', 'fast', 'quick', 'clear', 'easy', 'smooth', 'helpful', 'friendly',
            'excellent', 'great', 'happy', 'thanks', 'recommend'
        ]) AS good
    FROM merchant_feedback
)
SELECT
    ['neutral', 'positive', 'negative', 'mixed'][1 + good::INT + 2 * bad::INT] AS sentiment,
    count(*) AS feedback_count,
    round(100 * sum(rating) / count(rating))::BIGINT * 0.01 AS avg_rating
FROM flagged
GROUP BY ALL
