WITH words AS (
    SELECT
        feedback_id, feedback_theme, rating, acquiring_region AS region,
        lower(unnest(regexp_extract_all(feedback_text, '[\p{L}\p{Nd}]+'))) AS term
    FROM merchant_feedback JOIN merchants USING (merchant_id)
),
postings AS (
    SELECT *,
        count(*) AS tf,
        sum(tf) OVER (PARTITION BY feedback_id) AS doc_length,
        count(*) OVER (PARTITION BY term) AS df,
        count(DISTINCT feedback_id) OVER () AS n,
        sum(tf) OVER () / n AS mean_length
    FROM words GROUP BY feedback_id, feedback_theme, rating, region, term
),
asked AS (
    SELECT DISTINCT
        request_id, rating_below, acquiring_region,
        lower(unnest(regexp_extract_all(query_text, '[\p{L}\p{Nd}]+'))) AS term
    FROM search_requests WHERE corpus = 'FEEDBACK'
),
scored AS (
    SELECT request_id, feedback_id, feedback_theme, rating, sum(
        ln(1 + (n - df + 0.5) / (df + 0.5))
            * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * doc_length / mean_length))
    ) AS score
    FROM asked JOIN postings USING (term)
    WHERE (rating_below IS NULL OR rating < rating_below)
        AND (acquiring_region IS NULL OR acquiring_region = region)
    GROUP BY ALL
)
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, feedback_id)
        AS position,
    feedback_id, feedback_theme, rating, score
FROM scored
QUALIFY position <= 15
