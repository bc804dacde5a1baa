WITH texts AS (
    SELECT *, CASE WHEN length(trim(piece, ' ')) >= 40 THEN
        trim(regexp_replace(piece, '^[[:space:]0-9*.)-]+', ''), ' ')
    END AS item
    FROM (
        SELECT *, unnest(string_split(coalesce(response_text, ''), '|||')) AS piece
        FROM text_batches
    )
)
SELECT
    job_id, corpus, theme,
    max(target_count) AS target_count,
    count(item) AS produced,
    count(DISTINCT item) AS distinct_texts,
    round(avg(length(item)))::BIGINT AS avg_chars,
    if(count(item) >= max(target_count), 'OK', 'SHORT') AS yield_status
FROM texts
GROUP BY ALL
