SELECT
    batch_id, piece_no, job_id, corpus, theme, rating_band, batch_no,
    trim(regexp_replace(piece, '^[[:space:]0-9*.)-]+', ''), ' ') AS item_text,
    row_number() OVER (PARTITION BY job_id, corpus, theme ORDER BY batch_no, batch_id, piece_no)
        AS theme_rank
FROM (
    SELECT *,
        unnest(string_split(response_text, '|||')) AS piece,
        generate_subscripts(string_split(response_text, '|||'), 1) AS piece_no
    FROM text_batches
)
WHERE length(trim(piece, ' ')) >= 40
