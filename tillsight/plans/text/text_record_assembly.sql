WITH pieces AS (
    SELECT *,
        unnest(string_split(response_text, '|||')) AS piece,
        generate_subscripts(string_split(response_text, '|||'), 1) AS piece_no
    FROM (
        SELECT *, max(target_count) OVER (PARTITION BY job_id, corpus, theme) AS quota
        FROM text_batches WHERE corpus IN ('FEEDBACK', 'CASES')
    )
),
kept AS (
    SELECT *,
        row_number() OVER (PARTITION BY job_id, corpus, theme ORDER BY batch_no, batch_id, piece_no)
            AS theme_rank
    FROM pieces WHERE length(trim(piece, ' ')) >= 40
    QUALIFY theme_rank <= quota
)
SELECT
    printf(
        '%s-%06d',
        if(corpus = 'FEEDBACK', 'FB', 'CS'),
        row_number() OVER (PARTITION BY corpus ORDER BY theme, job_id, theme_rank)
    ) AS record_id,
    corpus, theme, job_id, theme_rank,
    trim(
        regexp_replace(regexp_replace(piece, '^[[:space:]0-9*.)-]+', ''), '[[:space:]]+', ' ', 'g'),
        ' '
    ) AS record_text
FROM kept
