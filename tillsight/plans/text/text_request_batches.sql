SELECT *,
    (batch_no - 1) % 8 AS angle_no,
    'Write 25 ' || corpus || ' texts on ' || theme || ' in a ' || [
        'terse', 'precise', 'curious', 'comparing', 'measured', 'insistent', 'brief', 'technical'
    ][angle_no + 1] || ' style, separated by |||.' AS prompt
FROM (
    SELECT
        job_id, corpus, theme, max(target_count) AS target_count,
        unnest(generate_series(1, ceil(max(target_count) / 25)::BIGINT)) AS batch_no
    FROM text_batches
    GROUP BY job_id, corpus, theme
)
