WITH shaped AS (
    SELECT DISTINCT *, trim(regexp_replace(translate(
        regexp_replace(query_text, '''[^'']*''|[0-9]+', '?', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), '[ \t\r\n]+', ' ', 'g'), ' ') AS statement_shape
    FROM query_history
    WHERE query_text IS NOT NULL AND execution_time IS NOT NULL
        AND warehouse_name IN ('etl_main', 'etl_next')
),
warm AS (
    SELECT *, warehouse_name = 'etl_main' AS is_current
    FROM shaped
    QUALIFY row_number() OVER (
        PARTITION BY session_id, warehouse_name, statement_shape ORDER BY start_time, query_id) > 1
)
SELECT
    date_trunc('week', start_time)::DATE AS week_start,
    statement_shape,
    count(*) FILTER (is_current) AS current_runs,
    count(*) FILTER (NOT is_current) AS candidate_runs,
    median(execution_time::DOUBLE) FILTER (is_current) AS current_median_ms,
    median(execution_time::DOUBLE) FILTER (NOT is_current) AS candidate_median_ms,
    current_median_ms / nullif(candidate_median_ms, 0) AS speedup
FROM warm
GROUP BY week_start, statement_shape
