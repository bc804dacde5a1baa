SELECT
    row_number() OVER (ORDER BY start_time DESC, query_id) AS recency,
    session_id, query_id, start_time, warehouse_name, warehouse_size,
    execution_time AS execution_ms, compilation_time AS compile_ms, bytes_scanned
FROM (SELECT DISTINCT * FROM query_history)
WHERE starts_with(translate(query_text, 'SELCTOUNDI', 'selctoundi'), 'select count(distinct')
QUALIFY recency <= 3
