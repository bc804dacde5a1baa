SELECT
    warehouse_name,
    count(*) AS queries_seen,
    median(execution_time) AS exec_p50,
    list(execution_time ORDER BY execution_time)[greatest(95 * count(*) // 100, 1)] AS exec_p95,
    max(execution_time) AS exec_max,
    sum(queued_overload_time)::BIGINT AS queued_total,
    max(queued_overload_time) AS queued_max
FROM (SELECT DISTINCT * FROM query_history)
WHERE execution_time IS NOT NULL
GROUP BY ALL
