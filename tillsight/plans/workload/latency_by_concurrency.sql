WITH taken AS (
    SELECT DISTINCT *, epoch_us(start_time)::HUGEINT AS began
    FROM query_history
    WHERE execution_time IS NOT NULL AND total_elapsed_time > 0
),
counted AS (
    SELECT *, (
        SELECT count(*) FROM taken AS other
        WHERE other.warehouse_name IS NOT DISTINCT FROM own.warehouse_name
            AND other.began <= own.began
            AND own.began < other.began + 1000::HUGEINT * other.total_elapsed_time
    ) AS concurrency
    FROM taken AS own
)
SELECT
    warehouse_name, concurrency,
    count(*) AS statement_count,
    median(execution_time::DOUBLE) AS exec_p50,
    sum(queued_overload_time)::BIGINT AS queued_total,
    max(queued_overload_time) AS queued_max
FROM counted
GROUP BY ALL
