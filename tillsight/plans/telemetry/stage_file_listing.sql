-- file_count depends on how the files were written, so it cannot be stated here.
SELECT
    'day=' || received_at::DATE AS folder,
    sum(strlen(payload) + 1)::BIGINT AS size_bytes,
    row_number() OVER (ORDER BY size_bytes DESC, folder) AS position
FROM terminal_telemetry
WHERE payload IS NOT NULL AND received_at >= '2025-07-01' AND received_at < '2025-10-01'
GROUP BY folder
QUALIFY position <= 10
