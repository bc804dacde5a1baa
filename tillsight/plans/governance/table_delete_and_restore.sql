SELECT
    version, acquiring_region, count(*) AS row_count, sum(terminal_count)::BIGINT AS terminal_total
FROM (
    SELECT unnest(['clone', 'before_delete', 'restored']) AS version, * FROM merchants
    UNION ALL
    SELECT 'after_delete', * FROM merchants WHERE acquiring_region IS DISTINCT FROM 'DACH'
)
GROUP BY ALL
