WITH results(table_name, column_name, metric_name, metric_value) AS (
    SELECT
        'authorisations',
        unnest(['auth_amount', 'auth_id', 'auth_id', 'posted_at']),
        unnest(['null_count', 'duplicate_count', 'unique_count', 'freshness']),
        unnest([
            count(*) - count(auth_amount),
            count(auth_id) - count(DISTINCT auth_id),
            count(DISTINCT auth_id),
            floor(date_diff('microsecond', max(posted_at), TIMESTAMP '2025-11-01') / 1e6)::BIGINT
        ])
    FROM authorisations
    UNION ALL
    SELECT
        'fee_lines',
        unnest(['fee_amount_eur', 'fee_category', 'fee_line_id', 'fee_line_id', 'posted_at']),
        unnest(['null_count', 'null_count', 'duplicate_count', 'unique_count', 'freshness']),
        unnest([
            count(*) - count(fee_amount_eur),
            count(*) - count(fee_category),
            count(fee_line_id) - count(DISTINCT fee_line_id),
            count(DISTINCT fee_line_id),
            floor(date_diff('microsecond', max(posted_at), TIMESTAMP '2025-11-01') / 1e6)::BIGINT
        ])
    FROM fee_lines
)
SELECT *, metric_name IN ('null_count', 'duplicate_count') AND metric_value > 0 AS is_violation
FROM results
