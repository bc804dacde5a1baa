-- duration_ms is measured, so it cannot be stated here.
WITH reports AS MATERIALIZED (
    SELECT received_at < '2025-07-01' AS is_early, if(json_valid(payload), payload, 'null') AS doc
    FROM terminal_telemetry
),
kinds AS (
    SELECT bool_or(is_early) AS early, bool_or(NOT is_early) AS late
    FROM (SELECT *, unnest(doc->'$.events[*]') AS event FROM reports)
    GROUP BY doc->>'$.device.model', event->>'$.type', event->>'$.severity'
),
totals AS (
    SELECT
        (SELECT count(*) FROM reports WHERE is_early) AS first_reports,
        (SELECT count(*) FROM reports WHERE NOT is_early) AS later_reports,
        count(*) FILTER (early) AS first_kinds,
        count(*) FILTER (early AND late) AS raised_kinds,
        count(*) AS all_kinds
    FROM kinds
)
SELECT
    unnest([1, 2, 3, 4]) AS refresh_no,
    unnest(['CREATION', 'SCHEDULED', 'MANUAL', 'SCHEDULED']) AS refresh_trigger,
    unnest(['FULL', 'NO_DATA', if(later_reports > 0, 'INCREMENTAL', 'NO_DATA'), 'NO_DATA'])
        AS refresh_action,
    unnest([first_reports, 0, later_reports, 0]) AS new_reports,
    unnest([first_kinds, 0, all_kinds - first_kinds, 0]) AS groups_inserted,
    unnest([0, 0, raised_kinds, 0]) AS groups_updated,
    unnest([first_kinds, first_kinds, all_kinds, all_kinds]) AS table_rows
FROM totals
