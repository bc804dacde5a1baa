WITH documents AS MATERIALIZED (
    SELECT report_id, payload::JSON AS doc FROM terminal_telemetry WHERE json_valid(payload)
)
SELECT
    doc->>'$.device.firmware_version' AS firmware_version,
    count(DISTINCT report_id) AS report_count,
    count(*) AS total_events,
    count(*) FILTER ((event->>'$.severity') = 'error') AS error_events,
    1e2 * error_events / total_events AS error_rate_pct,
    row_number() OVER (ORDER BY error_rate_pct DESC, firmware_version NULLS LAST) AS position
FROM (SELECT *, unnest(doc->'$.events[*]') AS event FROM documents)
GROUP BY firmware_version
HAVING total_events >= 50
