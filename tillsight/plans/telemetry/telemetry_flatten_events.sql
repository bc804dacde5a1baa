WITH documents AS MATERIALIZED (
    SELECT report_id, payload::JSON AS doc FROM terminal_telemetry WHERE json_valid(payload)
),
events AS (
    SELECT *, unnest(doc->'$.events[*]') AS event, generate_subscripts(doc->'$.events[*]', 1) AS no
    FROM documents
)
SELECT
    report_id,
    no - 1 AS event_position,
    doc->>'$.terminal_id' AS terminal_id,
    doc->>'$.device.model' AS device_model,
    event->>'$.type' AS event_type,
    event->>'$.severity' AS severity,
    try_cast(trim(regexp_extract(event->'$.latency_ms', '^(-?\d+|"\d+")$'), '"') AS BIGINT)
        AS latency_ms
FROM events
