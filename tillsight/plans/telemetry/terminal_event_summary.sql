WITH documents AS MATERIALIZED (
    SELECT payload::JSON AS doc FROM terminal_telemetry WHERE json_valid(payload)
),
events AS (
    SELECT
        doc->>'$.device.model' AS device_model,
        event->>'$.type' AS event_type,
        event->>'$.severity' AS severity,
        try_cast(trim(regexp_extract(event->'$.latency_ms', '^(-?\d+|"\d+")$'), '"') AS BIGINT)
            AS latency
    FROM (SELECT doc, unnest(doc->'$.events[*]') AS event FROM documents)
)
SELECT
    device_model, event_type, severity, count(*) AS event_count,
    round(10 * sum(latency) / count(latency))::BIGINT * 0.1 AS avg_latency_ms
FROM events
GROUP BY ALL
