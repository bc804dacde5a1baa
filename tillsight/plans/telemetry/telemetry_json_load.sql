WITH documents AS MATERIALIZED (
    SELECT line::JSON AS doc
    FROM (SELECT regexp_replace(payload, '[\r\n]', ' ', 'g') AS line FROM terminal_telemetry)
    WHERE json_valid(line)
)
SELECT
    doc->>'$.terminal_id' AS terminal_id,
    try_cast(trim(regexp_extract(doc->'$.merchant_id', '^(-?\d+|"\d+")$'), '"') AS BIGINT)
        AS merchant_id,
    try_cast(regexp_extract(doc->>'$.reported_at', '^\d{4}-\d\d-\d\d$') AS DATE) AS reported_at,
    doc->>'$.device.model' AS device_model,
    doc->>'$.device.firmware_version' AS firmware_version,
    doc->>'$.device.connectivity' AS connectivity,
    try_cast(
        trim(regexp_extract(doc->'$.device.battery_percent', '^(-?\d+|"\d+")$'), '"') AS BIGINT
    ) AS battery_percent,
    CASE json_type(doc, '$.events') WHEN 'ARRAY' THEN len(doc->'$.events[*]') END AS event_count
FROM documents
WHERE json_type(doc) = 'OBJECT'
